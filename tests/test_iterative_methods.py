"""Compare greedy matching, raking and account linking with sequential reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from campaign_lift.operators.caliper import match_within_caliper
from campaign_lift.operators.linkage import linked_accounts
from campaign_lift.operators.nearest import nearest_history_match
from campaign_lift.plans import bias
from campaign_lift.plans.dataset import Dataset
from campaign_lift.sources.schemas import DEVICE_LOGINS
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    session_settings,
    query_study_tables,
)

BUYERS_SCHEMA = "customer_id long, arm string, lifecycle string, spend decimal(28,2)"


def match_pairs_greedily(buyers, caliper):
    tests, controls = (
        [buyer for buyer in buyers if buyer[1] == arm] for arm in ("test", "control")
    )
    candidates = sorted(
        (abs(test_spend - control_spend), test_id, control_id, test_lifecycle)
        for test_id, _, test_lifecycle, test_spend in tests
        for control_id, _, control_lifecycle, control_spend in controls
        if test_lifecycle == control_lifecycle
        and abs(test_spend - control_spend) <= caliper
    )
    matched_ids = set()
    for distance, test_id, control_id, lifecycle in candidates:
        if not matched_ids & {test_id, control_id}:
            matched_ids |= {test_id, control_id}
            yield test_id, control_id, lifecycle, distance


def test_caliper_job_matches_sequential_reference(spark, folders):
    for folder in (get_sample_data_dir("sf0.01"), folders["awkward"]):
        buyers = query_study_tables(
            "SELECT customer_id, arm, lifecycle, year_gmv FROM panel WHERE year_orders > 0",
            folder,
        )
        assert_same_rows(
            bias.caliper_matching(spark, folder),
            match_pairs_greedily(buyers.values.tolist(), 25),
        )


@pytest.mark.parametrize(
    ("spends", "caliper", "block_rows"),
    [
        pytest.param(
            range(-150, 150), "0.03", 100, id="equal distances across block bounds"
        ),
        pytest.param(
            range(0, 24, 2), "0.05", 150, id="queues longer than a task may see"
        ),
        pytest.param(range(20), "0", 1000, id="exact matches only"),
    ],
)
def test_caliper_handles_ties_and_long_queues(spark, spends, caliper, block_rows):
    rng = random.Random(5)
    ids = rng.sample(range(-(2**61), 2**61), 300) + rng.sample(range(2**20), 300)
    buyers = []
    for id_ in ids:
        spend_index = rng.randrange(len(spends))
        arm = "test" if rng.random() < (0.9, 0.1)[spend_index % 2] else "control"
        buyers.append((id_, arm, "active", Decimal(spends[spend_index]) / 100))
    pairs = match_within_caliper(
        spark.createDataFrame(buyers, BUYERS_SCHEMA), float(caliper), block_rows
    )
    assert_same_rows(pairs, match_pairs_greedily(buyers, Decimal(caliper)))


def test_caliper_matches_long_adjacent_queues_in_bulk(spark):
    spends = {"test": Decimal("10.00"), "control": Decimal("10.07")}
    buyers = [
        (id_, arm, "new", spends[arm])
        for id_, arm in enumerate(["test", "control", "test"] * 200)
    ]
    pairs = match_within_caliper(
        spark.createDataFrame(buyers, BUYERS_SCHEMA), block_rows=16
    )
    assert_same_rows(pairs, match_pairs_greedily(buyers, 25))
    tables_read = {path.rpartition("/")[0] for path in pairs.inputFiles()}
    assert len(tables_read) <= 3


def test_nearest_match_includes_ties_across_order_counts_and_in_both_directions(spark):
    histories = [
        (1, "test", "active", 2, 100, 0),
        (2, "test", "active", 900, 100, 0),
        (3, "test", "new", 1, 100, 0),
        (11, "control", "active", 2, 60, 1),
        (12, "control", "active", 2, 140, 2),
        (13, "control", "active", 2, 140, 3),
        (10, "control", "active", 3, 100, 6),
        (9, "control", "active", 1, 101, 50),
    ]
    schema = "customer_id long, arm string, lifecycle string, history_orders long, history_gmv long, post_orders long"
    assert_same_rows(
        nearest_history_match(spark.createDataFrame(histories, schema)),
        [(1, 10, 40, 4, 3.0), (2, 10, 40 * 897, 1, 6.0), (3, None, None, 0, None)],
    )


def compute_raking_weights(folder, sweeps):
    query = "SELECT arm, customer_id, lifecycle, segment, market FROM panel LEFT JOIN shoppers USING (customer_id)"
    customers = query_study_tables(query, folder).values.tolist()
    tests, controls = (
        {id_: cell for arm, id_, *cell in customers if arm == target_arm}
        for target_arm in ("test", "control")
    )
    weights = dict.fromkeys(controls, 1.0)
    for dim in [0, 1, 2] * sweeps:
        target_totals = Counter(cell[dim] for cell in tests.values())
        current_totals = Counter()
        for id_, cell in controls.items():
            current_totals[cell[dim]] += weights[id_]
        for id_, cell in controls.items():
            weights[id_] *= target_totals[cell[dim]] / (current_totals[cell[dim]] or 1)
    return [(id_, *cell, weights[id_]) for id_, cell in controls.items()]


@pytest.mark.parametrize("folder", ["sample", "awkward", "controls_only"])
def test_raking_matches_sequential_reference(spark, folders, folder):
    assert_same_rows(
        bias.raking_weights(spark, folders[folder]),
        compute_raking_weights(folders[folder], 20),
    )


def test_raked_effect_is_a_weighted_mean(spark, folders):
    panel = query_study_tables("FROM panel", folders["awkward"]).set_index(
        "customer_id"
    )
    weights = pd.Series(
        {row[0]: row[-1] for row in compute_raking_weights(folders["awkward"], 20)}
    )
    for metric, *actual in bias.raked_effect(spark, folders["awkward"]).collect():
        values = panel[metric].astype(float)
        test_mean = values[panel.arm == "test"].mean()
        control_mean = (values * weights).sum() / weights.sum()
        assert actual == pytest.approx(
            [
                weights.sum() ** 2 / (weights**2).sum(),
                test_mean,
                control_mean,
                test_mean - control_mean,
            ]
        )


def test_raking_stops_after_the_given_sweeps(spark, folders):
    assert_same_rows(
        bias.raking_weights(spark, folders["awkward"], sweeps=2),
        compute_raking_weights(folders["awkward"], 2),
    )


def compute_connected_components(folder):
    logins = query_study_tables(
        "SELECT device_id, customer_id FROM device_logins WHERE customer_id IS NOT NULL",
        folder,
    )
    arms = dict(
        query_study_tables(
            "SELECT customer_id, arm FROM assigned", folder
        ).values.tolist()
    )
    components = {account: {account} for account in logins.customer_id}
    for _, accounts in logins.groupby("device_id").customer_id:
        merged = set().union(*[components[account] for account in accounts])
        components.update(dict.fromkeys(merged, merged))
    return [
        (
            account,
            min(members),
            len(members),
            arms.get(account),
            {"test", "control"} <= set(map(arms.get, members)),
        )
        for account, members in components.items()
    ]


def test_linked_accounts_job_matches_connected_components(spark):
    folder = get_sample_data_dir("sf0.01")
    assert_same_rows(
        bias.linked_accounts(spark, folder), compute_connected_components(folder)
    )


@pytest.mark.parametrize("links_per_batch", ["3", "10000"])
def test_linking_handles_long_chains_and_hubs_at_any_batch_size(
    spark, folders, links_per_batch
):
    dataset = Dataset(spark, folders["awkward"])
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        components = linked_accounts(dataset.table(DEVICE_LOGINS), dataset.assignments)
    assert_same_rows(components, compute_connected_components(folders["awkward"]))


def test_leakage_effect_is_stratified_for_exposed_and_unexposed_customers(
    spark, folders
):
    query = """
        , uses AS (FROM device_logins JOIN assigned USING (customer_id)),
        strata AS (
            SELECT customer_id IN (
                       SELECT own.customer_id FROM uses own JOIN uses other USING (device_id) WHERE own.arm <> other.arm
                   ) AS exposed,
                   count(*) FILTER (arm = 'test') AS tests, count(*) FILTER (arm = 'control') AS controls,
                   avg(post_orders) FILTER (arm = 'test') - avg(post_orders) FILTER (arm = 'control') AS gap
            FROM panel GROUP BY exposed, lifecycle, least(pre_orders, 5), least(lookback_orders, 5)
        )
        SELECT exposed, sum(tests)::INT, sum(controls)::INT, sum(tests * gap) / sum(tests)
        FROM strata WHERE gap IS NOT NULL GROUP BY exposed
    """
    effects = bias.leakage_effect(spark, folders["awkward"]).where(
        "metric = 'post_orders'"
    )
    assert_same_rows(
        effects.select("exposed", "test_customers", "control_customers", "diff"),
        query_study_tables(query, folders["awkward"]).values.tolist(),
    )
