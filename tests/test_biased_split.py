"""Test on synthetic data that jobs do not mistake selection bias towards frequent buyers for a treatment effect."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from campaign_lift.plans import bias, comparisons, predictions, significance
from tests.shops import write_dataset

NUM_CUSTOMERS = 8000


@pytest.fixture(scope="module", params=[0.0, 0.5], ids=["no effect", "planted effect"])
def shop(request, tmp_path_factory):
    """Return a data directory and the true effect, in extra orders per test customer.

    The effect spills over to controls who share a device with a test customer.
    """
    rng = np.random.default_rng(11)
    effect = request.param
    order_rates = rng.gamma(0.8, 1.0, NUM_CUSTOMERS)
    monthly_counts = {(2023, month): rng.poisson(order_rates) for month in (10, 11, 12)}
    is_test = rng.random(NUM_CUSTOMERS) < 1 / (
        1 + np.exp(0.5 - 1.3 * np.log1p(monthly_counts[2023, 12]))
    )
    devices = np.where(
        np.arange(NUM_CUSTOMERS) < NUM_CUSTOMERS // 2,
        np.arange(NUM_CUSTOMERS) // 2,
        np.arange(NUM_CUSTOMERS),
    )
    monthly_counts[2024, 1] = rng.poisson(
        order_rates + effect * np.isin(devices, devices[is_test])
    )
    orders = [
        (int(customer_id), datetime(*month, int(rng.integers(1, 31))), "20")
        for month, order_counts in monthly_counts.items()
        for customer_id in np.repeat(np.arange(NUM_CUSTOMERS), order_counts)
    ]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("biased"),
        purchases=[(order_id, *order) for order_id, order in enumerate(orders)],
        assignments=[
            (customer_id, "test" if treated else "control")
            for customer_id, treated in enumerate(is_test)
        ],
        device_logins=[
            (str(device), customer_id) for customer_id, device in enumerate(devices)
        ],
    )
    return data_dir, effect


def test_unadjusted_difference_is_biased(spark, shop):
    data_dir, effect = shop
    assert (
        comparisons.compare_arms(spark, data_dir)
        .filter("metric = 'post_orders'")
        .first()
        .diff
        > effect + 0.2
    )


def test_conversion_monitor_is_significant_only_with_true_effect(spark, shop):
    data_dir, effect = shop
    days = (
        significance.daily_conversion_monitor(spark, data_dir).orderBy("day").collect()
    )
    assert days[-1].decided if effect else not any(day.decided for day in days)


def test_incremental_buyers_are_significant_only_with_true_effect(spark, shop):
    data_dir, effect = shop
    overall_gains = max(predictions.uplift_gains(spark, data_dir).collect())
    z = overall_gains.buyers_gained / overall_gains.gained_std_error
    assert z > 4 if effect else abs(z) < 1.96


def test_leakage_reduces_estimated_effect_for_exposed_customers(spark, shop):
    data_dir, effect = shop
    rows = (
        bias.leakage_effect(spark, data_dir).filter("metric = 'post_orders'").collect()
    )
    assert len(rows) == 2
    for row in rows:
        assert row.std_error < 0.1
        assert row.diff == pytest.approx(
            0 if row.exposed else effect, abs=2.58 * row.std_error
        )
