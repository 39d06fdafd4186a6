"""Parallel greedy one-to-one matching on spend, with the same result as the sequential algorithm.

The sequential algorithm sorts candidate pairs by distance, test id and control id, and accepts each
pair whose customers are both still unmatched. A pair is final once no better candidate remains for
either customer, which can be determined from neighbouring spend values alone.

Customers with the same spend are matched first, in id order, leaving a single-arm queue at each spend.
Each pass partitions the queues into equal-sized blocks, resolves the final matches within each block
in one task, and defers the undecided queues to the next pass, whose boundaries shift by half a block.
Tasks emit runs of matched positions in two queues; a join then maps the positions to customer ids.
"""

from __future__ import annotations

import heapq
import itertools
import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from campaign_lift.functions.arithmetic import log_scale_bucket, to_money_total
from campaign_lift.functions.columns import explode_range, alias_columns, stack_rows
from campaign_lift.functions.segments import ARMS, in_arm, value_for_arm
from campaign_lift.functions.shipping import register_module_by_value
from campaign_lift.operators.arms import sum_by_arm
from campaign_lift.operators.running import add_running_aggregates
from campaign_lift.operators.skew import SLICE_COLUMN, add_hot_key_slices
from campaign_lift.sources.workspace import materialize

register_module_by_value(__name__)

BLOCK_ROWS = 20_000
"""Approximate number of customers per task."""

_MIN_QUEUES_PER_BLOCK = 8
_POINT_KEYS = ["lifecycle", "spend"]
_QUEUE_KEYS = [*_POINT_KEYS, "arm"]
_MATCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("lifecycle", "arm"), pa.string())
    | dict.fromkeys(("spend", "test_spend", "control_spend"), pa.decimal128(28, 2))
    | dict.fromkeys(
        ("front", "back", "test_front", "control_front", "pairs"), pa.int64()
    )
)


def match_within_caliper(
    buyers: DataFrame, caliper: float = 25, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Match test and control buyers within each lifecycle by nearest spend, at most ``caliper`` apart.

    ``buyers`` has an integer ``customer_id``, ``arm``, ``lifecycle`` and ``spend``. Matching is without
    replacement, and no two unmatched buyers could still form a pair.
    """
    if caliper < 0:
        raise ValueError(f"the caliper must not be negative: {caliper}")
    reach = _to_cents(Decimal(str(caliper)))
    block_rows = max(block_rows, _MIN_QUEUES_PER_BLOCK)
    ranked_buyers = materialize(
        _with_queue_positions(
            buyers.select(
                "customer_id",
                "arm",
                "lifecycle",
                to_money_total("spend").alias("spend"),
            )
        )
    )
    sizes = ("test_size", "control_size")
    larger_arm = when(col("test_size") > col("control_size"), "test").otherwise(
        "control"
    )
    queues = sum_by_arm(ranked_buyers, _POINT_KEYS, size=lit(1))
    queues = materialize(
        queues.select(
            *_POINT_KEYS,
            *alias_columns(arm=larger_arm, front=least(*sizes), back=greatest(*sizes)),
        )
    )

    pass_results = []
    # The loop terminates because the best remaining pair is well inside a block under one of the two offsets.
    for offset in itertools.cycle([0, block_rows // 2]):
        blocks = _assign_blocks(
            queues.where(col("front") < col("back")), block_rows, offset
        )
        pass_results.append(
            materialize(_match_blocks(materialize(blocks), ranked_buyers, reach))
        )
        queues = pass_results[-1].dropna(subset="front").select(*queues.columns)
        if queues.isEmpty():
            break

    exact_candidates = ranked_buyers.withColumn("pair", struct("spend", "place"))
    caliper_matches = _explode_pair_positions(
        reduce(DataFrame.union, pass_results), block_rows
    ).join(ranked_buyers, [*_QUEUE_KEYS, "place"])
    id_columns = [value_for_arm(arm, "customer_id").alias(f"{arm}_id") for arm in ARMS]
    return (
        exact_candidates.unionByName(caliper_matches)
        .groupBy("lifecycle", "pair")
        .agg(
            *id_columns,
            to_money_total(F.max("spend") - F.min("spend")).alias("distance"),
        )
        .select("test_id", "control_id", "lifecycle", "distance")
        .dropna(subset=["test_id", "control_id"])
    )


def _assign_blocks(queues: DataFrame, block_rows: int, offset: int) -> DataFrame:
    """Add each queue's ``block`` and ``shown``, the number of its customers sent to the task.

    Ids only break ties between equidistant queues, so a task needs just the front of a long queue.
    """
    prefix_size = least(
        col("back") - col("front"), lit(block_rows // _MIN_QUEUES_PER_BLOCK)
    )
    bucketed = queues.withColumns(
        {"shown": prefix_size, "band": log_scale_bucket("spend")}
    )
    cumulative = add_running_aggregates(
        bucketed, ["lifecycle"], ["spend"], "band", sums={"before": "shown"}
    )
    return cumulative.select(
        *queues.columns,
        "shown",
        expr(f"(before + {offset}) div {block_rows}").alias("block"),
    )


def _with_queue_positions(buyers: DataFrame) -> DataFrame:
    """Add ``place``, each buyer's zero-based position by id within their lifecycle, spend and arm."""
    sliced = add_hot_key_slices(materialize(buyers), _QUEUE_KEYS, ["customer_id"])
    return add_running_aggregates(
        sliced, _QUEUE_KEYS, ["customer_id"], SLICE_COLUMN, sums={"place": lit(1)}
    ).drop(SLICE_COLUMN)


def _match_blocks(queues: DataFrame, ranked_buyers: DataFrame, reach: int) -> DataFrame:
    """Run one matching pass. Each output row is either a run of pairs or an undecided queue."""
    return (
        queues.join(_nearest_spend_outside_block(queues), ["lifecycle", "block"])
        .withColumn("place", explode_range("front", col("front") + col("shown") - 1))
        .join(ranked_buyers, [*_QUEUE_KEYS, "place"])
        .groupBy("lifecycle", "block")
        .applyInArrow(
            lambda block: _match_single_block(block, reach),
            from_arrow_schema(_MATCH_RESULT_SCHEMA),
        )
    )


def _nearest_spend_outside_block(queues: DataFrame) -> DataFrame:
    """Find each arm's nearest spend below and above each block. The windows process one row per block."""
    sides = {"below": (F.max, asc("block")), "above": (F.min, desc("block"))}
    block_bounds, outer_bounds = {}, {}
    for arm, (side, (agg_func, order)) in itertools.product(ARMS, sides.items()):
        name = f"{arm}_{side}"
        window = (
            Window.partitionBy("lifecycle")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_bounds[name], outer_bounds[name] = agg_func(
            when(in_arm(arm), col("spend"))
        ), agg_func(name).over(window)
    return (
        queues.groupBy("lifecycle", "block")
        .agg(*alias_columns(**block_bounds))
        .withColumns(outer_bounds)
    )


def _explode_pair_positions(runs: DataFrame, block_rows: int) -> DataFrame:
    """Emit both queue positions of each pair, keyed by the test position. Long runs are split across tasks."""
    part_start = col("part") * block_rows
    positions = {
        arm: {"spend": f"{arm}_spend", "place": col(f"{arm}_front") + col("step")}
        for arm in ARMS
    }
    return (
        runs.withColumn(
            "part", explode_range(lit(0), expr(f"(pairs - 1) div {block_rows}"))
        )
        .repartition("test_spend", "test_front", "part")
        .withColumn(
            "step",
            explode_range(part_start, least(part_start + block_rows, "pairs") - 1),
        )
        .select(
            "lifecycle",
            struct(*alias_columns(**positions["test"])).alias("pair"),
            stack_rows("arm", positions),
        )
    )


def _to_cents(spend: Decimal) -> int:
    return int(spend * 100)


@dataclass(eq=False)
class _Queue:
    """The unmatched customers at one spend value, from position ``front`` up to ``back`` (exclusive).

    ``ids`` holds the customer ids sent to this task, in reverse order so that the front is last.
    """

    spend: Decimal
    arm: str
    front: int
    back: int
    ids: list[int]
    below: _Queue | None = None
    above: _Queue | None = None

    def __post_init__(self) -> None:
        self.cents = _to_cents(self.spend)


class _BlockMatcher:
    """Greedily matches the queues of one block, emitting only pairs that are known to be final.

    The best pair always comes from two adjacent queues. It is accepted unless an unresolved candidate,
    outside the block or in an undecided queue, is at least as close to either customer. In that case
    both queues are deferred. If no third queue is as close, the two are matched until one is exhausted.
    """

    def __init__(
        self, queues: list[_Queue], reach: int, outer_bounds: Mapping[str, list[float]]
    ) -> None:
        self._queues = queues
        self._reach = reach
        self._unknown = outer_bounds
        self._candidates: list[tuple[tuple[int, int, int], int, _Queue, _Queue]] = []
        self._tiebreak = itertools.count()
        self._link(queues)

    def certain_runs(self) -> Iterator[dict]:
        """Yield each final run's number of ``pairs``, with the spend and start position of both arms."""
        while self._candidates:
            (distance, test_id, control_id), _, low, high = heapq.heappop(
                self._candidates
            )
            is_stale = {*low.ids[-1:], *high.ids[-1:]} != {test_id, control_id}
            if is_stale:
                continue
            if self._is_contested(low, distance) or self._is_contested(high, distance):
                self._give_up(low)
                self._give_up(high)
            else:
                is_tied = distance in (
                    self._distance(low.below, low),
                    self._distance(high, high.above),
                )
                num_pairs = (
                    1 if is_tied else min(low.back - low.front, high.back - high.front)
                )
                yield {"pairs": num_pairs} | self._serve(low, num_pairs) | self._serve(
                    high, num_pairs
                )
            self._link(
                [low.below, *[queue for queue in (low, high) if queue.ids], high.above]
            )

    def undecided_queues(self) -> list[_Queue]:
        """Return the queues that may still be matched in a later pass. Call after ``certain_runs``."""
        unmatched = [queue for queue in self._queues if queue.front < queue.back]
        return [
            queue
            for queue in unmatched
            if not queue.ids or self._is_contested(queue, self._reach)
        ]

    def _serve(self, queue: _Queue, num_customers: int) -> dict:
        run_start = {
            f"{queue.arm}_spend": queue.spend,
            f"{queue.arm}_front": queue.front,
        }
        del queue.ids[-num_customers:]
        queue.front += num_customers
        if not queue.ids and queue.front < queue.back:
            self._give_up(queue)
        return run_start

    def _give_up(self, queue: _Queue) -> None:
        queue.ids.clear()
        insort(self._unknown[queue.arm], queue.cents)

    def _is_contested(self, queue: _Queue, distance: int) -> bool:
        unresolved_spends = self._unknown["control" if queue.arm == "test" else "test"]
        return (
            unresolved_spends[bisect_left(unresolved_spends, queue.cents - distance)]
            <= queue.cents + distance
        )

    @staticmethod
    def _distance(low: _Queue | None, high: _Queue | None) -> float:
        """Return the spend difference in cents, or infinity if a queue is missing or both are in the same arm."""
        return (
            high.cents - low.cents if low and high and low.arm != high.arm else math.inf
        )

    def _link(self, neighbours: Sequence[_Queue | None]) -> None:
        for low, high in itertools.pairwise(neighbours):
            if low:
                low.above = high
            if high:
                high.below = low
            if (distance := self._distance(low, high)) <= self._reach:
                test, control = (low, high) if low.arm == "test" else (high, low)
                priority = (distance, test.ids[-1], control.ids[-1])
                heapq.heappush(
                    self._candidates, (priority, next(self._tiebreak), low, high)
                )


def _match_single_block(block: pa.Table, reach: int) -> pa.Table:
    block = block.sort_by([("spend", "ascending"), ("place", "ascending")])
    queue_starts = np.flatnonzero(
        block["place"].to_numpy() == block["front"].to_numpy()
    )
    state_fields = ("spend", "arm", "front", "back")
    state_values = [block[name].take(queue_starts).to_pylist() for name in state_fields]
    ids = [
        part[::-1].tolist()
        for part in np.split(block["customer_id"].to_numpy(), queue_starts[1:])
    ]
    first_row = block.slice(0, 1).to_pylist()[0]

    def get_bound(name: str, default: float) -> float:
        return default if first_row[name] is None else _to_cents(first_row[name])

    outer_bounds = {
        arm: [get_bound(f"{arm}_below", -math.inf), get_bound(f"{arm}_above", math.inf)]
        for arm in ARMS
    }
    matcher = _BlockMatcher(list(map(_Queue, *state_values, ids)), reach, outer_bounds)
    rows = list(matcher.certain_runs())
    rows += [
        {name: getattr(queue, name) for name in state_fields}
        for queue in matcher.undecided_queues()
    ]
    return pa.Table.from_pylist(
        [{"lifecycle": first_row["lifecycle"], **row} for row in rows],
        _MATCH_RESULT_SCHEMA,
    )
