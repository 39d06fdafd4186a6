"""Monthly customer lifecycle, retention and RFM analysis.

Window functions run over daily or monthly aggregates, so partition size is bounded by the date range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    get,
    getbit,
    inline,
    lead,
    lit,
    min_by,
    product,
    row_number,
    struct,
    when,
)

from campaign_lift.functions.arithmetic import (
    indicator,
    to_money_total,
    zero_if_null,
    safe_divide,
)
from campaign_lift.functions.clock import as_date, offset_month_start, month_offset
from campaign_lift.functions.columns import explode_range, alias_columns, stack_rows
from campaign_lift.functions.segments import lifecycle
from campaign_lift.operators.panel import aggregate_activity
from campaign_lift.operators.quantiles import cut_points, value_counts
from campaign_lift.periods import (
    Span,
    count_month_boundaries,
    filter_orders_by_spans,
    require_month_start,
)
from campaign_lift.sources.workspace import materialize

_MONTHS_PER_MASK = 63
_RFM_SCORES = 5


def build_lifecycle_intervals(orders: DataFrame, end: datetime) -> DataFrame:
    """Build each buyer's lifecycle history as SCD Type 2 intervals, up to the month before ``end``.

    An interval covers ``[valid_from, valid_to)``, and ``valid_to`` is null for the current one.
    Each streak of consecutive months with orders yields up to three intervals: its first month, the
    remaining active months, and the lapse until the next streak. No per-month rows are generated
    for inactive months.
    """
    require_month_start(end)
    # Months are offsets from ``end``, so they are negative and zero marks an open interval.
    month_window = Window.partitionBy("customer_id").orderBy("month")
    streak_window = Window.partitionBy("customer_id").orderBy("opened")
    streaks = (
        aggregate_activity(
            filter_orders_by_spans(orders, Span(end=end)),
            month=month_offset("order_ts", end),
        )
        .withColumn("streak", col("month") - row_number().over(month_window))
        .groupBy("customer_id", "streak")
        .agg(
            *alias_columns(
                opened=F.min("month"),
                closed=F.max("month") + 1,
                opening_orders=min_by("orders", "month"),
                orders=F.sum("orders"),
            )
        )
        .withColumn("is_first", row_number().over(streak_window) == 1)
        .withColumn("resumed", lead("opened", default=0).over(streak_window))
    )
    opened, closed = col("opened"), col("closed")
    initial_state = when(col("is_first"), "new").otherwise("reactivated")
    later_orders = col("orders") - col("opening_orders")
    intervals = array(
        struct(
            *alias_columns(
                since=opened,
                until=opened + 1,
                lifecycle=initial_state,
                orders="opening_orders",
            )
        ),
        struct(
            *alias_columns(
                since=opened + 1,
                until=closed,
                lifecycle=lit("active"),
                orders=later_orders,
            )
        ),
        struct(
            *alias_columns(
                since=closed, until="resumed", lifecycle=lit("lapsed"), orders=lit(0)
            )
        ),
    )
    valid_to = when(col("until") < 0, offset_month_start(end, "until"))
    return (
        streaks.select("customer_id", inline(intervals))
        .filter(col("since") < col("until"))
        .select(
            "customer_id",
            *alias_columns(
                valid_from=offset_month_start(end, "since"), valid_to=valid_to
            ),
            "lifecycle",
            "orders",
        )
    )


def get_lifecycle_interval_updates(
    intervals: DataFrame, orders: DataFrame, month: datetime
) -> DataFrame:
    """Return the ``build_lifecycle_intervals`` rows to upsert: those extended, closed or opened in ``month``."""
    require_month_start(month)
    order_counts = (
        filter_orders_by_spans(orders, Span.months_from(month, 1))
        .groupBy("customer_id")
        .agg(count("*").alias("placed"))
    )
    current_state = col("lifecycle")
    has_history = col("lifecycle").isNotNull()
    has_orders = col("placed").isNotNull()
    next_state = lifecycle(
        has_orders, has_history & (current_state != "lapsed"), has_history
    )
    month_start = lit(month.date())
    null_date = lit(None).cast("date")

    def build_interval(
        valid_from: Column, valid_to: Column, state: Column, order_count: Column
    ) -> Column:
        return struct(
            *alias_columns(
                valid_from=valid_from,
                valid_to=valid_to,
                lifecycle=state,
                orders=order_count,
            )
        )

    extended = build_interval(
        col("valid_from"), null_date, current_state, col("orders") + col("placed")
    )
    closed = build_interval(
        col("valid_from"), month_start, current_state, col("orders")
    )
    opened = build_interval(month_start, null_date, next_state, zero_if_null("placed"))
    updates = (
        when(~has_history, array(opened))
        .when(next_state != current_state, array(closed, opened))
        .when(has_orders, array(extended))
    )
    open_intervals = intervals.filter(col("valid_to").isNull())
    return open_intervals.join(order_counts, "customer_id", "full").select(
        "customer_id", inline(updates)
    )


def lifecycle_transitions(
    orders: DataFrame, assignments: DataFrame, span: Span
) -> DataFrame:
    """Count customer transitions between lifecycle states for each arm and month of ``span``.

    Each customer's purchase months are aggregated into bitmasks, so only one small row per customer
    is shuffled and the orders do not need to be deduplicated first.
    """
    require_month_start(span.start)
    require_month_start(span.end)
    # The state before the first month looks back one month further, hence two extra positions.
    lookback_months = 2
    num_months = count_month_boundaries(span.start, span.end)
    position = month_offset("order_ts", span.start) + lookback_months

    def build_mask(start: int) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), position - start)
        return bit_or(when(position.between(start, start + _MONTHS_PER_MASK - 1), bit))

    masks = array(
        *map(build_mask, range(0, lookback_months + num_months, _MONTHS_PER_MASK))
    )
    history = filter_orders_by_spans(orders, Span(end=span.end)).groupBy("customer_id")
    history = history.agg(*alias_columns(first_position=F.min(position), masks=masks))

    def has_orders(index: Column) -> Column:
        return (
            getbit(
                get("masks", (index / _MONTHS_PER_MASK).cast("int")),
                index % _MONTHS_PER_MASK,
            )
            == 1
        )

    def get_state(index: Column) -> Column:
        return lifecycle(
            has_orders(index), has_orders(index - 1), col("first_position") < index
        )

    transitions = (
        assignments.select("customer_id", "arm")
        .join(history, "customer_id", "left")
        .withColumn(
            "at",
            explode_range(lit(lookback_months), lit(lookback_months + num_months - 1)),
        )
        .groupBy(
            "arm",
            "at",
            *alias_columns(
                from_state=get_state(col("at") - 1), to_state=get_state(col("at"))
            ),
        )
        .agg(count("*").alias("customers"))
    )
    share = safe_divide(
        "customers",
        F.sum("customers").over(Window.partitionBy("arm", "at", "from_state")),
    )
    month = offset_month_start(span.start, col("at") - lookback_months).alias("month")
    return transitions.select(
        "arm",
        month,
        "from_state",
        "to_state",
        "customers",
        share.alias("transition_share"),
    )


def cohort_retention(orders: DataFrame, end: datetime) -> DataFrame:
    """Compute monthly retention and cumulative value for each first-order month cohort, up to ``end``."""
    require_month_start(end)
    # Months are offsets from ``end``, so the last one is -1.
    cohort_activity = (
        aggregate_activity(
            filter_orders_by_spans(orders, Span(end=end)),
            month=month_offset("order_ts", end),
        )
        .withColumn("joined", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("joined", "month")
        .agg(*alias_columns(buyers=count("*"), gmv=F.sum("gmv")))
    )
    cohort_window = Window.partitionBy("joined").orderBy("month")
    running_totals = cohort_activity.withColumns(
        {
            "cohort_size": first("buyers").over(cohort_window),
            "gmv_so_far": F.sum("gmv").over(cohort_window),
            "next_month": lead("month", default=0).over(cohort_window),
        }
    )
    # Fill gaps by expanding each observed month to include the empty months that follow it.
    gap_filled = running_totals.withColumn(
        "shown", explode_range("month", col("next_month") - 1)
    )
    is_observed = col("shown") == col("month")
    buyers = when(is_observed, col("buyers")).otherwise(0)
    return gap_filled.select(
        *alias_columns(
            cohort=offset_month_start(end, "joined"),
            month_offset=col("shown") - col("joined"),
            cohort_size="cohort_size",
            buyers=buyers,
            gmv=to_money_total(when(is_observed, col("gmv"))),
            retained_share=safe_divide(buyers, "cohort_size"),
            value_per_customer=safe_divide("gmv_so_far", "cohort_size"),
        )
    )


def time_to_repeat_order(
    orders: DataFrame, assignments: DataFrame, entry_span: Span, end: datetime
) -> DataFrame:
    """Compute Kaplan-Meier curves per arm for the days from a first order in ``entry_span`` to the next.

    Same-day orders do not count as repeats. Customers with no repeat order before ``end`` are
    censored on the last observed day.
    """
    observation_span = Span(entry_span.start, end)
    day_window = Window.partitionBy("customer_id").orderBy("day")
    duration_days = datediff(
        coalesce("next_day", lit(observation_span.last_day)), "day"
    )
    event_counts = (
        filter_orders_by_spans(orders, observation_span)
        .groupBy("customer_id", as_date().alias("day"))
        .agg(F.min("order_ts").alias("order_ts"))
        .join(assignments.select("customer_id", "arm"), "customer_id")
        .withColumns(
            {
                "is_first": row_number().over(day_window) == 1,
                "next_day": lead("day").over(day_window),
            }
        )
        .filter(col("is_first") & entry_span.contains())
        .groupBy("arm", duration_days.alias("days"))
        .agg(
            *alias_columns(
                repeated=count("next_day"), censored=count_if(col("next_day").isNull())
            )
        )
    )
    arm_window = Window.partitionBy("arm")
    at_risk = F.sum(col("repeated") + col("censored")).over(
        arm_window.orderBy(desc("days"))
    )
    survival = product(1 - safe_divide("repeated", "at_risk")).over(
        arm_window.orderBy("days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "arm", "days", "at_risk", "repeated", "censored", survival.alias("survival")
    )


def compute_rfm_metrics(orders: DataFrame, span: Span) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``gmv`` for each buyer in ``span``, as of its end."""
    recency = datediff(lit(span.end.date()), as_date(F.max("order_ts")))
    aggregates = alias_columns(
        recency_days=recency, orders=count("*"), gmv=to_money_total(F.sum("amount"))
    )
    return filter_orders_by_spans(orders, span).groupBy("customer_id").agg(*aggregates)


def rfm_segments(orders: DataFrame, span: Span) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend. Ties get the same score.

    A buyer has at least k fifths of all buyers strictly below them exactly when their value
    exceeds the k-th quintile. Twelve exact cut points therefore replace three global sorts.
    """
    buyers = materialize(compute_rfm_metrics(orders, span))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("gmv"),
    }
    values = buyers.select(
        stack_rows(
            "score",
            {
                name: {"value": to_money_total(metric)}
                for name, metric in metrics.items()
            },
        )
    )
    levels = {f"cut_{step}": step / _RFM_SCORES for step in range(1, _RFM_SCORES)}
    quintiles = cut_points(
        value_counts(values, "value", ["score"]), ["score"], levels
    ).collect()

    def compute_score(name: str) -> Column:
        exceeded = [
            indicator(metrics[name] > row[level])
            for row in quintiles
            if row.score == name
            for level in levels
        ]
        return sum(exceeded, lit(1))

    return buyers.withColumns({name: compute_score(name) for name in metrics})
