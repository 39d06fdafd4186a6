"""Point-in-time forecasts that use only earlier orders, returned alongside the actual outcomes.

The customer models are trained on the same season one year earlier to capture seasonal demand.
If the history is too short for that, they fall back to each customer's usual order rate.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    expm1,
    greatest,
    last_day,
    least,
    lit,
    log1p,
    trunc,
    when,
)

from campaign_lift.functions.arithmetic import indicator, zero_if_null, total
from campaign_lift.functions.clock import as_date
from campaign_lift.functions.columns import explode_range, alias_columns
from campaign_lift.models.features import (
    daily_order_rate,
    history_features,
    orders_overdue,
    purchase_histories,
)
from campaign_lift.models.fitting import fit_linear, fit_logistic
from campaign_lift.periods import Span, add_months, filter_orders_by_spans
from campaign_lift.sources.workspace import materialize

NAIVE_WINDOW_DAYS = 28


def churn_risk(
    orders: DataFrame, as_of: datetime, active_months: int = 6, horizon_months: int = 3
) -> DataFrame:
    """Predict the ``risk`` of no order within the horizon for each buyer of the last ``active_months``."""
    active_days = (as_of - add_months(as_of, -active_months)).days
    histories = purchase_histories(orders, _build_horizons(as_of, horizon_months))
    active = histories.filter(col("recency_days") <= active_days).withColumn(
        "churned", col("next_orders") == 0
    )
    training_df, scoring_df = _split_by_horizon(active)
    features = history_features()
    model = fit_logistic(training_df, features, col("churned"))
    fallback_risk = exp(-daily_order_rate() * 30 * horizon_months)
    risk = model.probability(features) if model else fallback_risk
    return scoring_df.select(
        "customer_id",
        *alias_columns(days_since_order="recency_days", churned="churned", risk=risk),
    )


def ltv_forecast(
    orders: DataFrame, as_of: datetime, horizon_months: int = 6
) -> DataFrame:
    """Return each existing buyer's ``predicted_gmv`` over the horizon, with their past and actual GMV.

    The model is linear in the customer's order rate, so it scales to accounts of any size,
    and it discounts that rate for customers who are overdue.
    """
    past = Span.months_before(as_of, horizon_months)
    training_df, scoring_df = _split_by_horizon(
        purchase_histories(orders, _build_horizons(as_of, horizon_months), past=past)
    )
    expected_orders = daily_order_rate() * 30 * horizon_months
    order_rates = [
        expected_orders,
        expected_orders * exp(-orders_overdue() / 4),
        col("orders_3m"),
    ]
    ticket = col("usual_ticket")
    features = [*order_rates, *[rate * ticket for rate in order_rates]]
    # Errors grow with the expected spend, so heavy buyers are downweighted.
    weight = 1 / ((1 + expected_orders) * (1 + ticket))
    model = fit_linear(training_df, features, "next_gmv", weight=weight)
    predicted = greatest(
        model.predict(features) if model else expected_orders * ticket, lit(0.0)
    )
    return scoring_df.select(
        "customer_id",
        "past_gmv",
        *alias_columns(actual_gmv="next_gmv", predicted_gmv=predicted),
    )


def forecast_daily_orders(orders: DataFrame, horizon: Span) -> DataFrame:
    """Return daily order counts over ``horizon``: ``actual``, the ``naive`` recent mean, and a ``forecast``.

    The forecast is a log-linear trend with multiplicative weekday and month seasonality, fitted on
    the full order history. Months without any orders are treated as closed and excluded from training.
    """
    counts = materialize(
        filter_orders_by_spans(orders, Span(end=horizon.end))
        .groupBy(as_date().alias("day"))
        .agg(count("*").alias("actual"))
    )
    open_days = counts.select(
        explode_range(
            trunc("day", "month"), least(last_day("day"), lit(horizon.last_day))
        )
    )
    calendar = orders.sparkSession.range(1, numPartitions=1).select(
        horizon.each_day().alias("day")
    )
    calendar = calendar.union(open_days).distinct()
    daily_orders = materialize(
        calendar.join(counts, "day", "left").withColumn(
            "actual", zero_if_null("actual")
        )
    )

    day, start = col("day"), horizon.start.date()
    history = daily_orders.filter(day < start)
    first_order_date, recent_orders = history.agg(
        F.min(when(col("actual") > 0, day)),
        total(when(day >= start - timedelta(days=NAIVE_WINDOW_DAYS), col("actual"))),
    ).first()
    features = [
        datediff(day, lit(start)) / 365,
        *[indicator(F.weekday(day) == weekday) for weekday in range(7)],
        *[indicator(F.month(day) == month) for month in range(1, 13)],
    ]
    # PySpark cannot create a date literal before the year 1000, so pass the date as a string.
    first_day = lit((first_order_date or start).isoformat()).cast("date")
    model = fit_linear(history.filter(day >= first_day), features, log1p("actual"))
    forecast = greatest(expm1(model.predict(features)), lit(0.0)) if model else lit(0.0)
    return daily_orders.filter(day >= start).select(
        "day",
        "actual",
        *alias_columns(naive=lit(recent_orders / NAIVE_WINDOW_DAYS), forecast=forecast),
    )


def _build_horizons(as_of: datetime, months: int) -> dict[str, Span]:
    """Return the forecast horizon and the latest same-season training horizon that ends by ``as_of``."""
    training_start = add_months(as_of, -12 * math.ceil(months / 12))
    return {
        "earlier": Span.months_from(training_start, months),
        "current": Span.months_from(as_of, months),
    }


def _split_by_horizon(histories: DataFrame) -> tuple[DataFrame, DataFrame]:
    histories = materialize(histories.filter(col("recency_days").isNotNull()))
    return histories.filter(col("horizon") == "earlier"), histories.filter(
        col("horizon") == "current"
    )
