"""Streaming jobs that process all available data in a directory and then stop.

A rerun with the same ``output_dir`` resumes from the checkpoint and processes new or changed
files. Changing the assignments or settings requires a new output directory. To run a job
continuously on a landing directory, pass its class to ``campaign_lift.streaming.runner.start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.periods import Periods
from campaign_lift.plans.dataset import CAMPAIGN_PERIODS, Dataset, resolve_output_dir
from campaign_lift.sources.schemas import ARRIVING_PURCHASES, COUPON_EVENTS
from campaign_lift.sources.workspace import materialize
from campaign_lift.streaming.orders import DailyArmTotals, FrequencyLift, LabelledOrders
from campaign_lift.streaming.reactivations import Reactivations
from campaign_lift.streaming.redemptions import RedemptionOrders, union_streams
from campaign_lift.streaming.runner import run_available_now, replay_as_stream

BATCHES = 3


def stream_labelled_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = CAMPAIGN_PERIODS,
    batches: int = BATCHES,
) -> DataFrame:
    """Clean and deduplicate incoming orders, add arm and period, and append them to a stored table."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_labelled_orders")
    job = LabelledOrders(
        job_dir, materialize(Dataset(spark, data_dir).assignments), periods
    )
    return run_available_now(
        replay_as_stream(spark, data_dir, ARRIVING_PURCHASES, job_dir, batches),
        job,
        job_dir,
    )


def stream_daily_arm_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally aggregate daily orders, buyers and GMV per arm, excluding rows over three days late."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_daily_arm_totals")
    job = DailyArmTotals(job_dir, materialize(Dataset(spark, data_dir).assignments))
    return run_available_now(
        replay_as_stream(spark, data_dir, ARRIVING_PURCHASES, job_dir, batches),
        job,
        job_dir,
    )


def stream_frequency_lift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = CAMPAIGN_PERIODS,
    batches: int = BATCHES,
) -> DataFrame:
    """Update each arm's share of customers with increased order frequency, including late-arriving orders."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_frequency_lift")
    job = FrequencyLift(
        job_dir, materialize(Dataset(spark, data_dir).assignments), periods
    )
    return run_available_now(
        replay_as_stream(spark, data_dir, ARRIVING_PURCHASES, job_dir, batches),
        job,
        job_dir,
    )


def stream_reactivations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silent_days: int = 60,
    batches: int = BATCHES,
) -> DataFrame:
    """Track reactivations after ``silent_days`` of inactivity, retracting any that late orders invalidate."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_reactivations")
    job = Reactivations(spark, job_dir, silent_days)
    return run_available_now(
        replay_as_stream(spark, data_dir, ARRIVING_PURCHASES, job_dir, batches),
        job,
        job_dir,
    )


def stream_redemption_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Join redemptions to the order stream, flagging those with no matching order within the time window."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_redemption_orders")
    events = replay_as_stream(spark, data_dir, COUPON_EVENTS, job_dir, batches)
    purchases = replay_as_stream(spark, data_dir, ARRIVING_PURCHASES, job_dir, batches)
    return run_available_now(
        union_streams(events, purchases), RedemptionOrders(spark, job_dir), job_dir
    )
