"""Incrementally ingest JSON order lines into persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from campaign_lift.maintenance.ledger import Ledger
from campaign_lift.operators.cleaning import load_purchases
from campaign_lift.sources.order_feed import parse_feed
from campaign_lift.sources.schemas import ORDER_COLUMNS
from campaign_lift.sources.store import StoredTable


class FeedImporter:
    """Maintains three tables under one directory: all parsed ``lines``, clean ``orders`` and a ``quarantine``."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.lines = StoredTable(spark, f"{base_path}/lines")
        self.orders = Ledger(spark, f"{base_path}/orders")
        self.quarantine = StoredTable(spark, f"{base_path}/quarantine")

    def add(self, feed: DataFrame) -> None:
        """Ingest new lines and resume any interrupted import."""
        if self.lines.exists():
            feed = feed.join(self.lines.read(), "line_id", "left_anti")
        has_defect = col("defect").isNotNull()
        parsed = parse_feed(feed).withColumn(
            "payload", when(has_defect, col("payload"))
        )
        self.lines.append(parsed, len(self.lines.batches()) + 1)
        completed_batches = set(self.quarantine.batches())
        for batch_id in self.lines.batches():
            if batch_id not in completed_batches:
                lines = self.lines.read_batch(batch_id)
                self.orders.add(load_purchases(lines), batch_id)
                self.quarantine.append(
                    lines.filter(has_defect).drop(*ORDER_COLUMNS), batch_id
                )

    def statuses(self) -> DataFrame:
        """Return each line's order columns and ``status``: malformed, invalid, duplicate or accepted.

        Among valid lines that match on all four order columns, the one with the lowest id is accepted.
        """
        lines = self.lines.read()
        accepted = (
            lines.filter(col("defect").isNull())
            .groupBy(*ORDER_COLUMNS)
            .agg(F.min("line_id").alias("line_id"))
            .select("line_id", lit("accepted").alias("first_copy"))
        )
        status = coalesce("defect", "first_copy", lit("duplicate")).alias("status")
        return lines.join(accepted, "line_id", "left").select(
            "line_id", status, *ORDER_COLUMNS
        )
