"""Read tables as streams and run jobs on their micro-batches.

Orders can arrive weeks late and must still be counted exactly once, so no watermark can be set, and
Spark's state store would grow without bound. Jobs keep their state in stored tables instead, whose
writes are idempotent per batch id: replaying a batch after a restart has no effect. Batch ids come
from the checkpoint, so a checkpoint and its tables must be kept or deleted together.
"""

from __future__ import annotations

import math
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from campaign_lift.sources.provenance import list_file_versions
from campaign_lift.sources.schemas import InputTable
from campaign_lift.sources.store import StoredTable
from campaign_lift.sources.tables import conform_to_schema, table_path

_ROWS_PER_FILE = 250_000


class StreamJob(Protocol):
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's stored tables."""

    def result(self) -> DataFrame:
        """Return the job's result as of the latest batch."""


def read_stream(
    spark: SparkSession, input_dir: str, table: InputTable, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``, using the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    work_dir: str,
    num_batches: int,
) -> DataFrame:
    """Replay a stored table as a stream, splitting data added since the last run into ``num_batches`` batches.

    Spark's file source can neither split a file nor detect that one was rewritten, so each new or
    modified file is first staged under ``work_dir`` in ``received_ts`` order, and its name, size and
    modification time are recorded. Existing rows of a modified file are redelivered (at-least-once delivery).
    """
    source_path = table_path(data_dir, table)
    staging_table = StoredTable(spark, f"{work_dir}/landed_{table.name}")
    metadata_by_commit = staging_table.notes() if staging_table.exists() else {}
    staged_versions = {
        version
        for entry in metadata_by_commit.values()
        for version in entry["versions"]
    }
    new_files = {
        path: version
        for path, version in list_file_versions(spark, source_path).items()
        if version not in staged_versions
    }
    if new_files:
        # Setting basePath preserves the partition columns of a partitioned directory.
        df = conform_to_schema(
            spark.read.option("basePath", data_dir).parquet(*new_files), table
        )
        files_per_batch = max(1, math.ceil(df.count() / num_batches / _ROWS_PER_FILE))
        metadata = {
            "versions": list(new_files.values()),
            "files_per_batch": files_per_batch,
        }
        staging_table.append(
            _partition_by_arrival(df, num_batches * files_per_batch),
            len(metadata_by_commit),
            metadata,
        )
    committed_glob = f"{staging_table.path}/{{{','.join(staging_table.notes())}}}"
    return read_stream(
        spark, committed_glob, table, staging_table.note()["files_per_batch"]
    )


def start(
    stream: DataFrame, job: StreamJob, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a job that triggers every ``interval`` (e.g. '1 minute'), or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(job.process).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def run_available_now(stream: DataFrame, job: StreamJob, output_dir: str) -> DataFrame:
    """Process all data that has arrived since the checkpoint in ``output_dir`` and return the job's result."""
    start(stream, job, f"{output_dir}/checkpoint").awaitTermination()
    return job.result()


def _partition_by_arrival(df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition by arrival time, with a row id as tiebreaker to keep partitions evenly sized."""
    with_row_id = df.withColumn("_row", monotonically_increasing_id())
    return with_row_id.repartitionByRange(num_partitions, "received_ts", "_row").drop(
        "_row"
    )
