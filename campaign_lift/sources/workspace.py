"""Scratch space and file system helpers for storage shared by all executors.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="campaign-lift-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_json_atomic(spark: SparkSession, path: str, metadata: dict) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"{path} could not be created")


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json_atomic``. Return an empty dict if it is missing or empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes() or "{}")
    finally:
        stream.close()


def write_temp_parquet(df: DataFrame) -> str:
    """Write ``df`` to a new Parquet directory that is deleted on application exit, and return its path.

    The upstream shuffle files are not read again, so Spark is configured to clean them up
    immediately rather than at a later garbage collection.
    """
    path = make_unique_path(df.sparkSession, "scratch")
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back.

    This truncates lineage in iterative jobs and avoids recomputation when a DataFrame is reused. Unlike
    a cache, the copy survives executor loss, and its actual size is known when later joins are planned.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_temp_parquet(df))
