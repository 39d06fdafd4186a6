"""Check that a stored table's inputs and settings have not changed since it was built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when, xxhash64

from campaign_lift.sources.workspace import (
    resolve_hadoop_path,
    read_json_metadata,
    write_json_atomic,
)


class InputsChangedError(RuntimeError):
    """Raised when a change to the inputs or settings is incompatible with a stored table."""


def list_file_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each data file under ``path`` to a version string of its relative path, size and modification time."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    versions = {}
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        status = file_iterator.next()
        file_path = status.getPath().toString()
        relative_path = file_path.removeprefix(root)
        if not any(part.startswith((".", "_")) for part in relative_path.split("/")):
            versions[file_path] = (
                f"{relative_path} {status.getLen()} {status.getModificationTime()}"
            )
    return versions


def checksum(df: DataFrame, condition: Column | None = None) -> Column:
    """An aggregate that changes when a row that meets the condition is added, altered or removed."""
    null_flags = array(*[col(name).isNull() for name in df.columns])
    row_hash = xxhash64(null_flags, *df.columns).cast("decimal(20,0)")
    return coalesce(
        F.sum(row_hash if condition is None else when(condition, row_hash)).cast(
            "string"
        ),
        lit(""),
    )


def compute_checksum(df: DataFrame) -> str:
    return df.agg(checksum(df)).first()[0]


def record_or_validate_settings(
    spark: SparkSession, output_dir: str, **settings: object
) -> None:
    """Record the settings for ``output_dir`` on the first run, and raise ``InputsChangedError`` if they later differ."""
    path = f"{output_dir}/_settings.json"
    current = {name: str(value) for name, value in settings.items()}
    recorded = read_json_metadata(spark, path)
    if not recorded:
        write_json_atomic(spark, path, current)
    elif changed := [name for name in current if current[name] != recorded.get(name)]:
        raise InputsChangedError(
            f"the tables in {output_dir} were made with other {', '.join(changed)}; use a new folder"
        )
