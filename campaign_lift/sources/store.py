"""Result tables with atomic overwrites, appends and upserts on plain Parquet.

Each write goes to a new numbered directory and is committed by writing a marker file. A job that
fails midway therefore leaves the table unchanged, and readers never see a partial write.
This module never deletes data: directories older than the latest ``full`` commit are no longer
read and can be left to the storage retention policy.

A commit can carry metadata (``note``), such as the inputs it was built from. The metadata is stored
in the marker, so it is committed with the data. A commit without metadata inherits the previous one's.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from campaign_lift.sources.workspace import (
    resolve_hadoop_path,
    read_json_metadata,
    write_json_atomic,
)

BatchId = int | str
CommitMetadata = dict | list | str | int | None

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_DIR_PATTERN = re.compile(r"(\d{8})-(full|append|upsert)-([\w.-]+)")
_TOMBSTONE_COLUMN = "_cleared"
_TOMBSTONE_FIELD = StructField(_TOMBSTONE_COLUMN, BooleanType())


class _Commit(NamedTuple):
    number: int
    kind: str
    batch: str

    @property
    def folder(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.batch}"


class StoredTable:
    """A Parquet table that supports full overwrites and idempotent batch appends."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [commit.batch for commit in self._writes()]

    def exists(self) -> bool:
        return bool(self.batches())

    def has(self, batch: BatchId) -> bool:
        return str(batch) in self.batches()

    def pieces(self) -> int:
        """Return the number of commits that a read has to merge."""
        return len(self._current_writes())

    def note(self) -> CommitMetadata:
        """Return the metadata of the latest commit."""
        commits = self._writes()
        return self._marker(commits[-1]).get("note") if commits else None

    def notes(self) -> dict[str, CommitMetadata]:
        """Return the metadata of each commit in the current snapshot, keyed by directory name."""
        return {
            commit.folder: self._marker(commit).get("note")
            for commit in self._current_writes()
        }

    def replace(
        self, df: DataFrame, batch: BatchId = "all", note: CommitMetadata = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._scan([self._write(df, "full", batch, note)])

    def append(
        self, df: DataFrame, batch: BatchId, note: CommitMetadata = None
    ) -> None:
        """Append ``df``, unless the batch is already committed."""
        if not self.has(batch):
            self._write(df, "append", batch, note)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. The ``partition_by`` column is not returned."""
        commits = self._current_writes()
        if any(commit.kind == "upsert" for commit in commits):
            raise ValueError(f"{self.path} is updated by key; read it as a KeyedTable")
        return self._scan(commits, partitions=partitions)

    def read_batch(self, batch: BatchId) -> DataFrame:
        """Read the rows written by one batch."""
        return self._scan([self._write_of(batch)])

    def folder(self) -> str:
        """Return the directory of the latest commit, for tools that read plain Parquet."""
        return f"{self.path}/{self._current_writes()[-1].folder}"

    def _paths(self, pattern: str) -> list[str]:
        fs, glob_path = resolve_hadoop_path(self.spark, f"{self.path}/{pattern}")
        return [
            status.getPath().toString() for status in fs.globStatus(glob_path) or []
        ]

    def _folders(self, pattern: str) -> list[_Commit]:
        dir_names = [
            path.removesuffix(f"/{_COMMIT_MARKER}").split("/")[-1]
            for path in self._paths(pattern)
        ]
        return sorted(
            _Commit(int(match[1]), match[2], match[3])
            for match in map(_COMMIT_DIR_PATTERN.fullmatch, dir_names)
            if match
        )

    def _marker(self, commit: _Commit) -> dict:
        return read_json_metadata(
            self.spark, f"{self.path}/{commit.folder}/{_COMMIT_MARKER}"
        )

    def _writes(self) -> list[_Commit]:
        return self._folders(f"*/{_COMMIT_MARKER}")

    def _write_of(self, batch: BatchId) -> _Commit:
        return min(commit for commit in self._writes() if commit.batch == str(batch))

    def _current_writes(self) -> list[_Commit]:
        """Return the latest full commit and all later commits."""
        commits = self._writes()
        if not commits:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base_number = max(
            (commit.number for commit in commits if commit.kind == "full"), default=0
        )
        return [commit for commit in commits if commit.number >= base_number]

    def _write(
        self, df: DataFrame, kind: str, batch: BatchId, note: CommitMetadata
    ) -> _Commit:
        commit = _Commit(
            max((existing.number for existing in self._folders("*")), default=0) + 1,
            kind,
            str(batch),
        )
        if not _COMMIT_DIR_PATTERN.fullmatch(commit.folder):
            raise ValueError(
                f"a batch id may hold only letters, digits, '_', '.' and '-': {batch!r}"
            )
        partition_columns = [self.partition_by] if self.partition_by else []
        df.write.partitionBy(partition_columns).parquet(f"{self.path}/{commit.folder}")
        schema = df.drop(_TOMBSTONE_COLUMN, *partition_columns).schema.jsonValue()
        marker = {"schema": schema, "note": self.note() if note is None else note}
        write_json_atomic(
            self.spark, f"{self.path}/{commit.folder}/{_COMMIT_MARKER}", marker
        )
        return commit

    def _scan(
        self,
        commits: Sequence[_Commit],
        *extra_fields: StructField,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        stored_schema = self._marker(commits[0]).get("schema")
        if stored_schema:
            schema = StructType.fromJson(stored_schema)
        else:
            # Tables written by earlier versions have an empty marker and are not partitioned.
            schema = self.spark.read.parquet(paths[0]).drop(_TOMBSTONE_COLUMN).schema
        if self.partition_by and stored_schema:
            value_glob = (
                "*"
                if partitions is None
                else "{" + ",".join(map(str, partitions)) + "}"
            )
            paths = [
                path
                for commit in commits
                for path in self._paths(
                    f"{commit.folder}/{self.partition_by}={value_glob}"
                )
            ]
        return self.spark.read.schema(StructType([*schema, *extra_fields])).parquet(
            *paths
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with upserts by key, implementing ``MERGE`` as an anti-join and a union.

    An upsert writes only the changed rows. After ``compact_after`` upserts the table is compacted
    into a full commit, which bounds the cost of a read.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], compact_after: int = 8
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.compact_after = compact_after

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId,
        clear: DataFrame | None = None,
        note: CommitMetadata = None,
    ) -> None:
        """Replace all stored rows for the keys in ``df``, unless the batch is already committed.

        Stored rows for the keys in ``clear`` are deleted even if ``df`` has no replacements. Keys
        must not be null.
        """
        if self.has(batch):
            return
        if not self.exists():
            self.replace(df, batch, note)
            return
        changes = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if clear is not None:
            tombstones = clear.select(*self.key, lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, "upsert", batch, note)
        if self.pieces() > self.compact_after:
            self.replace(self.read(), batch)

    def read_batch(self, batch: BatchId) -> DataFrame:
        batch_df = self._scan([self._write_of(batch)], _TOMBSTONE_FIELD)
        return batch_df.filter(~col(_TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
            _TOMBSTONE_COLUMN
        )

    def read(self) -> DataFrame:
        base_commit, *upserts = self._current_writes()
        base_df = self._scan([base_commit])
        if not upserts:
            return base_df
        changes = reduce(
            DataFrame.union,
            [
                self._scan([commit], _TOMBSTONE_FIELD).withColumn(
                    "_write", lit(commit.number)
                )
                for commit in upserts
            ],
        )
        latest_df = (
            changes.withColumn(
                "_latest", F.max("_write").over(Window.partitionBy(*self.key))
            )
            .filter((col("_write") == col("_latest")) & ~col(_TOMBSTONE_COLUMN))
            .select(*base_df.columns)
        )
        return latest_df.unionByName(
            self._untouched(base_df, changes.select(*self.key))
        )

    def _untouched(self, base_df: DataFrame, changed_keys: DataFrame) -> DataFrame:
        """Return the base rows not in ``changed_keys``. Tables with many rows per key should salt this join."""
        return base_df.join(changed_keys, self.key, "left_anti")
