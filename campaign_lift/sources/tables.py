"""Conform input tables to the library's schemas, failing fast on missing columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from campaign_lift.sources.schemas import ID, TEXT, InputTable

ColumnMapping = Mapping[str, str]
"""Mapping from the library's column names to those of the source table."""


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


def table_path(data_dir: str, table: InputTable) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    column_mapping: ColumnMapping | None = None,
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` and conform it to its declared schema.

    Passing the schema to the Parquet reader would fill a missing column with nulls, and every row
    would then be dropped as incomplete. The stored schema is validated instead.
    """
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table)), table, column_mapping
    )


def conform_to_schema(
    df: DataFrame, table: InputTable, column_mapping: ColumnMapping | None = None
) -> DataFrame:
    """Select, rename and cast the columns of ``df`` to match a declared schema.

    Values that cannot be cast, such as an infinite amount, become null. String ids are not cast,
    so tables keyed by tokens are also supported.
    """
    column_mapping = column_mapping or {}
    if unknown_columns := sorted(set(column_mapping) - set(table.schema.names)):
        raise ValueError(
            f"{table.name} has no column to map called {', '.join(unknown_columns)}"
        )
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    select_exprs, missing_columns = [], []
    for field in table.schema:
        source_name = column_mapping.get(field.name, field.name)
        source_type = source_types.get(source_name.lower())
        target_type = field.dataType.simpleString()
        quoted_name = "`" + source_name.replace("`", "``") + "`"
        if source_type == field.dataType or (field.dataType, source_type) == (ID, TEXT):
            select_exprs.append(f"{quoted_name} AS {field.name}")
        elif source_type is not None:
            select_exprs.append(
                f"try_cast({quoted_name} AS {target_type}) AS {field.name}"
            )
        elif field.name in table.optional and field.name not in column_mapping:
            select_exprs.append(f"cast(NULL AS {target_type}) AS {field.name}")
        else:
            missing_columns.append(source_name)
    if missing_columns:
        raise MissingColumnError(
            f"{table.name} lacks {', '.join(missing_columns)}; it has {', '.join(df.columns)}"
        )
    return df.selectExpr(*select_exprs)
