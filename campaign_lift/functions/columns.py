"""Helpers for aliasing and reshaping columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def stack_rows(
    label_column: str, rows: Mapping[str | int, Mapping[str, ColumnOrName]]
) -> Column:
    """Return a generator expression that unpivots a wide row into one row per key of ``rows``.

    The key is stored in ``label_column``. Unlike ``unpivot``, this supports multiple value columns.
    """
    structs = [
        struct(lit(key).alias(label_column), *alias_columns(**fields))
        for key, fields in rows.items()
    ]
    return inline(array(*structs))


def explode_range(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Explode an inclusive range of integers or dates into rows. Produces no rows if ``last < first``."""
    first, last = as_column(first), as_column(last)
    return explode(when(first <= last, sequence(first, last)))
