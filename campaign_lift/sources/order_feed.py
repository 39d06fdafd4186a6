"""Strictly parse a reseller's JSON Lines order feed without failing the job on bad records.

A line looks like ``{"id": 7, "buyer": {"id": 5}, "created_at": "2024-01-03T12:00:00",
"total": "45.90"}``. Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    greatest,
    lit,
    md5,
    schema_of_variant,
    struct,
    when,
)

from campaign_lift.functions.columns import alias_columns
from campaign_lift.sources.schemas import ID, MONEY, ORDER_COLUMNS, TIME

# The only accepted timestamp and amount formats.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
AMOUNT_PATTERN = r"\A-?\d{1,16}\.\d\d\z"

# Variants preserve the JSON type, so validation can distinguish 45.90 from "45.90" and "7" from 7.
_PAYLOAD_SCHEMA = (
    "id variant, buyer struct<id variant>, created_at variant, total variant"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse the ``payload`` column, adding the four order columns and a ``defect`` column.

    ``defect`` is 'malformed' unless the payload is exactly one JSON object, 'invalid' if a field is
    missing or has the wrong type or format, and otherwise null. Rows with a defect have null order columns.
    """
    record = col("_record")
    order_fields = {
        "order_id": _extract_integer(record["id"]),
        "customer_id": _extract_integer(record["buyer"]["id"]),
        "order_ts": _extract_matching_string(
            record["created_at"], TIME_PATTERN
        ).try_cast(TIME),
        "amount": _extract_matching_string(record["total"], AMOUNT_PATTERN).try_cast(
            MONEY
        ),
    }
    parsed = lines.withColumn(
        "_record", from_json("payload", _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    parsed = parsed.select(
        *lines.columns,
        *alias_columns(_is_one_object=_is_one_object("payload"), **order_fields),
    )
    has_null_field = greatest(*[col(name).isNull() for name in ORDER_COLUMNS])
    defect = when(col("_is_one_object"), when(has_null_field, "invalid")).otherwise(
        "malformed"
    )
    return parsed.select(
        *lines.columns,
        defect.alias("defect"),
        *[when(defect.isNull(), col(name)).alias(name) for name in ORDER_COLUMNS],
    )


def _is_one_object(column_name: str) -> Column:
    """Check whether a string column contains exactly one well-formed JSON object and nothing else.

    Spark stops after the first value and ignores trailing text, so the string is wrapped in an array
    followed by a sentinel: its own digest, which it cannot contain. The schema omits the payload's fields
    because Spark tolerates syntax errors inside the fields that it reads.
    """
    digest = md5(column_name)
    wrapped = concat(lit("["), column_name, lit(',{"_digest":"'), digest, lit('"}]'))
    expected = array(
        *[
            struct(value.alias("_digest"))
            for value in (lit(None).cast("string"), digest)
        ]
    )
    return (
        from_json(wrapped, "array<struct<_digest string>>", _STRICT_JSON_OPTIONS)
        == expected
    )


def _extract_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(ID))


def _extract_matching_string(value: Column, pattern: str) -> Column:
    text = value.try_cast("string")
    return when((schema_of_variant(value) == "STRING") & text.rlike(pattern), text)
