"""Schemas of the input tables. Columns not declared here are ignored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


@dataclass(frozen=True)
class InputTable:
    """An input table's name in the data directory, its schema and its optional columns."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ORDER_FIELDS = {"order_id": ID, "customer_id": ID, "order_ts": TIME, "amount": MONEY}
ORDER_COLUMNS = tuple(_ORDER_FIELDS)

PURCHASES = InputTable("purchases", _build_schema(**_ORDER_FIELDS))
ARRIVING_PURCHASES = InputTable(
    "purchases", _build_schema(**_ORDER_FIELDS, received_ts=TIME)
)
PURCHASES_BY_CHANNEL = InputTable(
    "purchases", _build_schema(**_ORDER_FIELDS, channel=TEXT)
)
ASSIGNMENTS = InputTable(
    "assignments",
    _build_schema(
        customer_id=ID, arm=TEXT, segment=TEXT, coupon_type=TEXT, coupon_value=MONEY
    ),
    optional=("segment", "coupon_type", "coupon_value"),
)
SHOPPERS = InputTable(
    "shoppers", _build_schema(customer_id=ID, market=TEXT, acquisition=TEXT)
)
COUPONS = InputTable(
    "coupons",
    _build_schema(
        coupon_id=ID,
        customer_id=ID,
        coupon_type=TEXT,
        coupon_value=MONEY,
        issued_ts=TIME,
        expires_ts=TIME,
    ),
)
COUPON_EVENTS = InputTable(
    "coupon_events",
    _build_schema(
        event_id=ID,
        coupon_id=ID,
        customer_id=ID,
        event_type=TEXT,
        event_ts=TIME,
        order_id=ID,
        discount=MONEY,
        received_ts=TIME,
    ),
)
ORDER_CHANGES = InputTable(
    "order_changes",
    _build_schema(
        change_id=ID,
        change_type=TEXT,
        **_ORDER_FIELDS,
        changed_ts=TIME,
        received_ts=TIME,
    ),
)
ORDER_FEED = InputTable(
    "order_feed", _build_schema(line_id=ID, file_name=TEXT, payload=TEXT)
)
DEVICE_LOGINS = InputTable(
    "device_logins", _build_schema(device_id=TEXT, customer_id=ID)
)
STUDY_WINDOWS = InputTable(
    "study_windows",
    _build_schema(
        window_id=ID,
        lookback_start=TIME,
        pre_start=TIME,
        post_start=TIME,
        post_end=TIME,
    ),
)
RETEST_ASSIGNMENTS = InputTable(
    "retest_assignments",
    _build_schema(
        customer_id=ID,
        segment=TEXT,
        coupon_type=TEXT,
        coupon_value=MONEY,
        probability=DecimalType(24, 8),
    ),
)
RETEST_ORDERS = InputTable(
    "retest_orders", _build_schema(**_ORDER_FIELDS, discount=MONEY, margin=MONEY)
)
