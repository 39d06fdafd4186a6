"""Small test datasets. All customers, orders and feed lines are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(18, 2)

TABLE_SCHEMAS = {
    "purchases": {
        "order_id": ID,
        "customer_id": ID,
        "order_ts": TIME,
        "amount": MONEY,
        "received_ts": TIME,
        "channel": TEXT,
    },
    "assignments": {
        "customer_id": ID,
        "arm": TEXT,
        "segment": TEXT,
        "coupon_type": TEXT,
        "coupon_value": MONEY,
    },
    "shoppers": {
        "customer_id": ID,
        "signup_ts": TIME,
        "market": TEXT,
        "acquisition": TEXT,
    },
    "coupons": {
        "coupon_id": ID,
        "customer_id": ID,
        "coupon_type": TEXT,
        "coupon_value": MONEY,
        "issued_ts": TIME,
        "expires_ts": TIME,
    },
    "coupon_events": {
        "event_id": ID,
        "coupon_id": ID,
        "customer_id": ID,
        "event_type": TEXT,
        "event_ts": TIME,
        "order_id": ID,
        "discount": MONEY,
        "received_ts": TIME,
    },
    "order_changes": {
        "change_id": ID,
        "order_id": ID,
        "change_type": TEXT,
        "customer_id": ID,
        "order_ts": TIME,
        "amount": MONEY,
        "changed_ts": TIME,
        "received_ts": TIME,
    },
    "order_feed": {"line_id": ID, "file_name": TEXT, "payload": TEXT},
    "device_logins": {"device_id": TEXT, "customer_id": ID},
    "study_windows": {
        "window_id": ID,
        "lookback_start": TIME,
        "pre_start": TIME,
        "post_start": TIME,
        "post_end": TIME,
    },
    "retest_assignments": {
        "customer_id": ID,
        "segment": TEXT,
        "coupon_type": TEXT,
        "coupon_value": MONEY,
        "probability": MONEY,
    },
    "retest_orders": {
        "order_id": ID,
        "customer_id": ID,
        "order_ts": TIME,
        "amount": MONEY,
        "discount": MONEY,
        "margin": MONEY,
    },
}

Tables = dict[str, list[tuple]]

ONE_MICROSECOND = timedelta(microseconds=1)
HIGH_VOLUME_CUSTOMER_ID = 1


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows as Parquet. Timestamps and decimals may be strings; omitted trailing values become null."""
    parsers = {TIME: datetime.fromisoformat, MONEY: Decimal}
    schema = pa.schema(TABLE_SCHEMAS[name])
    records = [
        {
            field.name: (
                parsers.get(field.type, str)(value) if isinstance(value, str) else value
            )
            for field, value in pairs
        }
        for pairs in (zip(schema, row, strict=False) for row in rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_dataset(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables to a data directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def worked_example() -> Tables:
    """Build a nine-customer dataset small enough to verify every metric by hand."""
    orders = [
        (1, 1, "2023-11-10", "20"),
        (2, 1, "2023-12-01", "10"),
        (3, 1, "2024-01-01", "20"),
        (4, 1, "2024-01-15", "30"),
        (4, 1, "2024-01-15", "30"),
        (5, 2, "2023-09-05", "15"),
        (6, 2, "2023-12-31 23:59:59.999999", "40"),
        (7, 2, "2024-01-10", "10"),
        (8, 2, "2024-01-10", "30"),
        (9, 3, "2023-12-12", "50"),
        (10, 4, "2023-10-01", "25"),
        (11, 4, "2024-01-20", "200"),
        (12, 6, "2023-11-20", "30"),
        (13, 6, "2023-12-05", "20"),
        (14, 6, "2024-01-05", "25"),
        (15, 7, "2023-08-01", "10"),
        (16, 7, "2023-12-18", "30"),
        (17, 7, "2024-01-08", "35"),
        (18, 7, "2024-01-22", "45"),
        (19, 8, "2023-12-20", "30"),
        (20, 8, "2024-02-01", "60"),
        (21, 10, "2024-01-03", "99"),
        (22, 99, "2024-01-04", "77"),
        (23, None, "2024-01-06", "12"),
    ]
    test_ids = (1, 1, 2, 3, 4, 5, 10)
    control_ids = (6, 7, 8, 9, 10)
    return {
        "purchases": [(*order, order[2]) for order in orders],
        "assignments": [(id_, "test") for id_ in test_ids]
        + [(id_, "control") for id_ in control_ids],
    }


def awkward() -> Tables:
    """Build an edge-case dataset with ties, nulls, duplicates, boundary values and one high-volume customer."""
    rng = random.Random(7)
    customer_ids = [-5, 0, *range(2, 200), 2**62]
    purchases = _generate_edge_case_purchases(rng, customer_ids)
    january_orders = [
        row for row in purchases if row[2] and (row[2].year, row[2].month) == (2024, 1)
    ]
    return {
        "purchases": purchases,
        "assignments": _generate_edge_case_assignments(rng, customer_ids),
        "shoppers": [
            (
                id_,
                datetime(2021, 1, 1),
                rng.choice(["Ümbrel", "d'Ouro", None]),
                rng.choice(["organic", None]),
            )
            for id_ in [HIGH_VOLUME_CUSTOMER_ID, *customer_ids[5:], 900, 901]
        ],
        **_generate_edge_case_coupons(rng, january_orders),
        "order_changes": _generate_edge_case_changes(rng, purchases),
        "order_feed": _generate_edge_case_feed(rng, january_orders),
        "device_logins": _generate_edge_case_logins(rng, customer_ids),
        **_generate_edge_case_retest(rng, customer_ids),
        "study_windows": [
            (1, "2023-11-01", "2023-12-01", "2024-01-01", "2024-02-01"),
            (2, "2023-11-01", "2023-12-01", "2024-01-01", "2024-02-01"),
            (3, "2023-12-31 23:58", "2024-01-01", "2024-01-01 00:02", "2024-01-04"),
            (4, "1960-01-01", "2022-06-15 08:00", "2024-03-10 02:30", "2100-01-01"),
            (5, "2030-01-01", "2030-02-01", "2030-03-01", "2030-04-01"),
            (6, "2023-12-01", "2023-12-01", "2024-01-01", "2024-02-01"),
            (7, "2023-11-01", "2023-12-01", "2024-01-01", "2023-02-01"),
            (8, None, "2023-12-01", "2024-01-01", "2024-02-01"),
        ],
    }


def lopsided() -> Tables:
    """Build the edge-case dataset with a single control customer, who has no orders."""
    tables = awkward()
    non_control_rows = [row for row in tables["assignments"] if row[1] != "control"]
    return tables | {"assignments": [*non_control_rows, (900, "control", "budget")]}


def controls_only() -> Tables:
    tables = awkward()
    return tables | {
        "assignments": [row for row in tables["assignments"] if row[1] != "test"]
    }


DATASET_BUILDERS = {
    "worked_example": worked_example,
    "awkward": awkward,
    "lopsided": lopsided,
    "controls_only": controls_only,
    "empty": dict,
}


def _inject_nulls_and_duplicates(
    rng: random.Random, rows: list[tuple], nullable: Sequence[int]
) -> list[tuple]:
    """Set a few values in the nullable columns to null, duplicate a few rows and randomise the row order."""
    rows = [
        tuple(
            None if index in nullable and rng.random() < 0.02 else value
            for index, value in enumerate(row)
        )
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_edge_case_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp at, next to, or at a meaningful offset from a period boundary or daylight-saving gap."""
    bounds = [
        "2022-01-01",
        "2022-12-01",
        "2023-01-01",
        "2023-11-01",
        "2024-03-10 02:30",
        "2024-04-01",
        "2025-01-01",
    ]
    anchor = datetime.fromisoformat(
        rng.choice([*bounds, *["2023-12-01", "2024-01-01", "2024-02-01"] * 2])
    )
    offset = rng.choice(
        [
            timedelta(seconds=120 * rng.randrange(3)),
            timedelta(days=rng.choice([3, 7, 28, 30, 60])),
        ]
        + [timedelta(minutes=rng.randrange(300 * 24 * 60))]
    )
    return (
        anchor
        + rng.choice([-1, 1]) * offset
        + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
    )


def _generate_edge_case_amount(rng: random.Random) -> Decimal:
    common_amounts = [
        "10",
        "10",
        "25",
        "40",
        "50",
        "0.01",
        "0",
        "-50",
        "-0.05",
        "49.99",
    ]
    return (
        Decimal(rng.choice(common_amounts))
        if rng.random() < 0.8
        else Decimal(rng.randrange(30_000)) / 100
    )


def _generate_edge_case_purchases(
    rng: random.Random, customer_ids: list[int]
) -> list[tuple]:
    purchase_weights = [
        1 + index % 9 * (index % 4) for index in range(len(customer_ids))
    ]
    buyers = [HIGH_VOLUME_CUSTOMER_ID] * 700 + rng.choices(
        customer_ids, purchase_weights, k=1400
    )
    orders = [
        (
            rng.randrange(6000),
            buyer,
            _generate_edge_case_timestamp(rng),
            _generate_edge_case_amount(rng),
        )
        for buyer in buyers
    ]
    orders += [
        (7, buyer, datetime(2024, 1, 2, 12), _generate_edge_case_amount(rng))
        for buyer in rng.choices(buyers, k=40)
    ]
    orders += [(7000, 3, datetime(2024, 1, 9), Decimal("9876543.21"))]
    orders += [
        (7001, 5, order_ts, Decimal(1))
        for order_ts in (datetime(1969, 12, 31, 23), datetime(202, 1, 5))
    ]
    delays = [
        timedelta(hours=-1),
        timedelta(0),
        timedelta(hours=72),
        timedelta(hours=72) + ONE_MICROSECOND,
        timedelta(days=50),
    ]
    channels = ["app", " APP", "web ", "", None]
    return [
        (
            *order,
            (order[2] or datetime(2024, 1, 1)) + rng.choice(delays),
            rng.choice(channels),
        )
        for order in _inject_nulls_and_duplicates(rng, orders, nullable=range(4))
    ]


def _generate_edge_case_assignments(
    rng: random.Random, customer_ids: list[int]
) -> list[tuple]:
    offers = [("fixed", "10"), ("fixed", "20"), ("percent", "10"), ("Fixed", None)]
    rows = []
    for customer_id in [
        *customer_ids[:-20],
        *customer_ids[-10:],
        *rng.sample(customer_ids, 8),
        950,
        951,
    ]:
        arm = rng.choices(
            ["test", "control", "Test", " control", ""], [25, 20, 1, 1, 1]
        )[0]
        segments = ["budget", "prémium", "all", None, "staff" if arm == "test" else ""]
        segment = rng.choices(segments, [9, 4, 2, 2, 1])[0]
        rows.append(
            (
                customer_id,
                arm,
                segment,
                *(rng.choice(offers) if arm == "test" else (None, None)),
            )
        )
    return [
        (HIGH_VOLUME_CUSTOMER_ID, "test", "budget", "fixed", "10"),
        *_inject_nulls_and_duplicates(rng, rows, nullable=range(5)),
    ]


def _generate_edge_case_coupons(rng: random.Random, orders: list[tuple]) -> Tables:
    coupons, events = [], []
    quarter_hour = timedelta(minutes=15)
    offsets = [
        timedelta(0),
        quarter_hour,
        quarter_hour + ONE_MICROSECOND,
        timedelta(hours=72),
        timedelta(days=4),
    ]
    for index, (order_id, buyer, order_ts, *_) in enumerate(rng.choices(orders, k=120)):
        issued = order_ts - rng.choice(offsets)
        expires = rng.choice([None, order_ts, order_ts + timedelta(days=9)])
        offer = rng.choice(["fixed", None]), rng.choice(["10", None])
        coupons.append((index, buyer or 0, *offer, issued, expires))
        for event_type in rng.choices(
            ["sent", "opened", "redeemed", "bounced", "Redeemed"], [3, 5, 4, 1, 1], k=6
        ):
            event_ts = order_ts + rng.choice([-1, 1]) * rng.choice(offsets)
            coupon_id = rng.choices([index, 0, 999], [6, 3, 1])[0]
            event_order_id = rng.choices([order_id, 7, -1], [6, 3, 1])[0]
            received_ts = event_ts + timedelta(days=rng.choice([0, 45, -400]))
            events.append(
                (
                    coupon_id,
                    buyer,
                    event_type,
                    event_ts,
                    event_order_id,
                    rng.choice(["10", "4.55"]),
                    received_ts,
                )
            )
    event_ids = rng.sample(range(9999), len(events))
    event_rows = [
        (event_id, *event) for event_id, event in zip(event_ids, events, strict=True)
    ]
    return {
        "coupons": coupons,
        "coupon_events": _inject_nulls_and_duplicates(
            rng, event_rows, nullable=(1, 2, 5, 6)
        ),
    }


def _generate_edge_case_changes(
    rng: random.Random, purchases: list[tuple]
) -> list[tuple]:
    order_ids = [
        7,
        9001,
        9002,
        *[row[0] for row in purchases[:120] if row[0] is not None],
    ]
    rows = []
    for change_id in rng.sample(range(9999), 300):
        change_type = rng.choices(
            ["upsert", "delete", "review", "Delete"], [6, 3, 1, 1]
        )[0]
        order_values = (
            rng.randrange(60),
            _generate_edge_case_timestamp(rng),
            _generate_edge_case_amount(rng),
        )
        changed_ts = datetime(2024, 1, rng.randrange(1, 4))
        rows.append(
            (
                change_id,
                rng.choice(order_ids),
                change_type,
                *order_values,
                changed_ts,
                _generate_edge_case_timestamp(rng),
            )
        )
    return _inject_nulls_and_duplicates(rng, rows, nullable=(3, 4, 5))


def _generate_edge_case_feed(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    payloads = [None, "", "export interrupted"]
    for order_id, buyer, order_ts, amount, *_ in rng.choices(orders[:60], k=120):
        total = None if amount is None else f"{amount:.2f}"
        line = json.dumps(
            {
                "id": order_id,
                "buyer": {"id": buyer},
                "created_at": order_ts.isoformat(),
                "total": total,
            }
        )
        payloads.append(
            rng.choices(
                [line, line[:30], line.replace('"buyer"', '"seller"')], [8, 1, 1]
            )[0]
        )
    return [
        (line_id, "orders.jsonl", payload) for line_id, payload in enumerate(payloads)
    ]


def _generate_edge_case_logins(
    rng: random.Random, customer_ids: list[int]
) -> list[tuple]:
    chain = rng.sample(customer_ids[:90], 90)
    rows = [
        (f"chain-{index}", account)
        for index in range(len(chain) - 1)
        for account in chain[index : index + 2]
    ]
    rows += [("kiosk", account) for account in customer_ids[90:130]]
    rows += [
        (f"home-{owner}", account)
        for owner in customer_ids[130:160]
        for account in (owner, HIGH_VOLUME_CUSTOMER_ID)
    ]
    rows += [
        (rng.choice([None, "tv", "TV", f"own-{account}"]), account)
        for account in customer_ids[160:]
    ]
    return _inject_nulls_and_duplicates(rng, rows, nullable=(0, 1))


def _generate_edge_case_retest(rng: random.Random, customer_ids: list[int]) -> Tables:
    offers = [
        (None, None),
        (None, None),
        ("fixed", "10"),
        ("fixed", "20"),
        ("percent", "10"),
    ]
    segments = ["budget", "all", None]
    probabilities = ["0.15", "0.4", "0.4", "0"]
    assignments = [
        (id_, rng.choice(segments), *rng.choice(offers), rng.choice(probabilities))
        for id_ in [*customer_ids, *customer_ids[:9]]
    ]
    orders = []
    for order_id, buyer in enumerate(
        rng.choices([*customer_ids, *[HIGH_VOLUME_CUSTOMER_ID] * 50], k=900)
    ):
        order_ts = datetime(2025, rng.randrange(4, 9), 1) + rng.choice(
            [-ONE_MICROSECOND, timedelta(0), timedelta(days=9)]
        )
        orders.append(
            (
                order_id,
                buyer,
                order_ts,
                _generate_edge_case_amount(rng),
                rng.choice(["0", "10"]),
                "3.10",
            )
        )
    return {
        "retest_assignments": [
            (900, "no controls", "fixed", "10", "1"),
            *_inject_nulls_and_duplicates(rng, assignments, range(5)),
        ],
        "retest_orders": _inject_nulls_and_duplicates(
            rng, orders, nullable=range(1, 6)
        ),
    }
