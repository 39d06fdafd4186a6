"""Check that the feed parser accepts exactly the lines that a strict JSON parser would."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime
from decimal import Decimal

from campaign_lift.sources.order_feed import parse_feed

# Synthetic feed lines, most of them deliberately malformed or invalid.
VALID_LINE = (
    '{"id":7,"buyer":{"id":5},"created_at":"2024-03-10T02:30:00","total":"-45.90"}'
)
FEED_LINES_BY_DEFECT = {
    None: [
        VALID_LINE,
        ' { "total" : "-45.90", "\\u0069d": 7,\n"created_at":"2024-03-10T02:30:00", "buyer": {"x": [], "id": 5} }\n',
        VALID_LINE.replace("}", ',"note":1,"note":{"id":9,"total":"1.00"}}'),
        VALID_LINE.replace("{", '{"comment":"' + "ç]}" * 10_000 + '",', 1),
    ],
    "malformed": [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            "retrying",
            VALID_LINE[:-1],
            f"[{VALID_LINE}]",
            VALID_LINE.replace('"', "'"),
        ],
        *[
            VALID_LINE + suffix
            for suffix in (" x", "}", "]", ",", ",{}]", VALID_LINE, "," + VALID_LINE)
        ],
        *[
            VALID_LINE.replace(":7", value)
            for value in (":NaN", ":07", ':7,"x":"\\q"', ':7,"x":"\t"')
        ],
    ],
    "invalid": [
        "{}",
        *[
            VALID_LINE.replace(":7", value)
            for value in (':"7"', ":7.0", ":7e0", ":true", ":null", f":{2**63}")
        ],
        *[
            VALID_LINE.replace('{"id":5}', buyer)
            for buyer in ("5", '[{"id":5}]', '{"ID":5}', '"{\\"id\\":5}"')
        ],
        *[
            VALID_LINE.replace("2024-03-10", day)
            for day in ("2023-02-29", "10/03/2024", "0000-01-01", " 2024-03-10")
        ],
        *[
            VALID_LINE.replace("T02:30:00", time)
            for time in (" 02:30:00", "T24:00:00", "T02:30:60", "T02:30:00Z")
        ],
        *[
            VALID_LINE.replace('"-45.90"', total)
            for total in ("45.91", '"45,90"', '"45.9"', '"+1.00"', '"1.00\\n"')
        ],
        VALID_LINE.replace("-45", "1" * 17),
    ],
}


def test_feed_lines_are_parsed_strictly(spark):
    lines = [
        (payload, defect)
        for defect, payloads in FEED_LINES_BY_DEFECT.items()
        for payload in payloads
    ]
    for row in parse_feed(
        spark.createDataFrame(lines, "payload string, expected string")
    ).collect():
        values = (
            (7, 5, datetime(2024, 3, 10, 2, 30), Decimal("-45.90"))
            if row.expected is None
            else (None,) * 4
        )
        assert row[2:] == (row.expected, *values), row.payload


def parse_line_strictly(payload):
    """Parse a line with Python's ``json`` module and return its defect type and four order fields."""
    try:
        record = json.loads(payload)
    except ValueError:
        record = None
    match record:
        case {
            "id": int(order_id),
            "buyer": {"id": int(customer_id)},
            "created_at": str(created_at),
            "total": str(total),
        }:
            try:
                order_ts = datetime.strptime(created_at, "%Y-%m-%dT%H:%M:%S")
            except ValueError:
                order_ts = None
            if (
                order_ts
                and order_ts.isoformat() == created_at
                and re.fullmatch(r"-?[0-9]{1,16}\.[0-9]{2}", total)
            ):
                return None, order_id, customer_id, order_ts, Decimal(total)
    return (
        "invalid" if isinstance(record, dict) else "malformed",
        None,
        None,
        None,
        None,
    )


def test_fuzzed_lines_match_reference_parser(spark):
    rng, payloads = random.Random(4), []
    valid_lines = [VALID_LINE, VALID_LINE.replace("}", ',"x":[1,{"y":"z"}]}')]
    for _ in range(20_000):
        chars = list(rng.choice(valid_lines))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ 0-.ex']
            )
        payloads.append(("".join(chars),))
    parsed = parse_feed(spark.createDataFrame(payloads, "payload string")).collect()
    assert [row for row in parsed if row[1:] != parse_line_strictly(row.payload)] == []
