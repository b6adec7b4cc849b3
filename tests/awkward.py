"""Generate a small random export full of edge cases. All data is synthetic.

Keys are skewed: one session, one customer and one product each account for a third of the rows.
Timestamps are coarse-grained, so they tie and fall exactly on window, lookback and retention
boundaries, or one microsecond to either side.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests import rows
from tillstream import schemas
from tillstream.functions.routing import EVENT_TYPES, TOPICS
from tillstream.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tillstream.plans.defaults import AS_OF
from tillstream.sources.dataset import WRITE_LOGS

COLUMNS = {
    "event_log": schemas.EVENT_LOG_SCHEMA,
    "topic_records": schemas.RECORD_SCHEMA,
    "outbox_events": schemas.EVENT_SCHEMA,
    "request_counters": schemas.REQUEST_COUNTER_COLUMNS,
    "scrape_results": schemas.SCRAPE_RESULT_COLUMNS,
    "known_values": schemas.KNOWN_VALUE_COLUMNS,
    **{name: table.columns for table, name in WRITE_LOGS.items()},
}

KNOWN_VALUES = {
    "event_type": EVENT_TYPES,
    "category": ("Books", "Café", "Toys"),
    "country": ("Velmoria", "北岚"),
    "device": ("Phone", "PHONE", "Laptop"),
    "payment_method": ("Wallet", "Invoice"),
}
_FREQUENT_TYPES = (
    "product_view",
    "product_view",
    "purchase",
    "payment",
    "add_to_cart",
    "checkout",
)
_FIELD_VALUES = {
    "event_type": (
        *EVENT_TYPES,
        *_FREQUENT_TYPES * 3,
        "",
        "PURCHASE",
        "purchase ",
        "login>search",
    ),
    "category": (*KNOWN_VALUES["category"], "Café", " books", "", "😀", "～"),
    "country": (*KNOWN_VALUES["country"], "velmoria", "é" * 64),
    "device": (*KNOWN_VALUES["device"], "phone ", "😀" * 32),
    "payment_method": (*KNOWN_VALUES["payment_method"], 'a "b" \\ c\n'),
}
_LOGGED_PRICES = (
    "10.00",
    "10.00",
    "10.00",
    "0.01",
    "0.00",
    "-3.33",
    "19.99",
    "99999999.99",
)
_PAYLOAD_PRICES = (
    10,
    19.99,
    1.005,
    -0.125,
    2.675,
    0.0,
    1e-05,
    0.004999,
    99999999.994,
    99999999.995,
)
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"null",
    b"5",
    b"[]",
    b"{}",
    b"\xff\xfe",
    b'{"event_id":"',
)
_INVALID_FIELDS = (
    *({name: None} for name in schemas.EVENT_SCHEMA),
    {"price": "10.0"},
    {"quantity": "2"},
    {"quantity": 2.5},
    {"quantity": 2**31},
    {"event_time": "yesterday"},
    {"event_time": 1749427200},
    {"customer_id": 5},
    {"event_id": "e1"},
    {"device": "x" * 33},
)


def write_export(folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every export table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, columns in COLUMNS.items():
        pq.write_table(
            rows.make_arrow_table(rows_by_table.get(name, []), columns),
            folder / f"{name}.parquet",
        )
    return str(folder)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rows_by_table = {
        "event_log": [
            _random_log_row(rng, event_number)
            for event_number in rng.sample(range(5000), 2400)
        ],
        "topic_records": _random_records(rng),
        "outbox_events": _with_duplicates(
            rng, [_random_unvalidated_event(rng, i) for i in range(300)]
        ),
        "request_counters": _with_duplicates(rng, _random_counters(rng)),
        "scrape_results": _with_duplicates(rng, _random_scrapes(rng)),
        "known_values": [
            {"field_name": field, "known_value": value}
            for field, values in KNOWN_VALUES.items()
            for value in values
        ],
        **{
            name: _with_duplicates(rng, _random_upserts(rng, table))
            for table, name in WRITE_LOGS.items()
        },
    }
    for table in rows_by_table.values():
        rng.shuffle(table)
    return rows_by_table


def _with_duplicates(rng: random.Random, table: list[dict]) -> list[dict]:
    return table + rng.sample(table, len(table) // 10) + [table[0]] * (len(table) // 2)


def _skewed_id(rng: random.Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}-{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _add_jitter(rng: random.Random, timestamp: datetime) -> datetime:
    return timestamp + rng.choice([0, 0, 0, -1, 1]) * MICROSECOND


def _random_past_minute(rng: random.Random) -> datetime:
    lookback = rng.choice(
        [0 * HOUR, HOUR, 6 * HOUR, *(days * DAY for days in (1, 2, 3, 7, 14, 30, 33))]
    )
    return AS_OF - lookback + rng.choice([-15, -10, -6, -5, -1, 0, 1]) * MINUTE


def _random_event_fields(rng: random.Random) -> dict:
    session_id = _skewed_id(rng, "visit", 300)
    if session_id == "visit-0":
        customer_id = rng.choice(["CUST-0"] * 20 + ["ANON-0"])
    else:
        customer_id = f"CUST-{int(session_id.removeprefix('visit-')) // 2 + (rng.random() < 0.15)}"
    return {
        **{field: rng.choice(values) for field, values in _FIELD_VALUES.items()},
        "session_id": session_id,
        "customer_id": customer_id,
        "product_id": _skewed_id(rng, "PROD", 25),
        "quantity": rng.choice([1, 1, 2, 3, 0, -1] * 10 + [2**31 - 1, -(2**31)]),
    }


def _random_log_row(rng: random.Random, event_number: int) -> dict:
    event_time = _add_jitter(rng, _random_past_minute(rng))
    lag = rng.choice([0, 3, 3, -30, 120, 300, 3600, rng.uniform(0, 200)]) * SECOND
    price = rng.choice(_LOGGED_PRICES)
    return rows.logged(
        event_number,
        **_random_event_fields(rng),
        price=price,
        event_time=event_time,
        ingested_at=_add_jitter(rng, event_time + lag),
        kafka_topic=rng.choice([*TOPICS[:3], "Orders"]),
    )


def _random_records(rng: random.Random) -> list[dict]:
    records, offsets = [], {}
    for tick in sorted(rng.randrange(2000) for _ in range(1500)):
        appended_at = AS_OF + tick * 5 * SECOND
        topic_partition = (
            rng.choice(["orders", "orders", "payments", "t" * 65]),
            rng.choice([0, 0, 1]),
        )
        offsets[topic_partition] = offsets.get(topic_partition, 2**32) + rng.choice(
            [1] * 9 + [2, 40]
        )
        if rng.random() < 0.05:
            payload = rng.choice(_MALFORMED_PAYLOADS)
        elif records and rng.random() < 0.15:
            payload = rng.choice(records)["payload"]
        else:
            payload = _random_payload(rng, appended_at)
        record = (*topic_partition, offsets[topic_partition], appended_at, payload)
        records.append(dict(zip(schemas.RECORD_SCHEMA, record)))
    return records


def _random_payload(rng: random.Random, appended_at: datetime) -> bytes:
    lag = rng.choice([0, 0, 0, -1, 1, 2, 3, 4, 10, 30, 20_000]) * MINUTE
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 120, -570])))
    event_id = rows.make_uuid(rng.randrange(4500, 7000))
    fields = {
        **_random_event_fields(rng),
        "event_id": rng.choice([event_id, event_id, event_id.upper()]),
        "event_time": _add_jitter(rng, appended_at.replace(second=0) - lag).astimezone(
            tz
        ),
        "price": rng.choice(_PAYLOAD_PRICES),
    }
    return rows.payload(
        **{**fields, **(rng.choice(_INVALID_FIELDS) if rng.random() < 0.2 else {})}
    )


def _random_unvalidated_event(rng: random.Random, event_number: int) -> dict:
    row = rows.make_event(event_number, **_random_event_fields(rng))
    row["price"] = rng.choice([*_PAYLOAD_PRICES, float("nan"), float("-inf")])
    row["quantity"] = rng.randint(-1, 5)
    row["event_time"] = _add_jitter(rng, AS_OF + rng.choice([-20, 3, 4]) * HOUR)
    if event_number and rng.random() < 0.1:
        row[rng.choice(list(row))] = None
    return row


def _random_upserts(rng: random.Random, table: schemas.WindowTable) -> list[dict]:
    keys = sorted(
        {
            (_random_past_minute(rng), rng.choice(_FIELD_VALUES[table.key]))
            for _ in range(200)
        }
    )
    return [
        {
            "window_start": start,
            "window_end": start + MINUTE,
            table.key: value,
            "updated_at": start + delay * SECOND,
            **{
                name: (
                    rng.randrange(4)
                    if data_type == "int"
                    else Decimal(rng.randint(-5, 9)) / 4
                )
                for name, data_type in table.figures.items()
            },
        }
        for start, value in keys
        for delay in rng.sample(range(180), rng.randint(1, 5))
    ]


def _random_sample_times(rng: random.Random) -> list[datetime]:
    timestamp, timestamps = AS_OF - 70 * MINUTE, []
    while timestamp < AS_OF + 3 * MINUTE:
        timestamps.append(_add_jitter(rng, timestamp))
        timestamp += rng.choice([10, 10, 20, 20, 30, 60, 60, 290, 300, 480]) * SECOND
    return timestamps


def _random_counters(rng: random.Random) -> list[dict]:
    series = [
        (instance, job, handler, method, "2xx")
        for instance, job in [("a", "api"), ("A", "api"), ("a", "worker")]
        for handler in ("/summary", None)
        for method in ("GET", None)
    ]
    values = [*map(float, range(12)), None, float("nan"), float("inf")]
    return [
        dict(
            zip(
                schemas.REQUEST_COUNTER_COLUMNS,
                (*labels, timestamp, rng.choice(values)),
            )
        )
        for labels in series
        for timestamp in _random_sample_times(rng)
    ]


def _random_scrapes(rng: random.Random) -> list[dict]:
    values = [1.0, 1.0, 0.0, 0.0, 0.5, None, float("nan")]
    return [
        dict(
            zip(
                schemas.SCRAPE_RESULT_COLUMNS,
                (instance, job, timestamp, rng.choice(values)),
            )
        )
        for instance, job in [("a", "api"), ("A", "api"), ("b", "api"), ("a", "worker")]
        for timestamp in _random_sample_times(rng)
    ]
