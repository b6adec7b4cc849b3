"""Test plans on small inputs with hand-computed results, covering boundary conditions and ties."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests import awkward
from tests.compare import sorted_tuples
from tests.rows import at, make_event, logged, payload, make_uuid
from tillstream.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tillstream.plans.catalog import all_plans
from tillstream.plans.defaults import (
    AS_OF,
    HISTORY_BEFORE,
    OUTBOX_AS_OF,
    RECENT_SINCE,
    RESTART_AT,
)

VIEW = "product_view"
ADD = "add_to_cart"
REMOVE = "remove_from_cart"
BUY = "purchase"
# Maps each plan name to its input tables and sorted expected rows.
EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}


def example(build):
    EXAMPLES[build.__name__] = build()


def log(columns: str, *rows: tuple) -> dict:
    """Build an event log of purchases worth 20, numbered from 1, overriding the given columns."""
    overrides = [dict(zip(columns.split(), row)) for row in rows]
    return {
        "event_log": [logged(number, **row) for number, row in enumerate(overrides, 1)]
    }


def make_record(
    offset: int, appended_at: datetime, content: bytes | None = None, **overrides
) -> dict:
    position = {"topic": "orders", "partition_id": 0, "record_offset": offset}
    return {**position, "appended_at": appended_at, "payload": content, **overrides}


def make_topic_records_input(*payloads: bytes | None) -> dict:
    return {
        "topic_records": [
            make_record(n, at(seconds=n), raw) for n, raw in enumerate(payloads)
        ]
    }


def make_count_upserts_input(*upserts: tuple) -> dict:
    window = {"window_start": at(), "window_end": at(1)}
    columns = ("event_type", "event_count", "updated_at")
    return {
        "event_type_upserts": [
            window | dict(zip(columns, upsert)) for upsert in upserts
        ]
    }


def make_late_records_input() -> dict:
    """Build two micro-batches; the first sets a minute-3 watermark for the entire second batch."""
    times = {
        0: at(5),
        9.999: at(0),
        10: at(3) - MICROSECOND,
        11: at(3),
        12: at(60),
        13: at(4),
    }
    rows = enumerate(times.items())
    return {
        "topic_records": [
            make_record(n, at(0, s), payload(event_time=t)) for n, (s, t) in rows
        ]
    }


def make_scrapes_input() -> dict:
    samples = [
        ("api", at(), 1),
        ("api", at(7.5), 0.5),
        ("api", at(9), 1),
        ("worker", at(6), 1),
    ]
    cols = ("job_name", "scraped_at", "up_value")
    return {
        "scrape_results": [
            {"instance_name": "a", **dict(zip(cols, row))} for row in samples
        ]
    }


@example
def offset_gap_audit():
    rows = [make_record(n, at(n)) for n in (3, 4, 6, 10)] + [
        make_record(8, at(), partition_id=1)
    ]
    gaps = [(5, 5, 1, at(4), at(6)), (7, 9, 3, at(6), at(10))]
    return {"topic_records": rows}, [("orders", 0, *gap) for gap in gaps]


@example
def late_record_audit():
    return make_late_records_input(), [
        ("orders", 0, 2, at(3) - MICROSECOND, at(3), at(3))
    ]


@example
def lateness_tradeoff():
    lossless_rows = [(minutes, 0, 0) for minutes in (5, 10, 30, 60, 1440)]
    return make_late_records_input(), [
        (0, 3, 3 / 6),
        (1, 2, 2 / 6),
        (2, 1, 1 / 6),
        *lossless_rows,
    ]


@example
def broker_partition_load():
    rows = [
        make_record(0, at(), b"ab"),
        make_record(1, at(0, 9.999)),
        make_record(2, at(0, 10), b"c"),
    ]
    rows.append(make_record(0, at(), partition_id=1))
    return {"topic_records": rows}, [
        ("orders", 0, 3, 3, 2, 0.75),
        ("orders", 1, 1, 0, 1, 0.25),
    ]


@example
def quarantine_reason_trend():
    invalid = payload(event_id="x", device=None), payload(event_id="x")
    reasons = [("bad_uuid", 2, 0.5), ("missing:device", 1, 0.25)]
    return make_topic_records_input(payload(), *invalid, payload()), [
        (at(), "orders", *row) for row in reasons
    ]


@example
def duplicate_delivery_report():
    id_variants = [
        make_uuid(1),
        make_uuid(1),
        make_uuid(1).upper(),
        make_uuid(1) + " ",
        None,
        None,
    ]
    tables = make_topic_records_input(
        *[payload(event_id=event_id) for event_id in id_variants]
    )
    return tables, [(make_uuid(1), 3, 2, 1, at(), at(seconds=2))]


@example
def reconcile_windows_with_log():
    duplicate = payload(1, event_time=at(1))
    unique = payload(2, event_time=at(2))
    tables = make_topic_records_input(
        payload(1, price=None), payload(1), duplicate, unique
    )
    return tables, [(at(0), BUY, 2, 1, 0, 1), (at(1), BUY, 1, 0, 1, 0)]


@example
def payload_schema_drift():
    json_objects = (
        b'{"price": 1, "x": null}',
        b'{"price": 1.0}',
        b'{"price": "", "price": 2}',
    )
    tables = make_topic_records_input(*json_objects, b"[]")
    return tables, [
        ("price", "integer", 2, at(), at(seconds=2), True),
        ("price", "number", 1, at(seconds=1), at(seconds=1), True),
        ("x", "null", 1, at(), at(), False),
    ]


@example
def vocabulary_audit():
    known = [(name, make_event()[name]) for name in awkward.KNOWN_VALUES] + [
        ("device", "DESKTOP")
    ]
    tables = log(
        "device event_time",
        ("Desktop",),
        (" desktop", at(2)),
        (" desktop", at(1)),
        ("",),
    )
    tables["known_values"] = [
        {"field_name": name, "known_value": value} for name, value in known
    ]
    return tables, [
        ("device", "", 1, at(), None),
        ("device", " desktop", 2, at(1), "DESKTOP"),
    ]


@example
def topic_routing_audit():
    return log(
        "event_type kafka_topic", (BUY,), (BUY,), (BUY,), (BUY, "Orders"), ("Login",)
    ), [
        ("Login", "orders", None, "unroutable", 1, 1),
        (BUY, "Orders", "orders", "misrouted", 1, 0.25),
        (BUY, "orders", "orders", "ok", 3, 0.75),
    ]


@example
def overwritten_window_audit():
    upserts = [("a", count, at(n)) for n, count in enumerate([5, 1, 5, 2, 4])]
    upserts += [("b", count, at(n)) for n, count in enumerate([5, 1, 5])]
    return make_count_upserts_input(*upserts), [
        ("event_type_counts", at(), "a", 4, 5, at(2), at(3))
    ]


@example
def overlapping_deliveries():
    upserts = [
        ("both", 1, RECENT_SINCE),
        ("both", 20, HISTORY_BEFORE),
        ("new", 300, HISTORY_BEFORE),
    ]
    duplicates = [
        (make_uuid(1), at(), RECENT_SINCE - MICROSECOND),
        (make_uuid(1), at(60), RECENT_SINCE),
    ]
    tables = make_count_upserts_input(*upserts) | log(
        "event_id event_time ingested_at", *duplicates
    )
    return tables, [
        ("event_type_counts", at(), 2, 301, None),
        ("events", at(60), 1, 1, None),
    ]


@example
def session_summary():
    tables = log(
        "event_type event_time customer_id device",
        *[
            (VIEW, at(1)),
            (BUY, at(1), "last"),
            ("login", at(), "first", "Phone"),
            (VIEW, at()),
        ],
    )
    return tables, [
        ("visit-1", "last", "Phone", at(), at(1), "login", BUY, 4, 1, 1, 20)
    ]


@example
def ordered_session_funnel():
    steps = zip("aaabbb", ["search", "login", ADD, "login", VIEW, "search"])
    return log("session_id event_type", *steps, ("c", BUY)), [
        *[(1, "login", 2, 2 / 3), (2, "search", 1, 0.5), (3, ADD, 0, 0)],
        *[(4, "checkout", 0, None), (5, BUY, 0, None)],
    ]


@example
def event_transitions():
    tables = log(
        "event_type event_time", (VIEW, at(0, 1.5)), (BUY, at(0, 1.5)), (VIEW, at())
    )
    return tables, [
        (VIEW, VIEW, 1, 0.5, 1.5),
        (VIEW, BUY, 1, 0.5, 0),
        (BUY, None, 1, 1, None),
    ]


@example
def top_session_paths():
    paths = {
        "1": ["a", BUY, BUY, "a"],
        "2": ["a", "a", BUY, "a"],
        "3": ["a"],
        "4": ["B"],
    }
    tables = log(
        "session_id event_type", *[(sid, step) for sid in paths for step in paths[sid]]
    )
    return tables, [(1, "a>purchase>a", 2, 60), (2, "B", 1, 0), (3, "a", 1, 0)]


@example
def concurrent_sessions():
    rows = [("a", at(1) - MICROSECOND), ("a", at(2)), ("b", at(2.5)), ("c", at(9))]
    expected = [(at(0), 1, 1, 0), (at(1), 1, 0, 0), (at(2), 2, 1, 2), (at(9), 1, 1, 1)]
    return log("session_id event_time", *rows), expected


@example
def purchase_last_view():
    views = [
        ("a", VIEW, at()),
        ("a", VIEW, at(), "other"),
        ("a", VIEW, at() + MICROSECOND),
    ]
    views += [("b", VIEW, at(days=-7)), ("c", VIEW, at(days=-7) - MICROSECOND)]
    return log(
        "product_id event_type event_time session_id", ("a",), ("b",), ("c",), *views
    ), [
        (make_uuid(1), "CUST-1", "a", make_uuid(5), "Desktop", 0, False),
        (make_uuid(2), "CUST-1", "b", make_uuid(7), "Desktop", 604_800, True),
        (make_uuid(3), "CUST-1", "c", None, None, None, None),
    ]


@example
def payment_bursts():
    times = [
        at() - MICROSECOND,
        at(),
        at(5),
        at(6),
        at(10),
        at(10),
        at(15) + MICROSECOND,
    ]
    tables = log(
        "event_type event_time", *[("payment", time) for time in times], (BUY, at(7))
    )
    return tables, [(make_uuid(number), "CUST-1", at(10), 5, 100) for number in (5, 6)]


@example
def customer_rfm_scores():
    rows = [
        ("a", at(1), 10),
        ("b", at(1), -1),
        ("c", at(2), 5),
        ("c", at(0), 5),
        ("d", at(3), 50),
    ]
    return log("customer_id event_time price", *rows), [
        *[("a", at(1), 1, 20, 1, 1, 2), ("b", at(1), 1, -2, 1, 1, 1)],
        *[("c", at(2), 2, 20, 3, 4, 2), ("d", at(3), 1, 100, 4, 1, 4)],
    ]


@example
def weekly_cohort_retention():
    monday = at(days=4)
    rows = [
        ("a", monday - MICROSECOND),
        ("a", monday, VIEW),
        ("b", at()),
        ("c", monday),
    ]
    return log("customer_id event_time event_type", *rows), [
        (date(2025, 12, 29), 0, 2, 2, 1, 40),
        (date(2025, 12, 29), 1, 2, 1, 0.5, 0),
        (date(2026, 1, 5), 0, 1, 1, 1, 20),
    ]


@example
def rolling_active_customers():
    counts = [(1, 1, 1, 1), *[(0, 1, 1, 0)] * 6, *[(0, 0, 1, 0)] * 23, (1, 1, 1, 1)]
    tables = log(
        "customer_id event_time", ("a", at(days=1) - MICROSECOND), ("b", at(days=30))
    )
    return tables, [
        (date(2026, 1, day), *day_counts) for day, day_counts in enumerate(counts, 1)
    ]


@example
def identity_stitching():
    tables = log("session_id customer_id", *zip("11223", "abbCd"))
    return tables, [("C", "C", 3), ("a", "C", 3), ("b", "C", 3), ("d", "d", 1)]


@example
def sales_cube():
    tables = log("price quantity category", (-0.01, 1, ""), (0, 1, ""))
    return tables, [
        (category, country, device, method, 2, 1, Decimal("-0.01"), Decimal("-0.01"))
        for category in (None, "")
        for country in (None, "France")
        for device in (None, "Desktop")
        for method in (None, "Wallet")
    ]


@example
def top_products_by_category():
    ranking = [
        (1, "z", 2, 4, 40),
        *[(rank, name, 1, 2, 20) for rank, name in enumerate("Eabc", 2)],
    ]
    return log("product_id", *"zzdcbaE"), [
        (date(2026, 1, 1), "Books", *row) for row in ranking
    ]


@example
def product_revenue_pareto():
    tables = log("product_id price", ("a", 1), ("B", 1), ("c", 3), ("d", 0), ("e", -1))
    return tables, [("B", 2, 2, 8, 0.8), ("a", 3, 2, 10, 1), ("c", 1, 6, 6, 0.6)]


@example
def products_bought_together():
    tables = log("session_id product_id", *zip("111222344", "aabcbaacc"))
    return tables, [("a", "b", 2, 2 / 3, 1, 4 / 3)]


@example
def cart_abandonment():
    steps = [
        ("1", BUY),
        ("1", ADD),
        ("2", ADD),
        ("2", REMOVE),
        ("3", ADD),
        ("3", BUY),
        ("4", BUY),
    ]
    return log("session_id event_type", *steps), [("PROD-1", 3, 1, 1, 1, 1 / 3, 20)]


@example
def product_price_history():
    rows = [(5, at(0)), (5, at(1)), (0, at(2), VIEW), (5, at(2))]
    tables = log("price event_time event_type", *rows)
    periods = [
        (1, 5, at(0), at(2), 2, 4),
        (2, 0, at(2), at(2), 1, 0),
        (3, 5, at(2), None, 1, 2),
    ]
    return tables, [("PROD-1", *period) for period in periods]


@example
def product_navigation_rank():
    # The score of product "a" converges to 20/57; each iteration multiplies the error by -0.425.
    score = 20 / 57 + (0.5 - 20 / 57) * 0.425**20
    tables = log(
        "product_id event_type", ("a", VIEW), ("a", VIEW), ("c", BUY), ("b", VIEW)
    )
    return tables, [("a", score, 0), ("b", 1 - score, 1)]


@example
def purchase_reach_probability():
    steps = zip("11112", "aaxbc", [VIEW, VIEW, BUY, VIEW, VIEW])
    tables = log("session_id product_id event_type", *steps)
    return tables, [("a", 2, 0.5, 1 - 0.5**15), ("c", 1, 0, 0)]


@example
def no_new_events_timeline():
    return log("event_time ingested_at", (at(-4), at()), (at(60), at(7.5))), [
        *[(at(minute), 1, None, "normal") for minute in (0, 1)],
        *[(at(minute), 0, at(2), "pending") for minute in range(2, 7)],
        *[(at(7), 0, at(2), "firing"), (at(8), 1, None, "normal")],
    ]


@example
def api_down_timeline():
    states = [(1, None, "normal")] * 5 + [(None, at(5), "pending")] * 2
    states += [(None, at(5), "firing"), (0.5, at(5), "firing"), (1, None, "normal")]
    return make_scrapes_input(), [
        ("a", at(minute), *state) for minute, state in enumerate(states)
    ]


@example
def alert_incidents():
    return make_scrapes_input(), [("api_down", "a", at(5), at(7), at(8), 2)]


@example
def api_request_rate():
    totals = {
        AS_OF - 5 * MINUTE: 100,
        AS_OF - 90 * SECOND: 400,
        AS_OF: 30,
        AS_OF + SECOND: 90,
    }
    labels = {"instance_name": "a", "job_name": "api"}
    rows = [
        labels | {"scraped_at": time, "requests_total": totals[time]} for time in totals
    ] * 2
    return {"request_counters": rows}, [
        (AS_OF - MINUTE, None, 1, 1),
        (AS_OF, None, 0.1, 1),
    ]


@example
def event_freshness():
    cutoff = AS_OF - 120 * SECOND
    rows = [
        ("orders", cutoff),
        ("payments", cutoff + MICROSECOND),
        ("x", AS_OF + SECOND),
    ]
    return log("kafka_topic event_time", *rows), [
        *[("inventory", None, None, False), ("notifications", None, None, False)],
        *[
            ("orders", cutoff, 120, False),
            ("payments", cutoff + MICROSECOND, 119.999999, True),
        ],
        *[("user-events", None, None, False), ("x", AS_OF + SECOND, -1, True)],
    ]


@example
def ingest_lag_percentiles():
    lags = [-1, 7, 120_000_000, 120_000_001]
    tables = log(
        "event_time ingested_at", *[(at() - lag * MICROSECOND, at()) for lag in lags]
    )
    return tables, [(date(2026, 1, 1), "orders", 4, 7, *[120_000_001] * 3, 1)]


@example
def hourly_traffic_anomalies():
    rows = [
        (kind, at(days=day)) for day in range(4) for kind in ["gone"] * 5 + ["rare"] * 4
    ]
    rows += [("rush", at(days=7))] * 5 + [("stir", at(days=7))] * 4
    expected = [("gone", at(days=7), 0, 5, "drop"), ("rush", at(days=7), 5, 0, "spike")]
    return log("event_type event_time", *rows), expected


@example
def events_per_minute():
    since = AS_OF - HOUR
    times = [since - MICROSECOND, since, since + MINUTE - MICROSECOND, AS_OF + DAY]
    return log("event_time", *zip(times)), [(since, 2), (AS_OF + DAY, 1)]


@example
def outbox_to_summary():
    since = OUTBOX_AS_OF - DAY
    rows = [
        make_event(
            price=99_999_999.0, quantity=20_000, category="huge", event_time=since
        )
    ]
    rows += [make_event(price=2.5025, quantity=1, event_time=since)] * 2
    rows += [
        make_event(event_time=since - MICROSECOND),
        make_event(device=None, event_time=since),
    ]
    total = Decimal("1999999980005.01")
    top_revenue = 1_999_999_980_000
    return {"outbox_events": rows}, [
        (1440, total, 3, "huge", top_revenue, "France", total)
    ]


@example
def stream_restart_resume():
    pre_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc)
    first_run = [
        (RESTART_AT - MICROSECOND, ts) for ts in (at(5), at(0), pre_epoch + 30 * SECOND)
    ]
    second_run = [(RESTART_AT, ts) for ts in (at(0), at(3) - MICROSECOND, at(3), at(5))]
    arrivals = enumerate(first_run + second_run)
    rows = [
        make_record(n, appended_at, payload(event_time=ts))
        for n, (appended_at, ts) in arrivals
    ]
    counts = {pre_epoch: 1, at(0): 1, at(3): 1, at(5): 2}
    return {"topic_records": rows}, [
        (start, start + MINUTE, BUY, n) for start, n in counts.items()
    ]


@example
def stream_event_rate_by_topic():
    tables = make_topic_records_input(
        payload(event_time=at(5) - MICROSECOND), payload(event_time=at(5))
    )
    counts = enumerate([1, 2, 2, 2, 2, 1])
    return tables, [
        (at(start), at(start + 5), "orders", n, n / 300) for start, n in counts
    ]


@example
def stream_trending_products():
    views = [(product_id, at()) for product_id in "zzjihgfedcbA"] + [("j", at(10))]
    tables = make_topic_records_input(
        *[payload(event_type=VIEW, product_id=p, event_time=t) for p, t in views]
    )
    ranking = [
        (at(), at(10), rank, p, 1 + (p == "z"))
        for rank, p in enumerate("zAbcdefghi", 1)
    ]
    return tables, [*ranking, (at(10), at(20), 1, "j", 1)]


@example
def stream_customer_visits():
    after_gap = at(60) + MICROSECOND
    purchases = [payload(event_time=time) for time in (after_gap, at(30))]
    tables = make_topic_records_input(*purchases, payload(event_type=VIEW))
    return tables, [
        ("CUST-1", at(), at(30), 2, 1),
        ("CUST-1", after_gap, after_gap, 1, 1),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since no single example saturates the machine."""

    def run_example(name: str, export_dir) -> list[tuple]:
        export = awkward.write_export(export_dir, EXAMPLES[name][0])
        return sorted_tuples(all_plans()[name](spark, export))

    tests = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(results, name):
    expected = [
        tuple(
            pytest.approx(val, rel=1e-12) if isinstance(val, float) else val
            for val in row
        )
        for row in EXAMPLES[name][1]
    ]
    assert results[name].result() == expected
