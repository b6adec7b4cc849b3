"""Tests for payload decoding and validation. The malformed payloads are synthetic."""

import json
import math
import random
from datetime import datetime, timezone
from decimal import Decimal

from tests.compare import count_json_parses_per_step, sorted_tuples, tuples
from tests.rows import START, at, make_event, payload, make_records_df, make_uuid
from tillstream.analytics.delivery import schema_drift
from tillstream.operators.decode import (
    decode,
    decode_event_types,
    deduplicate_deliveries,
    refused,
    select_valid_records,
    to_typed_events,
    validate,
)
from tillstream.schemas import EVENT_SCHEMA
from tillstream.session import temporary_settings
from tillstream.sources.dataset import Dataset

TEXT_FIELDS = [name for name, dtype in EVENT_SCHEMA.items() if dtype == "string"]


def decode_payloads(spark, payloads, *columns) -> list[tuple]:
    events_df = to_typed_events(decode(make_records_df(spark, payloads)))
    return tuples(events_df.orderBy("record_offset").select(*columns))


def decode_field_values(spark, json_field: str, column: str, json_texts) -> dict:
    """Map each JSON text to its decoded value, asserting that the next field still parses."""
    payloads = [
        f'{{"{json_field}": {text}, "country": "next"}}'.encode() for text in json_texts
    ]
    rows = decode_payloads(spark, payloads, column, "country")
    assert {country for _, country in rows} == {"next"}
    return {text: value for text, (value, _) in zip(json_texts, rows)}


def test_complete_record_decodes_to_event_with_revenue(spark):
    rows = decode_payloads(spark, [payload()], "kafka_topic", *EVENT_SCHEMA, "revenue")
    assert rows == [("orders", *make_event().values(), 20.0)]


def test_payloads_other_than_single_json_object_decode_to_nulls(spark):
    valid = payload()
    malformed = [
        *[None, b"", b" ", b"null", b"5", b'"text"', b"\xff\xfe"],
        *[
            valid[:-1],
            b"[" + valid + b"]",
            valid + b"x",
            valid + valid,
            valid + b"," + valid,
        ],
        *[
            valid + b"]",
            valid + b",null]",
            valid[:-1] + b",}",
            valid.replace(b'"', b"'"),
        ],
        *[valid + b',{"~end":1}] junk', valid + b",{}] junk"],
        *[valid.replace(b"10.0", b"NaN"), valid.replace(b"Books", b"Bo\xffks")],
        *[valid.replace(b"Books", b"Bo\nks"), valid.replace(b"Books", b"Bo\\qks")],
    ]
    rows = dict(
        zip(malformed, decode_payloads(spark, malformed, *EVENT_SCHEMA), strict=True)
    )
    assert rows == dict.fromkeys(malformed, (None,) * len(EVENT_SCHEMA))


def test_price_accepts_any_json_number(spark):
    expected = {"10": 10.0, "1.005": 1.005, "-2.5e1": -25.0, "1E-7": 1e-7, "1e30": 1e30}
    expected |= {"1e400": math.inf, "-1e400": -math.inf, '"Infinity"': None}
    expected |= dict.fromkeys(
        ['"10.0"', '"NaN"', '""', "true", "null", "[1]", '{"a": 1}']
    )
    assert decode_field_values(spark, "price", "price", expected) == expected


def test_quantity_accepts_only_32_bit_integers(spark):
    expected = {"0": 0, "-3": -3, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["2147483648", "2.5", '"2"', '""', "false", "[2]", '{"a": [2]}']
    )
    assert decode_field_values(spark, "quantity", "quantity", expected) == expected


def test_string_field_decodes_non_string_values_as_json_text(spark):
    expected = {
        "5": "5",
        "true": "true",
        "[1, 2]": "[1,2]",
        '" a\\u00e9\\n"': " aé\n",
        '""': "",
    }
    assert decode_field_values(spark, "device", "device", expected) == expected


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    expected = {
        '"2026-01-01T00:00:00.123456Z"': START.replace(microsecond=123456),
        '"2026-01-01T00:00:00.123456789Z"': START.replace(microsecond=123456),
        '"2026-01-01T02:00:00+02:00"': START,
        '"2025-12-31T14:30:00-0930"': START,
        '"2026-01-01T00:00:05"': at(seconds=5),
        '"2026-01-01 00:07"': at(minutes=7),
        '"2026-01-01"': START,
        '"20260101T000010Z"': at(seconds=10),
        '"20260101T0130+01"': at(minutes=30),
        '"2026-01-01T00:00:10,5Z"': at(seconds=10.5),
        '"2026-01-01T00Z"': START,
        '"2026-01-01T00.25"': at(minutes=15),
        '"2026-01-01T00:01,5"': at(seconds=90),
        '"2025-12-31T24:00:00Z"': START,
        '"2026-W01-4T00:00Z"': START,
        '"2026-032"': at(days=31),
        '"1969-12-31T23:59:59Z"': datetime(
            1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc
        ),
    }
    expected |= dict.fromkeys(
        [
            '"2026-02-30T00:00:00Z"',
            '"2026"',
            '"12:30"',
            '"now"',
            '""',
            "1767225600",
            "null",
        ]
        + [
            '"2026-01-01T24:00:01Z"',
            '"2026-01-01T00:60"',
            '"2025-W53-1"',
            '"2026-366"',
            "2026001",
        ]
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert (
            decode_field_values(spark, "timestamp", "event_time", expected) == expected
        )


def test_field_names_match_exactly_and_unknown_fields_are_ignored(spark):
    content = b'{"Device": "a", "extra": {"device": "b"}, "\\u0063ountry": "c"}'
    assert decode_payloads(spark, [content], "device", "country") == [(None, "c")]


def test_decoding_corrupted_payloads_matches_strict_json_parser(spark):
    rng = random.Random(7)
    valid = payload(extra=[1, {"a": None}])
    corrupted = []
    for _ in range(3000):
        position = rng.randrange(len(valid))
        noise = bytes(rng.choices(b'{}[]",:\\ 0.-ex\n\xc3', k=rng.randrange(3)))
        corrupted.append(
            valid[:position] + noise + valid[position + rng.randrange(3) :]
        )

    def parse_text_fields(content: bytes) -> tuple:
        try:
            fields = json.loads(content.decode())
        except ValueError:
            fields = {}
        return tuple(fields.get(name) for name in TEXT_FIELDS)

    rows = dict(
        zip(corrupted, decode_payloads(spark, corrupted, *TEXT_FIELDS), strict=True)
    )
    assert rows == {content: parse_text_fields(content) for content in corrupted}


def test_event_type_filter_matches_escaped_values_and_ignores_other_fields(spark):
    payloads = [
        payload(1),
        payload(2).replace(b"purchase", b"\\u0070urchase"),
        payload(3, event_type="search", category="purchase"),
        payload(4, event_type="login"),
    ]
    purchases_df = decode_event_types(
        make_records_df(spark, payloads), ["purchase"], ["event_id"]
    )
    assert sorted_tuples(purchases_df.select("event_id")) == [
        (make_uuid(1),),
        (make_uuid(2),),
    ]


def test_rejected_records_include_payload_and_all_reasons(spark):
    expected = {
        payload(event_id="e1", device="x" * 33): "bad_uuid,too_long:device",
        payload(event_id=make_uuid(1) + "\n"): "bad_uuid",
        payload(category=None, event_time="soon"): "missing:category,missing:timestamp",
        payload(price="10"): "missing:price",
        payload(price=99999999.995): "price_range",
        payload(price=-1e300): "price_range",
        payload().replace(b"10.0", b"1e400"): "price_range",
    }
    accepted = [
        payload(device="😀" * 32, category="", event_type="unheard_of"),
        payload(price=-99999999.994, quantity=-1, event_id=make_uuid(1).upper()),
    ]
    rejected_df = refused(validate(make_records_df(spark, [*expected, *accepted])))
    assert dict(tuples(rejected_df.select("payload", "reasons"))) == expected


def test_deduplication_keeps_first_valid_record_per_case_insensitive_id(spark):
    payloads = [
        payload(1, price=None),
        payload(1, price=1.005, event_id=make_uuid(1).upper()),
        payload(1, price=3),
    ]
    deduped_df = deduplicate_deliveries(
        select_valid_records(validate(make_records_df(spark, payloads)))
    )
    assert tuples(deduped_df.select("event_id", "price")) == [
        (make_uuid(1), Decimal("1.01"))
    ]


def test_schema_drift_reports_all_fields_despite_duplicate_nested_keys(spark):
    drift_df = schema_drift(
        make_records_df(spark, [b'{"x":{"k":1,"k":2},"y":"a","y":1}'])
    )
    field_types_df = drift_df.select("field_name", "json_kind", "record_count")
    assert sorted_tuples(field_types_df) == [("x", "object", 1), ("y", "integer", 1)]


def test_filters_on_decoded_fields_do_not_reparse_json(spark, export_dir):
    records_df = Dataset(spark, export_dir).records()
    filtered_df = select_valid_records(validate(records_df)).where(
        "device = 'a' and price > 1"
    )
    assert count_json_parses_per_step(filtered_df) == count_json_parses_per_step(
        decode(records_df)
    )
    assert len(count_json_parses_per_step(filtered_df)) == 1
