"""Tests for event publishing and synthetic event generation for load tests."""

import json
from collections import Counter

from tests.compare import assert_same_table, by_key, sorted_tuples, tuples
from tests.rows import START, at, make_event, df_from_dicts, make_uuid
from tillstream.functions.routing import EVENT_TYPES
from tillstream.jobs.publish import publish_events, to_messages
from tillstream.operators.decode import decode, refused, to_typed_events, validate
from tillstream.schemas import EVENT_SCHEMA
from tillstream.sinks.topics import FileTopicSink
from tillstream.sources.generator import VOCABULARY, generate_events, generate_stream
from tillstream.sources.records import RecordFiles
from tillstream.streaming import runner


def test_routes_every_event_type_to_a_topic(spark):
    events = df_from_dicts(
        spark,
        [make_event(event_type=event_type) for event_type in EVENT_TYPES],
        EVENT_SCHEMA,
    )
    topic_counts = Counter(topic for topic, _ in tuples(to_messages(events)))
    assert topic_counts == {
        "user-events": 4,
        "orders": 4,
        "payments": 1,
        "notifications": 1,
    }


def test_serializes_message_as_json_with_microsecond_utc_timestamp(spark):
    event = make_event(category='"é\\\n😀', event_time=at(seconds=0.000001))
    [(_, payload)] = tuples(to_messages(df_from_dicts(spark, [event], EVENT_SCHEMA)))
    del event["event_time"]
    assert json.loads(payload) == {**event, "timestamp": "2026-01-01T00:00:00.000001Z"}


def test_publishes_valid_rows_and_rejects_invalid_rows_with_reasons(spark, tmp_path):
    rows = [
        make_event(1),
        make_event(1),
        make_event(2, price=float("nan")),
        make_event(3, event_type="Purchase", price=float("-inf")),
        make_event(4, event_type=None, event_time=None),
    ]
    topics_path = str(tmp_path / "topics")
    rejected_path = str(tmp_path / "rejected")
    publish_events(
        df_from_dicts(spark, rows, EVENT_SCHEMA),
        FileTopicSink(topics_path),
        rejected_path,
    )

    published_df = decode(RecordFiles(topics_path).read(spark))
    assert (
        tuples(published_df.select("topic", "event_id"))
        == [("orders", make_uuid(1))] * 2
    )
    assert by_key(spark.read.parquet(rejected_path), "event_id", "reasons") == {
        make_uuid(2): "price_not_finite",
        make_uuid(3): "price_not_finite,unroutable",
        make_uuid(4): "missing:event_type,missing:timestamp",
    }


def test_stream_discovers_topics_created_after_start(spark, tmp_path):
    received = []
    records = RecordFiles(str(tmp_path)).stream(spark).select("topic", "payload")
    messages = to_messages(
        df_from_dicts(
            spark, [make_event(), make_event(event_type="review")], EVENT_SCHEMA
        )
    )

    def start_query():
        timing = runner.StreamTiming(trigger=runner.LIVE_TIMING.trigger / 100)
        return runner.start(
            records, collect_batch, str(tmp_path / "_checkpoint"), timing
        )

    def collect_batch(batch_df, _):
        received.extend(tuples(batch_df))

    with runner.running(start_query) as [query]:
        FileTopicSink(str(tmp_path)).send(messages)
        while len(received) < 2:
            query.processAllAvailable()
    assert sorted(received) == sorted_tuples(messages)


def test_generated_events_match_expected_value_domains(spark):
    events = generate_events(spark, 3000, START).toPandas()
    assert events.event_id.is_unique
    for field, values in VOCABULARY.items():
        assert set(events[field]) == set(values)
    assert set(events.quantity) == {1, 2, 3, 4, 5}
    assert events.price.between(10, 2500).all() and events.price.equals(
        events.price.round(2)
    )
    assert events.customer_id.str.fullmatch(r"CUST-[1-9]\d{3}").all()
    assert events.product_id.str.fullmatch(r"PROD-[1-9]\d{2}").all()


def test_generator_is_deterministic_per_seed_and_respects_event_rate(spark):
    def generate_with_seed(seed: int):
        return generate_events(spark, 3, START, events_per_second=2, seed=seed)

    assert_same_table(generate_with_seed(1), generate_with_seed(1))
    assert generate_with_seed(1).join(generate_with_seed(2), "event_id").isEmpty()
    event_times = sorted_tuples(generate_with_seed(1).select("event_time"))
    assert event_times == [(at(seconds=seconds),) for seconds in (0, 0.5, 1)]
    assert (
        generate_stream(spark).dtypes
        == generate_with_seed(1).dtypes
        == list(EVENT_SCHEMA.items())
    )


def test_generated_events_round_trip_and_pass_validation(spark, tmp_path):
    events = generate_events(spark, 500, START)
    FileTopicSink(str(tmp_path)).send(to_messages(events))
    records = RecordFiles(str(tmp_path)).read(spark)
    assert_same_table(to_typed_events(decode(records)).select(*EVENT_SCHEMA), events)
    assert refused(validate(records)).isEmpty()


def test_offsets_are_unique_across_sends_and_sink_instances(spark, tmp_path):
    messages = to_messages(generate_events(spark, 30))
    path = str(tmp_path / "topics")
    first_sink = FileTopicSink(path)
    for sink in (first_sink, first_sink, FileTopicSink(path)):
        sink.send(messages)
    offsets_df = spark.read.parquet(path).select(
        "topic", "partition_id", "record_offset"
    )
    assert offsets_df.distinct().count() == 90
