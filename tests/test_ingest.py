"""Tests for streaming ingestion across batches, restarts, replays and failures."""

import os
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.compare import by_key, sorted_tuples, tuples
from tests.faults import crash_after_writing
from tests.rows import RecordSourceDir, at, payload, records, make_uuid
from tillstream.plans.ingest import stream_live_ingest
from tillstream.schemas import EVENT_TYPE_COUNTS, SALES_BY_CATEGORY
from tillstream.session import temporary_settings
from tillstream.sources.dataset import Dataset
from tillstream.sources.records import (
    BACKLOG_BATCH_SETTING,
    KafkaSource,
    from_kafka_rows,
)
from tillstream.streaming import runner
from tillstream.streaming.ingest import Ingest
from tillstream.streaming.runner import BACKLOG_TIMING, LIVE_TIMING

LIVE_WITHOUT_TRIGGER = replace(LIVE_TIMING, trigger=None)


@pytest.mark.parametrize(
    "pace", [BACKLOG_TIMING, LIVE_WITHOUT_TRIGGER], ids=["backlog", "live"]
)
def test_log_deduplicates_event_ids_across_restarts_and_replays(store, inbox, pace):
    ingest = Ingest(inbox.source, store, pace)
    inbox.deliver(
        payload(1, quantity=1), payload(1, quantity=2), payload(2, price=None)
    )
    runner.run(ingest.start_log)
    ingest_times = by_key(store.events(), "event_id", "ingested_at")

    late_payload = payload(2, quantity=4, event_time=at(days=-50))
    inbox.deliver(
        payload(1, quantity=3, event_id=make_uuid(1).upper()), late_payload, b""
    )
    with crash_after_writing():
        runner.run(ingest.start_log)
    runner.run(ingest.start_log)

    assert by_key(store.events(), "event_id", "quantity") == {
        make_uuid(1): 1,
        make_uuid(2): 4,
    }
    assert (
        ingest_times.items()
        <= by_key(store.events(), "event_id", "ingested_at").items()
    )
    quarantined = by_key(store.quarantine.read(), "record_offset", "payload")
    assert quarantined == {2: payload(2, price=None), 5: b""}


def test_window_state_survives_restarts_and_replay_is_idempotent(store, inbox):
    ingest = Ingest(inbox.source, store, BACKLOG_TIMING, tables=[SALES_BY_CATEGORY])
    inbox.deliver(payload(1), payload(2, category="Toys"))
    runner.run(ingest.start_windows)
    before = by_key(store.windows(SALES_BY_CATEGORY), "category", "updated_at")

    inbox.deliver(payload(1), payload(3, price=25))
    with crash_after_writing():
        runner.run(ingest.start_windows)
    runner.run(ingest.start_windows)

    sales_df = store.windows(SALES_BY_CATEGORY)
    metrics_df = sales_df.select("category", *SALES_BY_CATEGORY.figures)
    assert sorted_tuples(metrics_df) == [("Books", 90, 3, 30), ("Toys", 20, 1, 20)]
    after = by_key(sales_df, "category", "updated_at")
    assert after["Books"] > before["Books"] and after["Toys"] == before["Toys"]


def test_log_deduplicates_event_ids_after_state_expires(store, inbox):
    ingest = Ingest(
        inbox.source,
        store,
        replace(LIVE_WITHOUT_TRIGGER, memory=timedelta(milliseconds=1)),
    )
    for number in (1, 2, 3, 4, 1):
        inbox.deliver(payload(number))
        runner.run(ingest.start_log)
    assert sorted_tuples(store.events().select("event_id")) == [
        (make_uuid(n),) for n in (1, 2, 3, 4)
    ]


def test_live_log_reads_and_parses_each_record_once(store, inbox):
    inbox.deliver(*map(payload, range(7)))
    with runner.running(
        Ingest(inbox.source, store, LIVE_WITHOUT_TRIGGER).start_log
    ) as [query]:
        query.awaitTermination()
    assert query.lastProgress.numInputRows == 7


@pytest.mark.parametrize("is_ordered", [True, False], ids=["ordered", "shuffled"])
def test_backlog_resumes_from_checkpoint_and_keeps_first_occurrence(
    spark, store, tmp_path, is_ordered
):
    source_dir = RecordSourceDir(tmp_path / "topic_records.parquet")
    for number in (1, 2, 3):
        source_dir.deliver(payload(0, quantity=number), payload(number))
    files = sorted(tmp_path.glob("topic_records.parquet/*"), reverse=not is_ordered)
    for mtime, file in enumerate(files):
        os.utime(file, (mtime, mtime))
    with temporary_settings(spark, {BACKLOG_BATCH_SETTING: "1"}):
        ingest = Ingest(
            Dataset(spark, str(tmp_path)).record_source(), store, BACKLOG_TIMING
        )

    with patch.object(
        runner, "cached", side_effect=AssertionError
    ), crash_after_writing():
        runner.run(ingest.start_log)
    assert store.events().count() == (2 if is_ordered else 4)
    runner.run(ingest.start_log)
    assert sorted_tuples(store.events().select("quantity")) == [(1,), (2,), (2,), (2,)]


def test_restart_works_with_cluster_checkpoint_settings(store, inbox):
    ingest = Ingest(
        inbox.source, store, LIVE_WITHOUT_TRIGGER, tables=[EVENT_TYPE_COUNTS]
    )
    with patch.object(runner, "is_local", return_value=False):
        for numbers in ([1, 2], [2, 3]):
            inbox.deliver(*map(payload, numbers))
            ingest.run()
    assert store.events().count() == 3
    assert tuples(store.windows(EVENT_TYPE_COUNTS).select("event_count")) == [(4,)]


def test_stateful_sums_stay_exact_and_overflow_to_null(store, inbox):
    ingest = Ingest(inbox.source, store, BACKLOG_TIMING, tables=[SALES_BY_CATEGORY])
    for prices in (
        {"a": 1e21, "b": 9e37},
        {"a": 7.005, "b": 9e37},
        {"a": -1e21, "b": 1},
    ):
        inbox.deliver(
            *[payload(category=key, price=prices[key], quantity=1) for key in prices]
        )
        runner.run(ingest.start_windows)
    metrics_df = store.windows(SALES_BY_CATEGORY).select(
        "category", *SALES_BY_CATEGORY.figures
    )
    expected = [("a", Decimal("7.01"), 3, Decimal("2.34")), ("b", None, 3, None)]
    assert sorted_tuples(metrics_df) == expected


def test_window_closes_at_two_minute_watermark(store, inbox):
    ingest = Ingest(
        inbox.source, store, LIVE_WITHOUT_TRIGGER, tables=[EVENT_TYPE_COUNTS]
    )
    for minutes in ([2, 3, 5], [2.9, 3, 5]):
        inbox.deliver(*[payload(event_time=at(minute)) for minute in minutes])
        runner.run(ingest.start_windows)
    counts = by_key(store.windows(EVENT_TYPE_COUNTS), "window_start", "event_count")
    assert counts == {at(2): 1, at(3): 2, at(5): 2}


def test_tables_without_new_rows_are_not_written(store, inbox):
    ingest = Ingest(inbox.source, store, LIVE_WITHOUT_TRIGGER)
    inbox.deliver(payload(event_type="login"))
    ingest.run()
    ingest.run()
    tables = {**store.served_tables(), "quarantine": store.quarantine}
    assert {name: table.manifest().version for name, table in tables.items()} == {
        **dict.fromkeys(["events", "device_stats", "event_type_counts"], 1),
        **dict.fromkeys(["quarantine", "sales_by_category", "sales_by_country"], 0),
    }


def test_all_queries_stop_when_one_fails(spark, store, inbox):
    def fail():
        raise RuntimeError("planned failure")

    inbox.deliver(payload())
    with pytest.raises(StreamingQueryException, match="planned failure"):
        Ingest(inbox.source, store, LIVE_TIMING, followers=[fail]).run()
    assert spark.streams.active == []


def test_live_ingest_logs_late_events_but_excludes_them_from_windows(spark, tmp_path):
    first_batch = records([payload(1, event_time=at(10)), b"cut off"])
    late = payload(2, event_time=at(0))
    duplicate = first_batch[0]["payload"]
    second_batch = records(
        [late, duplicate, payload(3, event_type="login", event_time=at(9))], 60
    )
    export_path = awkward.write_export(
        tmp_path, {"topic_records": first_batch + second_batch}
    )
    assert sorted_tuples(stream_live_ingest(spark, export_path)) == [
        ("device_stats", 2, 3),
        ("event_type_counts", 2, 3),
        ("events", 3, 3),
        ("quarantine", 1, 1),
        ("sales_by_category", 1, 2),
        ("sales_by_country", 1, 2),
    ]


def test_only_subscribed_topics_are_read(spark, inbox):
    inbox.deliver_records(
        [{**records([b""])[0], "topic": name} for name in ("orders", "Orders")]
    )
    source = replace(inbox.source, topics=["orders", "payments"])
    assert tuples(source.read(spark).select("topic")) == [("orders",)]


def test_live_run_starts_at_latest_offsets_and_tolerates_data_loss():
    options = KafkaSource("broker.invalid:9092").options()
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert options["subscribe"] == "user-events,orders,payments,inventory,notifications"
    assert (LIVE_TIMING.trigger, LIVE_TIMING.lateness) == (
        timedelta(seconds=10),
        timedelta(minutes=2),
    )


def test_kafka_rows_are_converted_to_records(spark):
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "orders", 2, 7, at(), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    assert tuples(from_kafka_rows(kafka_df)) == [("orders", 2, 7, at(), b"{}")]
