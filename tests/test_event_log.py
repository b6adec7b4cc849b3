"""Tests for event log inserts."""

import pytest

from tests.compare import by_key, sorted_tuples
from tests.rows import at, df_from_dicts, make_event_log_df, logged, make_uuid
from tillstream.analytics.alerts import event_freshness
from tillstream.schemas import LOGGED_EVENT_SCHEMA
from tillstream.sinks.event_log import EventLog


@pytest.fixture
def events(spark):
    return lambda *numbers, **overrides: df_from_dicts(
        spark, [logged(number, **overrides) for number in numbers], LOGGED_EVENT_SCHEMA
    )


def test_insert_preserves_existing_rows_regardless_of_age(spark, store, events):
    store.log.replace(make_event_log_df(spark, [logged(1, event_time=at(days=-400))]))
    store.log.insert(events(1, 2, quantity=9))
    assert by_key(store.events(), "event_id", "quantity") == {
        make_uuid(1): 2,
        make_uuid(2): 9,
    }


def test_inserts_assign_unique_increasing_log_ids(spark, store, events):
    store.log.replace(make_event_log_df(spark, [logged(5000)]))
    store.log.insert(events(*range(100)).repartition(5))
    high_water_mark = store.log.manifest().last_serial
    store.log.insert(events(*range(90, 120)))
    store.log.compact()

    ids = by_key(store.events(), "log_id", "event_id")
    assert (len(ids), min(ids)) == (121, 5000)
    new_events_df = store.log.read_after(high_water_mark, store.log.manifest()).select(
        "event_id"
    )
    assert sorted_tuples(new_events_df) == [
        (make_uuid(number),) for number in range(100, 120)
    ]


def test_insert_rechecks_event_ids_after_concurrent_commit(
    spark, store, events, monkeypatch
):
    stale_manifests = [store.log.manifest()]
    read_manifest = store.log.manifest
    monkeypatch.setattr(
        store.log,
        "manifest",
        lambda: stale_manifests.pop() if stale_manifests else read_manifest(),
    )
    EventLog(spark, store.log.path).insert(events(1))

    store.log.insert(events(1, 2, quantity=9))
    assert by_key(store.events(), "event_id", "quantity") == {
        make_uuid(1): 2,
        make_uuid(2): 9,
    }


def test_freshness_skips_day_partitions_and_respects_retention(spark, store, events):
    topics = {-40: "retired", -9: "payments", -8: "payments", -1: "orders"}
    old_events = [
        logged(-day, event_time=at(days=day), kafka_topic=name)
        for day, name in topics.items()
    ]
    store.log.replace(make_event_log_df(spark, old_events))
    store.log.insert(events(100))
    store.log.drop_before(at(days=-30))

    freshness_df = event_freshness(store, at(1))
    assert by_key(freshness_df, "kafka_topic", "latest_event_time") == {
        **dict.fromkeys(["user-events", "inventory", "notifications"]),
        **{"orders": at(), "payments": at(days=-8)},
    }
    assert not [path for path in freshness_df.inputFiles() if "epoch_day" in path]
