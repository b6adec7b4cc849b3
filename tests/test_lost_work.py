"""Tests that task retries and batch recomputation after executor loss do not change results."""

from dataclasses import replace

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import by_key, tuples
from tests.faults import evict_cached_batches
from tests.rows import df_from_dicts, logged, payload, make_uuid
from tillstream.schemas import LOGGED_EVENT_SCHEMA
from tillstream.scratch import materialize_with_metrics
from tillstream.streaming.ingest import Ingest, get_table_counts
from tillstream.streaming.runner import LIVE_TIMING


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it emits its last row."""

    def pass_through(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned task failure")

    return df.repartition(3).mapInArrow(pass_through, df.schema)


def test_retried_tasks_log_each_event_once(spark, store):
    store.log.insert(
        fail_first_attempt(
            df_from_dicts(spark, map(logged, range(60)), LOGGED_EVENT_SCHEMA)
        )
    )
    ids = by_key(store.events(), "log_id", "event_id")
    assert sorted(ids.values()) == [make_uuid(number) for number in range(60)]
    assert store.log.manifest().last_serial == max(ids)


def test_retried_tasks_do_not_double_count_metrics(spark):
    df, total = materialize_with_metrics(
        fail_first_attempt(spark.range(60)), F.sum("id")
    )
    assert [(total,)] == tuples(df.agg(F.sum("id"))) == [(sum(range(60)),)]


def test_stateful_batch_can_be_recomputed_during_write(store, inbox):
    ingest = Ingest(inbox.source, store, replace(LIVE_TIMING, trigger=None))
    inbox.deliver(payload(1))
    ingest.run()
    inbox.deliver(payload(1), payload(2), b"")
    with evict_cached_batches():
        ingest.run()
    assert by_key(get_table_counts(store), "table_name", "record_count") == {
        "events": 2,
        "quarantine": 1,
        **{table.name: 3 for table in ingest.tables},
    }
