"""CLI commands for loading and maintaining a live store.

`root` is the store's root directory. Messages are read from or written to either a Kafka `broker`,
specified by its bootstrap servers, or a `folder` of Parquet record files.
"""

import secrets
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.routing import TOPICS
from tillstream.functions.times import SECOND
from tillstream.jobs import loading, upkeep
from tillstream.jobs.erasure import erase_customers
from tillstream.jobs.publish import publish_events, to_messages
from tillstream.jobs.repair import RENAMED_FIELDS, replay_quarantined
from tillstream.jobs.rollup import ROLLUP_TABLE_NAME, roll_up_sales, rollup_table
from tillstream.jobs.sync import Mirror
from tillstream.operators.windows import WINDOW_LENGTH
from tillstream.schemas import EVENT_SCHEMA, to_ddl
from tillstream.scratch import new_scratch_path
from tillstream.sinks.database import get_configured_database
from tillstream.sinks.leftovers import find_stale_folders
from tillstream.sinks.store import Store
from tillstream.sinks.table import Table
from tillstream.sinks.topics import KafkaTopicSink, FileTopicSink, TopicSink
from tillstream.sources.dataset import Dataset
from tillstream.sources.generator import (
    EVENTS_PER_SECOND,
    generate_events,
    generate_stream,
)
from tillstream.sources.records import KafkaSource, RecordFiles
from tillstream.streaming import runner
from tillstream.streaming.catalog import (
    SIDE_STREAMS,
    run_with_side_streams,
    get_streaming_tables,
)
from tillstream.streaming.ingest import Ingest, get_table_counts
from tillstream.streaming.runner import LIVE_TIMING, StreamTiming

_DEFAULT_RENAMES = tuple(map("=".join, RENAMED_FIELDS.items()))


def ingest(
    spark: SparkSession,
    root: str,
    broker: str | None = None,
    folder: str | None = None,
    topics: Sequence[str] = TOPICS,
    window: timedelta = WINDOW_LENGTH,
    lateness: timedelta = LIVE_TIMING.lateness,
    trigger: timedelta = LIVE_TIMING.trigger,
    memory: timedelta = LIVE_TIMING.memory,
    once: bool = False,
    batch_size: int | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Ingest broker records into the event log, the quarantine table and the four window tables.

    Runs continuously from the latest offsets or, with `once`, processes all available data and
    stops. Both modes resume where the last run stopped. `batch_size` limits the records (broker) or
    files (folder) per micro-batch. `also` lists side streams to run concurrently. If a serving
    database is configured, each batch is also written to it.
    """
    _require_broker_or_folder(broker, folder)
    if unknown := set(also) - set(SIDE_STREAMS):
        raise ValueError(
            f"unknown side streams {sorted(unknown)}; there are {list(SIDE_STREAMS)}"
        )
    if broker:
        source = KafkaSource(
            broker, topics, "earliest" if once else "latest", batch_size
        )
    else:
        source = RecordFiles(folder, topics, batch_size)
    store = Store(spark, root)
    database = get_configured_database(spark)
    timing = StreamTiming(None if once else trigger, lateness, memory)
    job = Ingest(source, store, timing, window, mirror=database and Mirror(database))
    run_with_side_streams(job, also)
    return get_table_counts(store)


def publish(
    spark: SparkSession,
    outbox: str,
    rejected: str,
    broker: str | None = None,
    folder: str | None = None,
) -> None:
    """Publish events from the Parquet table `outbox`, appending invalid ones to `rejected`."""
    events = spark.read.schema(to_ddl(EVENT_SCHEMA)).parquet(outbox)
    publish_events(events, _resolve_destination(broker, folder), rejected)


def generate(
    spark: SparkSession,
    broker: str | None = None,
    folder: str | None = None,
    rate: int = EVENTS_PER_SECOND,
    count: int | None = None,
    seed: int | None = None,
) -> None:
    """Publish synthetic load-test events: a stream of `rate` per second, or one batch of `count`.

    Runs with the same `seed` send the same events, which the event log treats as redeliveries.
    """
    sink = _resolve_destination(broker, folder)
    seed = secrets.randbits(32) if seed is None else seed
    if count is not None:
        return sink.send(to_messages(generate_events(spark, count, None, rate, seed)))
    messages = to_messages(generate_stream(spark, rate, seed))
    checkpoint = new_scratch_path(spark, "generator")
    timing = StreamTiming(trigger=SECOND)
    runner.run(
        lambda: runner.start(messages, lambda df, _: sink.send(df), checkpoint, timing)
    )


def import_tables(spark: SparkSession, root: str, export: str) -> DataFrame:
    """Initialize a store from an exported event log and its window tables."""
    store = Store(spark, root)
    loading.import_tables(store, Dataset(spark, export))
    return get_table_counts(store)


def merge(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Merge records missed during ingestion, inserting those whose IDs are not in the event log."""
    merged_df = loading.merge_records(
        Store(spark, root), RecordFiles(folder).read(spark)
    )
    return merged_df.groupBy("outcome").count()


def backfill(
    spark: SparkSession,
    root: str,
    since: datetime | None = None,
    window: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Rebuild the window tables from the event log, either in full or starting at `since`."""
    store = Store(spark, root)
    if since:
        loading.repair_windows(store, since, window)
    else:
        loading.backfill_windows(store, store.events(), window=window)
    return get_table_counts(store)


def rollup(spark: SparkSession, root: str) -> DataFrame:
    """Update the hourly, daily and weekly sales rollups.

    Run this before `purge`, which deletes expired source rows but retains the rollups.
    """
    store = Store(spark, root)
    return roll_up_sales(store, store)


def purge(
    spark: SparkSession,
    root: str,
    days: int = upkeep.RETENTION_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Delete data older than `days` from the store and, if configured, the serving database."""
    cutoff = upkeep.retention_cutoff(days, as_of)
    report = upkeep.purge_expired(
        spark, get_streaming_tables(Store(spark, root)), cutoff
    )
    if database := get_configured_database(spark):
        Mirror(database).drop_before(cutoff)
    return report


def compact(spark: SparkSession, root: str) -> None:
    """Compact the small files produced by streaming writes."""
    upkeep.compact(spark, get_streaming_tables(Store(spark, root)))


def retired(
    spark: SparkSession, root: str, min_age: timedelta = upkeep.GRACE_PERIOD
) -> None:
    """Print all unreferenced folders: superseded data, abandoned writes and old manifests.

    Folders that were in use less than `min_age` ago may still be needed by a query or write.
    """
    for table in _all_tables(Store(spark, root)).values():
        for path in find_stale_folders(table, min_age):
            print(path)


def reclaim(
    spark: SparkSession, root: str, grace: timedelta = upkeep.GRACE_PERIOD
) -> DataFrame:
    """Compact the tables, then write a list of files that are safe to delete to `root`/released.

    Excludes files that may be needed by a query or write started within the `grace` period.
    """
    store = Store(spark, root)
    tables = _all_tables(store)
    upkeep.compact(spark, tables)
    files_by_table = upkeep.release_storage(store, tables, grace).groupBy("table_name")
    return files_by_table.agg(
        F.count("*").alias("files"), F.sum("bytes").alias("released_bytes")
    )


def repair(
    spark: SparkSession, root: str, renamed: Sequence[str] = _DEFAULT_RENAMES
) -> DataFrame:
    """Replay records quarantined only for quoted numbers or `renamed` fields into the event log.

    Specify each rename as column=other_name.
    """
    field_mapping = dict(entry.split("=", 1) for entry in renamed if entry)
    return (
        replay_quarantined(Store(spark, root), field_mapping).groupBy("outcome").count()
    )


def erase(spark: SparkSession, root: str, requests: str) -> DataFrame:
    """Erase customers from the event log and list the files that must then be deleted.

    `requests` is a text file or folder with one customer ID per line.
    """
    customers = spark.read.text(requests).toDF("customer_id").where("customer_id != ''")
    return erase_customers(Store(spark, root), customers).files


def _all_tables(store: Store) -> dict[str, Table]:
    return {**get_streaming_tables(store), ROLLUP_TABLE_NAME: rollup_table(store)}


def _resolve_destination(broker: str | None, folder: str | None) -> TopicSink:
    _require_broker_or_folder(broker, folder)
    return KafkaTopicSink(broker) if broker else FileTopicSink(folder)


def _require_broker_or_folder(broker: str | None, folder: str | None) -> None:
    if bool(broker) == bool(folder):
        raise ValueError("give either a broker or a folder")
