"""Plans that run the ingestion pipeline or its individual stages on exported broker records."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.times import as_utc
from tillstream.operators.decode import decode, refused, to_typed_events, validate
from tillstream.plans.defaults import RESTART_AT, open_store
from tillstream.schemas import (
    DEVICE_STATS,
    EVENT_TYPE_COUNTS,
    LOGGED_EVENT_SCHEMA,
    SALES_BY_CATEGORY,
    SALES_BY_COUNTRY,
    WindowTable,
)
from tillstream.sources.dataset import Dataset
from tillstream.sources.replay import Replay
from tillstream.streaming import runner
from tillstream.streaming.ingest import Ingest, get_table_counts
from tillstream.streaming.runner import BACKLOG_TIMING, LIVE_TIMING, StreamTiming


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each broker record into a typed event row. Unparseable fields become null."""
    return to_typed_events(decode(Dataset(spark, data_dir).records_to_parse()))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that fail event log validation and return them with all rejection reasons."""
    quarantine = open_store(spark, output).quarantine
    quarantine.upsert(refused(validate(Dataset(spark, data_dir).records_to_parse())))
    return quarantine.read().select(
        "topic", "partition_id", "record_offset", "event_id", "reasons"
    )


def stream_ingest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the records as a backlog into all six tables and return their row counts."""
    ingest = _create_backlog_ingest(spark, data_dir, output)
    ingest.run()
    return get_table_counts(ingest.store)


def stream_event_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream records into the event log, keeping the first valid delivery of each event ID."""
    ingest = _create_backlog_ingest(spark, data_dir, output)
    runner.run(ingest.start_log)
    return ingest.store.events().select(*LOGGED_EVENT_SCHEMA)


def stream_sales_by_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the stream into revenue, orders and average order value per minute and category."""
    return _ingest_window_table(
        _create_backlog_ingest(spark, data_dir, output), SALES_BY_CATEGORY
    )


def stream_sales_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the stream into revenue, orders and average order value per minute and country."""
    return _ingest_window_table(
        _create_backlog_ingest(spark, data_dir, output), SALES_BY_COUNTRY
    )


def stream_device_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the stream into event counts and estimated unique sessions per minute and device."""
    return _ingest_window_table(
        _create_backlog_ingest(spark, data_dir, output), DEVICE_STATS
    )


def stream_event_type_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the stream into event counts per minute and event type."""
    return _ingest_window_table(
        _create_backlog_ingest(spark, data_dir, output), EVENT_TYPE_COUNTS
    )


def stream_restart_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Simulate a restart: count events by type, stop at `stop_at`, then resume from the checkpoint.

    Open windows keep aggregating. Late records in the second run are dropped if their window has
    already closed.
    """
    is_after_stop = col("appended_at") >= as_utc(stop_at)
    replay = Replay(Dataset(spark, data_dir).records(), is_after_stop.cast("int"))
    ingest = Ingest(
        replay.source,
        open_store(spark, None),
        StreamTiming(lateness=LIVE_TIMING.lateness),
    )
    replay.release(0)
    _ingest_window_table(ingest, EVENT_TYPE_COUNTS)
    replay.release(1)
    return _ingest_window_table(ingest, EVENT_TYPE_COUNTS)


def stream_live_ingest(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Simulate live ingestion by replaying all records, split into `batches` by broker time.

    This is the same job that `tillstream ingest` runs continuously against a broker: late records
    are dropped from window aggregations and event IDs are kept in state. Here the trigger interval
    is zero and the job stops once all records are processed. Returns the six tables' row counts.
    """
    replay = Replay.in_equal_spans(Dataset(spark, data_dir).records(), batches)
    ingest = Ingest(
        replay.source,
        open_store(spark, None),
        replace(LIVE_TIMING, trigger=timedelta(0)),
    )
    with runner.running(ingest.start_log, ingest.start_windows) as queries:
        for _ in replay.release_in_turn():
            for query in queries:
                query.processAllAvailable()
    return get_table_counts(ingest.store)


def _create_backlog_ingest(
    spark: SparkSession, data_dir: str, output: str | None
) -> Ingest:
    return Ingest(
        Dataset(spark, data_dir).record_source(),
        open_store(spark, output),
        BACKLOG_TIMING,
    )


def _ingest_window_table(ingest: Ingest, table: WindowTable) -> DataFrame:
    runner.run(replace(ingest, tables=[table]).start_windows)
    return ingest.store.windows(table).drop("updated_at")
