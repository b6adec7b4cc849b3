"""Alerts and health metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import alerts, health
from tillstream.plans.defaults import open_tables, read_log
from tillstream.sources.dataset import Dataset


def no_new_events_alert(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check whether the event log is unreadable or has had no new events for five minutes."""
    return alerts.no_new_events(spark, lambda: open_tables(spark, data_dir), as_of)


def alert_status(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each alert's current state (normal, pending or firing). Cheap enough to run every minute."""
    scrapes_df = Dataset(spark, data_dir).scrape_results()
    return alerts.get_alert_status(open_tables(spark, data_dir), scrapes_df, as_of)


def no_new_events_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness alert's state for each minute of the event log's history."""
    return alerts.no_new_events_timeline(read_log(spark, data_dir))


def api_down_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service-down alert's state per instance and minute."""
    return alerts.api_down_timeline(Dataset(spark, data_dir).scrape_results())


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each firing of the freshness or service-down alert, with its duration."""
    return alerts.find_incidents(
        read_log(spark, data_dir), Dataset(spark, data_dir).scrape_results()
    )


def event_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the age of the latest logged event per topic."""
    return alerts.event_freshness(open_tables(spark, data_dir), as_of)


def api_request_rate(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute requests per second by handler for each minute of the last hour."""
    as_of = as_of or open_tables(spark, data_dir).now()
    return health.request_rate(Dataset(spark, data_dir).request_counters(), as_of)


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of ingestion lag (event time to write time) per topic."""
    return health.ingest_lag_percentiles(read_log(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an event type's volume spiked or dropped."""
    return health.traffic_anomalies(read_log(spark, data_dir))
