"""Queries for the reporting API and the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import dashboard, serving
from tillstream.analytics.serving import DEFAULT_LIMIT, DEFAULT_MINUTES
from tillstream.plans.defaults import open_tables
from tillstream.schemas import DEVICE_STATS, SALES_BY_CATEGORY, SALES_BY_COUNTRY


def recent_events(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the latest logged events, newest first."""
    return serving.recent_events(open_tables(spark, data_dir), limit)


def sales_by_category_since(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return recent one-minute sales windows per category."""
    return serving.windows_since(
        open_tables(spark, data_dir), SALES_BY_CATEGORY, minutes, as_of
    )


def sales_by_country_since(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return recent one-minute sales windows per country."""
    return serving.windows_since(
        open_tables(spark, data_dir), SALES_BY_COUNTRY, minutes, as_of
    )


def device_stats_since(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return recent one-minute activity windows per device."""
    return serving.windows_since(
        open_tables(spark, data_dir), DEVICE_STATS, minutes, as_of
    )


def event_funnel(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return recent event counts per type, in descending order."""
    return serving.event_funnel(open_tables(spark, data_dir), minutes, as_of)


def sales_summary(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarize recent revenue and orders, with the top category and top country."""
    return serving.sales_summary(open_tables(spark, data_dir), minutes, as_of)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute all eight dashboard panels as of the same timestamp."""
    return dashboard.refresh_panels(open_tables(spark, data_dir), as_of)


def dashboard_headline_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last hour's revenue, order count and logged event count."""
    return dashboard.headline_stats(open_tables(spark, data_dir), as_of)


def revenue_by_category(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last hour's revenue per category, in descending order."""
    return dashboard.revenue_by_key(
        open_tables(spark, data_dir), SALES_BY_CATEGORY, as_of
    )


def revenue_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last hour's revenue per country, in descending order."""
    return dashboard.revenue_by_key(
        open_tables(spark, data_dir), SALES_BY_COUNTRY, as_of
    )


def revenue_over_time(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return six hours of revenue in one-minute and five-minute buckets."""
    return dashboard.revenue_over_time(open_tables(spark, data_dir), as_of)


def events_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count logged events per minute over the last hour."""
    return dashboard.events_per_minute(open_tables(spark, data_dir), as_of)
