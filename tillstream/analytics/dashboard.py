"""Queries for the overview dashboard, covering individual panels and a full refresh."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, when, zeroifnull

from tillstream.functions import money
from tillstream.functions.times import HOUR, MINUTE, as_utc, floor_time
from tillstream.operators.frames import explode_variants, union_all
from tillstream.schemas import (
    EVENT_TYPE_COUNTS,
    SALES_BY_CATEGORY,
    SALES_BY_COUNTRY,
    WindowTable,
)
from tillstream.sources.dataset import TableSource

LOOKBACK = HOUR
TREND_LOOKBACK = 6 * HOUR


def headline_stats(tables: TableSource, as_of: datetime | None = None) -> DataFrame:
    """Return one row with the last hour's revenue, order count and event count (0 if no data)."""
    since = as_utc(as_of or tables.now()) - LOOKBACK
    sales = tables.sales(SALES_BY_CATEGORY, since).select(
        "total_revenue", "order_count"
    )
    events = tables.events(since).select(lit(True).alias("is_event"))
    return union_all([sales, events]).agg(
        money.total("total_revenue").alias("total_revenue"),
        zeroifnull(F.sum("order_count")).alias("total_orders"),
        count("is_event").alias("events_ingested"),
    )


def revenue_by_key(
    tables: TableSource, table: WindowTable, as_of: datetime | None = None
) -> DataFrame:
    """Return the last hour's revenue per key of a sales table, in descending order of revenue."""
    return (
        tables.sales(table, as_utc(as_of or tables.now()) - LOOKBACK)
        .groupBy(table.key)
        .agg(money.total("total_revenue").alias("revenue"))
        .orderBy(desc("revenue"), table.key)
    )


def revenue_over_time(
    tables: TableSource,
    as_of: datetime | None = None,
    bucket_minutes: Sequence[int] = (1, 5),
) -> DataFrame:
    """Return a six-hour revenue time series per bucket size, oldest first. Gaps aren't filled."""
    buckets = explode_variants(
        {
            "bucket_minutes": size,
            "bucket_start": floor_time("window_start", size * MINUTE),
        }
        for size in bucket_minutes
    )
    return (
        tables.sales(SALES_BY_CATEGORY, as_utc(as_of or tables.now()) - TREND_LOOKBACK)
        .select(buckets, "total_revenue")
        .groupBy("bucket_minutes", "bucket_start")
        .agg(money.total("total_revenue").alias("revenue"))
        .orderBy("bucket_start", "bucket_minutes")
    )


def events_per_minute(tables: TableSource, as_of: datetime | None = None) -> DataFrame:
    """Return the last hour's logged event counts per minute, oldest first. Gaps aren't filled."""
    return _count_events_per_minute(
        tables, as_utc(as_of or tables.now()) - LOOKBACK
    ).orderBy("minute_start")


def refresh_panels(tables: TableSource, as_of: datetime | None = None) -> DataFrame:
    """Compute all eight panels as of the same timestamp, reading each table once.

    Each row holds one metric value (`figure`) for a `panel`. `group_value` is empty for panels
    without a grouping key, and `bucket_start` is `as_of` for panels without a time axis.
    """
    as_of = as_utc(as_of or tables.now())
    since = as_of - LOOKBACK

    def make_metric(
        panel: str,
        value: Column,
        key: Column | str = "",
        bucket: Column | datetime = as_of,
    ) -> dict:
        amount = value.cast(money.AMOUNT_TYPE)
        return {
            "panel": panel,
            "group_value": key,
            "bucket_start": bucket,
            "figure": amount,
        }

    revenue = col("total_revenue")
    event_count = col("event_count")
    is_recent = col("window_start") >= since
    metrics_by_source = [
        (
            tables.spark.range(1, numPartitions=1),
            [
                make_metric(panel, lit(0))
                for panel in ("total_revenue", "orders", "events_ingested")
            ],
        ),
        (
            tables.sales(SALES_BY_CATEGORY, as_of - TREND_LOOKBACK),
            [
                make_metric("total_revenue", when(is_recent, revenue)),
                make_metric("orders", when(is_recent, col("order_count"))),
                make_metric(
                    "revenue_by_category", when(is_recent, revenue), key=col("category")
                ),
                make_metric("revenue_over_time", revenue, bucket=col("window_start")),
            ],
        ),
        (
            tables.sales(SALES_BY_COUNTRY, since),
            [make_metric("revenue_by_country", revenue, key=col("country"))],
        ),
        (
            tables.windows(EVENT_TYPE_COUNTS, since),
            [make_metric("event_funnel", event_count, key=col("event_type"))],
        ),
        (
            _count_events_per_minute(tables, since),
            [
                make_metric("events_ingested", event_count),
                make_metric(
                    "events_per_minute", event_count, bucket=col("minute_start")
                ),
            ],
        ),
    ]
    return (
        union_all(
            df.select(explode_variants(metrics)) for df, metrics in metrics_by_source
        )
        .where(isnotnull("figure"))
        .groupBy("panel", "group_value", "bucket_start")
        .agg(money.total("figure").alias("figure"))
    )


def _count_events_per_minute(tables: TableSource, since: datetime) -> DataFrame:
    minute = floor_time("event_time", MINUTE).alias("minute_start")
    return tables.events(since).groupBy(minute).agg(count("*").alias("event_count"))
