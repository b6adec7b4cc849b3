"""The queries behind the reporting API.

Queries are evaluated at `as_of`, which defaults to the table source's current time. A lookback has
an inclusive start and no upper bound, so rows from producers whose clocks run ahead are included.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by, struct, when, zeroifnull

from tillstream.functions import money
from tillstream.functions.times import DAY, HOUR, MINUTE, as_utc
from tillstream.operators.windows import stack_tables
from tillstream.schemas import (
    EVENT_TYPE_COUNTS,
    LOGGED_EVENT_SCHEMA,
    SALES_BY_CATEGORY,
    SALES_TABLES,
    WindowTable,
)
from tillstream.sources.dataset import TableSource

DEFAULT_MINUTES, MAX_MINUTES = 60, 1440
DEFAULT_LIMIT, MAX_LIMIT = 50, 500


def recent_events(tables: TableSource, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the latest events, newest first, breaking ties by ascending event id.

    To limit the scan, the lookback is widened only until it contains `limit` events.
    """
    _check_range("limit", limit, MAX_LIMIT)
    candidates = (
        tables.events(since=tables.now() - lookback) for lookback in (MINUTE, HOUR, DAY)
    )
    with_enough_rows = (
        df for df in candidates if len(df.select().take(limit)) == limit
    )
    return (
        (next(with_enough_rows, None) or tables.events())
        .select(*[name for name in LOGGED_EVENT_SCHEMA if name != "session_id"])
        .orderBy(desc("event_time"), "event_id")
        .limit(limit)
    )


def windows_since(
    tables: TableSource,
    table: WindowTable,
    minutes: int = DEFAULT_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the windows of the last `minutes`, newest first, then by revenue for sales tables."""
    order_by = ["window_start", "total_revenue"] if table.is_sales else ["window_start"]
    return (
        tables.windows(table, _lookback_start(minutes, as_of or tables.now()))
        .drop("updated_at")
        .orderBy(*map(desc, order_by), table.key)
    )


def event_funnel(
    tables: TableSource, minutes: int = DEFAULT_MINUTES, as_of: datetime | None = None
) -> DataFrame:
    """Count each event type independently over the last `minutes`, highest count first."""
    return (
        tables.windows(
            EVENT_TYPE_COUNTS, _lookback_start(minutes, as_of or tables.now())
        )
        .groupBy("event_type")
        .agg(F.sum("event_count").alias("event_count"))
        .orderBy(desc("event_count"), "event_type")
    )


def sales_summary(
    tables: TableSource, minutes: int = DEFAULT_MINUTES, as_of: datetime | None = None
) -> DataFrame:
    """Return one row with the revenue, orders, top category and top country of the last `minutes`.

    Totals come from the category windows. With no windows, totals are 0 and `top_*` columns are null.
    """
    since = _lookback_start(minutes, as_of or tables.now())
    totals_by_key = (
        stack_tables({table: tables.sales(table, since) for table in SALES_TABLES})
        .groupBy("table_name", "group_value")
        .agg(
            money.sum_subtotals(col("total_revenue")).alias("revenue"),
            F.sum("record_count").alias("orders"),
        )
    )

    def restrict_to_table(table: WindowTable, value: Column) -> Column:
        return when(col("table_name") == table.name, value)

    revenue, top_aggs = col("revenue"), []
    for table in SALES_TABLES:
        sort_key = restrict_to_table(
            table, struct(revenue.isNull(), -revenue, "group_value")
        )
        top_aggs.append(min_by("group_value", sort_key).alias(f"top_{table.key}"))
        top_aggs.append(
            F.max(restrict_to_table(table, revenue)).alias(f"top_{table.key}_revenue")
        )
    is_category_row = col("table_name") == SALES_BY_CATEGORY.name
    return totals_by_key.agg(
        lit(minutes).alias("window_minutes"),
        money.sum_subtotals(revenue, is_category_row).alias("total_revenue"),
        zeroifnull(F.sum(restrict_to_table(SALES_BY_CATEGORY, col("orders")))).alias(
            "total_orders"
        ),
        *top_aggs,
    )


def _lookback_start(minutes: int, as_of: datetime) -> datetime:
    _check_range("minutes", minutes, MAX_MINUTES)
    return as_utc(as_of) - minutes * MINUTE


def _check_range(name: str, value: int, max_value: int) -> None:
    if not isinstance(value, int) or not 1 <= value <= max_value:
        raise ValueError(
            f"{name} must be a whole number from 1 to {max_value}, not {value!r}"
        )
