"""Metrics for all window tables, computed in a single aggregation.

Each event is fanned out to the tables it contributes to. Any number of tables therefore costs one
scan, one JSON parse, one shuffle and, when streaming, one state store. Partial aggregation runs
before the shuffle, so a high-volume minute or category shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    isnotnull,
    lit,
    when,
    window,
)

from tillstream.functions import money
from tillstream.functions.events import is_purchase
from tillstream.functions.times import MINUTE, WEEK, interval, shift_timestamp
from tillstream.operators.decode import decode, decode_event_types
from tillstream.operators.frames import explode_variants, union_all
from tillstream.schemas import WindowTable

WINDOW_LENGTH = MINUTE
_OUTPUT_PRECISION = 14

# Spark's watermark starts at the epoch, which would immediately close all pre-epoch windows.
# Windows and watermarks therefore use event time shifted forward by over 2,000 years.
WINDOW_CLOCK = "window_clock"
_CLOCK_OFFSET = 110_000 * WEEK


def decode_for_tables(
    records_df: DataFrame, tables: Sequence[WindowTable]
) -> DataFrame:
    """Decode only the records and fields that `tables` need."""
    fields = ["event_type", "event_time", *[table.key for table in tables]]
    if any(table.is_sales for table in tables):
        fields += ["price", "quantity"]
    if any(_counts_sessions(table) for table in tables):
        fields.append("session_id")
    if all(table.is_sales for table in tables):
        return decode_event_types(records_df, ["purchase"], fields)
    return decode(records_df, fields)


def aggregate_window_metrics(
    events_df: DataFrame,
    tables: Sequence[WindowTable],
    duration: timedelta = WINDOW_LENGTH,
    exact_sessions: bool = False,
) -> DataFrame:
    """Aggregate decoded records or logged events by table, window and `group_value`.

    A purchase without price or quantity counts as an order but adds no revenue. Unique sessions
    are estimated within 5% unless `exact_sessions` is set, which is only supported for batch input.
    """
    aggregates = [count("*").cast("int").alias("record_count")]
    has_sales = any(table.is_sales for table in tables)
    if has_sales:
        events_df, (whole_sum, fraction_sum) = (
            money.with_revenue_parts(events_df),
            money.sum_parts(),
        )
        aggregates += [whole_sum.alias("whole"), fraction_sum.alias("fraction")]
        aggregates.append(count("fraction").alias("priced"))
    if any(_counts_sessions(table) for table in tables):
        count_distinct = F.count_distinct if exact_sessions else approx_count_distinct
        aggregates.append(
            count_distinct("session_id").cast("int").alias("unique_sessions")
        )
    metrics_df = (
        with_window_clock(events_df)
        .select(WINDOW_CLOCK, explode_variants(map(_event_contribution, tables)))
        .where(isnotnull("group_value"))
        .groupBy("table_name", time_window(duration), "group_value")
        .agg(*aggregates)
        .transform(with_window_bounds)
    )
    return _with_rounded_sales(metrics_df) if has_sales else metrics_df


def with_window_clock(events_df: DataFrame) -> DataFrame:
    """Add the `WINDOW_CLOCK` column if it is missing, preserving any watermark already set on it."""
    if WINDOW_CLOCK in events_df.columns:
        return events_df
    return events_df.withColumn(
        WINDOW_CLOCK, shift_timestamp("event_time", _CLOCK_OFFSET)
    )


def time_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    """Build a tumbling or sliding window on `WINDOW_CLOCK`, aligned to the epoch in event time."""
    slide = slide or duration
    return window(
        WINDOW_CLOCK, *map(interval, (duration, slide, _CLOCK_OFFSET % slide))
    )


def with_window_bounds(grouped: DataFrame) -> DataFrame:
    """Replace the `time_window` struct with `window_start` and `window_end` in event time."""
    bounds = {
        f"window_{bound}": shift_timestamp(f"window.{bound}", -_CLOCK_OFFSET)
        for bound in ("start", "end")
    }
    return grouped.withColumns(bounds).drop("window")


def sales_metrics(revenue: Column, order_count: Column) -> dict[str, Column]:
    """Return total revenue and average order value for serving: rounded to cents, null on overflow."""
    return {
        "total_revenue": money.round_to_cents(revenue, _OUTPUT_PRECISION),
        "avg_order_value": money.mean_in_cents(revenue, order_count, _OUTPUT_PRECISION),
    }


def cast_to_table_schema(df: DataFrame, table: WindowTable) -> DataFrame:
    """Cast rows to the window table's declared types. Revenue that overflows becomes null."""
    if not table.is_sales:
        return df
    return df.withColumn(
        "total_revenue", money.round_to_cents(col("total_revenue"), _OUTPUT_PRECISION)
    )


def select_table_rows(metrics_df: DataFrame, table: WindowTable) -> DataFrame:
    """Select one table's rows from `aggregate_window_metrics`, using that table's column names.

    Revenue is not yet narrowed to the table's declared precision.
    """
    return (
        metrics_df.where(col("table_name") == table.name)
        .withColumnsRenamed(
            {"group_value": table.key, "record_count": table.count_column}
        )
        .select("window_start", "window_end", table.key, *table.figures)
    )


def stack_tables(dfs_by_table: Mapping[WindowTable, DataFrame]) -> DataFrame:
    """Union window tables under common column names. This is the inverse of `select_table_rows`."""
    return union_all(
        df.withColumnsRenamed(
            {table.key: "group_value", table.count_column: "record_count"}
        ).withColumn("table_name", lit(table.name))
        for table, df in dfs_by_table.items()
    )


def _with_rounded_sales(metrics_df: DataFrame) -> DataFrame:
    revenue_parts = col("whole"), col("fraction")
    rounded_cols = {
        "total_revenue": money.round_parts_to_cents(*revenue_parts),
        "avg_order_value": money.mean_of_parts(
            *revenue_parts, col("priced"), _OUTPUT_PRECISION
        ),
    }
    return metrics_df.withColumns(rounded_cols).drop("whole", "fraction", "priced")


def _counts_sessions(table: WindowTable) -> bool:
    return "unique_sessions" in table.figures


def _event_contribution(table: WindowTable) -> dict[str, Column | str | None]:
    """Build an event's aggregation inputs for `table`. `group_value` is null for excluded events."""
    group_key = col(table.key)
    return {
        "table_name": table.name,
        "group_value": when(is_purchase(), group_key) if table.is_sales else group_key,
        "session_id": col("session_id") if _counts_sessions(table) else None,
        **{
            part: col(part) if table.is_sales else None
            for part in ("whole", "fraction")
        },
    }
