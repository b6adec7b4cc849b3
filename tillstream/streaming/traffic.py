"""Streaming traffic metrics: event rates per topic and the most viewed products."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import MINUTE, WEEK
from tillstream.operators.decode import decode, decode_event_types
from tillstream.operators.keyed import top_per_key
from tillstream.operators.windows import time_window, with_window_bounds
from tillstream.sinks.table import TableSpec
from tillstream.streaming.job import StreamJob
from tillstream.streaming.runner import apply_watermark

_WINDOW_COLUMNS = {"window_start": "timestamp", "window_end": "timestamp"}


@dataclass(frozen=True)
class EventRates(StreamJob):
    """Compute events per second for each topic over sliding event-time windows."""

    window: timedelta = 5 * MINUTE
    slide: timedelta = MINUTE

    name = "event_rates"
    spec = TableSpec(
        {
            **_WINDOW_COLUMNS,
            "topic": "string",
            "event_count": "bigint",
            "events_per_second": "double",
        },
        keys=("window_start", "topic"),
        time_column="window_start",
        period=WEEK,
    )
    is_bulky = False

    def start(self) -> StreamingQuery:
        return self.start_with(
            apply_watermark(decode(self.records(), ["event_time"]), self.pace)
            .groupBy(time_window(self.window, self.slide), "topic")
            .agg(F.count("*").alias("event_count"))
            .withColumn(
                "events_per_second", col("event_count") / self.window.total_seconds()
            )
            .transform(with_window_bounds)
        )


@dataclass(frozen=True)
class TrendingProducts(StreamJob):
    """Track the `count` most viewed products in each window.

    The table stores view counts for all products. Ranking happens at read time, since any
    late-arriving view may change the top products.
    """

    window: timedelta = 10 * MINUTE
    count: int = 10

    name = "product_views"
    spec = TableSpec(
        {**_WINDOW_COLUMNS, "product_id": "string", "view_count": "bigint"},
        keys=("window_start", "product_id"),
        time_column="window_start",
    )

    def start(self) -> StreamingQuery:
        views = decode_event_types(
            self.records(), ["product_view"], ["product_id", "event_time"]
        )
        return self.start_with(
            apply_watermark(views.where(isnotnull("product_id")), self.pace)
            .groupBy(time_window(self.window), "product_id")
            .agg(F.count("*").alias("view_count"))
            .transform(with_window_bounds)
        )

    def read(self) -> DataFrame:
        sort_columns = [desc("view_count"), "product_id"]
        return top_per_key(
            self.table.read(),
            ["window_start"],
            sort_columns,
            self.count,
            "product_rank",
        ).select(*_WINDOW_COLUMNS, "product_rank", "product_id", "view_count")
