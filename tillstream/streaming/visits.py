"""Sessionization of customer events into visits, with a default inactivity gap of 30 minutes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lag
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.events import is_purchase
from tillstream.functions.times import MINUTE, shift_timestamp
from tillstream.operators.decode import decode
from tillstream.operators.windows import time_window, with_window_bounds
from tillstream.sinks.table import TableSpec
from tillstream.streaming.job import StreamJob
from tillstream.streaming.runner import apply_watermark


@dataclass(frozen=True)
class CustomerVisits(StreamJob):
    """Produce one row per visit, including open visits. Inactivity longer than `gap` ends a visit.

    Events within one tumbling window of length `gap` always belong to the same visit. The stream
    stores one row per customer and window, and `read` merges adjacent windows into visits. Unlike
    a session window, this aggregates before the shuffle, which avoids skew from shared accounts,
    and it emits visits that are still in progress.
    """

    gap: timedelta = 30 * MINUTE

    name = "customer_activity"
    spec = TableSpec(
        {
            "window_start": "timestamp",
            "customer_id": "string",
            "started_at": "timestamp",
            "ended_at": "timestamp",
            "event_count": "bigint",
            "order_count": "bigint",
        },
        keys=("window_start", "customer_id"),
        time_column="window_start",
    )

    def start(self) -> StreamingQuery:
        events = decode(self.records(), ["customer_id", "event_type", "event_time"])
        return self.start_with(
            apply_watermark(events.where(isnotnull("customer_id")), self.pace)
            .groupBy(time_window(self.gap), "customer_id")
            .agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                count("*").alias("event_count"),
                count_if(is_purchase()).alias("order_count"),
            )
            .transform(with_window_bounds)
        )

    def read(self) -> DataFrame:
        customer_window = Window.partitionBy("customer_id").orderBy("window_start")
        exceeds_gap = col("started_at") > shift_timestamp(
            lag("ended_at").over(customer_window), self.gap
        )
        return (
            self.table.read()
            .withColumn("after_silence", exceeds_gap)
            .withColumn("visit_no", count_if("after_silence").over(customer_window))
            .groupBy("customer_id", "visit_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("event_count").alias("event_count"),
                F.sum("order_count").alias("order_count"),
            )
            .drop("visit_no")
        )
