"""Sales aggregations that depend on the deduplicated event log or on customer history."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import money
from tillstream.functions.events import is_purchase
from tillstream.functions.times import WEEK, floor_time, shift_timestamp
from tillstream.operators.decode import decode_event_types
from tillstream.operators.windows import WINDOW_LENGTH, sales_metrics
from tillstream.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import Table, TableSpec
from tillstream.streaming.ingest import Ingest
from tillstream.streaming.job import StreamJob
from tillstream.streaming.totals import add_to_totals

_CUSTOMERS_PER_BUCKET = 100_000
_MAX_CUSTOMER_BUCKETS = 4096


@dataclass(frozen=True)
class DeduplicatedSales(StreamJob):
    """Aggregate sales per window and category, counting redelivered events only once.

    The event log is already deduplicated by ID, so this job reads it incrementally, adding the
    purchases logged since the last update. `start` runs the store's log stream. If an ingest runs
    separately, pass `follow_log` in its `followers` instead.
    """

    window: timedelta = WINDOW_LENGTH

    name = "deduplicated_sales"
    spec = TableSpec(
        {
            "window_start": "timestamp",
            "category": "string",
            "revenue": money.AMOUNT_TYPE,
            "orders": "bigint",
        },
        keys=("window_start", "category"),
        time_column="window_start",
        period=WEEK,
    )

    def start(self) -> StreamingQuery:
        return Ingest(
            self.source, self.store, self.pace, followers=[self.follow_log]
        ).start_log()

    def follow_log(self) -> None:
        """Add newly logged purchases, committing the totals and the log offset atomically."""
        log_manifest = self.store.log.manifest()
        table = self.table
        last_processed_serial = table.manifest().last_batches.get("log", 0)
        if log_manifest.last_serial <= last_processed_serial:
            return
        orders = self.store.log.read_after(last_processed_serial, log_manifest).where(
            is_purchase()
        )
        increments = orders.select(
            floor_time("event_time", self.window).alias("window_start"),
            "category",
            money.line_value().alias("revenue"),
            lit(1).alias("orders"),
        )
        add_to_totals(table, increments, Batch("log", log_manifest.last_serial))

    def read(self) -> DataFrame:
        metrics = sales_metrics(col("revenue"), col("orders"))
        return self.table.read().select(
            "window_start",
            shift_timestamp("window_start", self.window).alias("window_end"),
            "category",
            metrics["total_revenue"].alias("total_revenue"),
            col("orders").cast("int").alias("order_count"),
            metrics["avg_order_value"].alias("avg_order_value"),
        )


@dataclass(frozen=True)
class SalesByCustomerStatus(StreamJob):
    """Aggregate orders per window and customer status (buyer, visitor, new or unknown).

    Status comes from `history` (by default the store's log), which is read once at startup into a
    lookup table hash-bucketed by customer ID. Each batch reads only the buckets it needs. Orders
    are aggregated per customer before the join, so a shared account adds only one row per window.
    """

    history: DataFrame | None = None
    window: timedelta = WINDOW_LENGTH

    name = "sales_by_customer_status"
    spec = TableSpec(
        {
            "window_start": "timestamp",
            "customer_status": "string",
            "whole": money.WHOLE_PART,
            "fraction": money.FRACTION_PART,
            "orders": "bigint",
        },
        keys=("window_start", "customer_status"),
        time_column="window_start",
        period=WEEK,
    )

    def start(self) -> StreamingQuery:
        history = self.store.events() if self.history is None else self.history
        customer_lookup = _build_customer_lookup(history)
        fields = ["event_time", "customer_id", "price", "quantity"]
        window_start = floor_time("event_time", self.window).alias("window_start")
        orders = (
            decode_event_types(self.records(), ["purchase"], fields)
            .where(isnotnull("event_time"))
            .transform(money.with_revenue_parts)
            .select(window_start, "customer_id", "whole", "fraction")
        )
        return self.start_with(
            orders, lambda df, batch: self._add(df, customer_lookup, batch)
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.spec.keys,
            col("orders").alias("order_count"),
            money.round_parts_to_cents(col("whole"), col("fraction")).alias(
                "total_revenue"
            ),
        )

    def _add(self, orders: DataFrame, customer_lookup: Table, batch: Batch) -> None:
        status = (
            when(isnull("customer_id"), "unknown")
            .when(isnull("bought"), "new")
            .when(col("bought"), "buyer")
            .otherwise("visitor")
        )
        whole, fraction = money.sum_parts()
        customer_totals = materialize(
            orders.groupBy("window_start", "customer_id").agg(
                whole.alias("whole"),
                fraction.alias("fraction"),
                count("*").alias("orders"),
            )
        )
        enriched_totals = customer_totals.join(
            customer_lookup.last_writes(customer_totals), "customer_id", "left"
        )
        add_to_totals(
            self.table, enriched_totals.withColumn("customer_status", status), batch
        )


def _build_customer_lookup(history: DataFrame) -> Table:
    """Build a bucketed scratch table with a `bought` flag for each `customer_id` in `history`."""
    spark = history.sparkSession
    path = new_scratch_path(spark, "customers")
    with scratch_scope(spark):
        customers = history.groupBy("customer_id").agg(
            bool_or(is_purchase()).alias("bought")
        )
        customers, customer_count = materialize_with_metrics(customers, count("*"))
        num_buckets = min(
            customer_count // _CUSTOMERS_PER_BUCKET + 1, _MAX_CUSTOMER_BUCKETS
        )
        columns = {"customer_id": "string", "bought": "boolean"}
        lookup = Table(
            spark, path, TableSpec(columns, ["customer_id"], buckets=num_buckets)
        )
        lookup.replace(customers)
    return lookup
