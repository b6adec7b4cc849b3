"""Hourly, daily and weekly sales rollups, retained longer than their one-minute source windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillstream.functions import money
from tillstream.functions.times import DAY, HOUR, WEEK, floor_time
from tillstream.operators.frames import explode_variants, union_all
from tillstream.operators.keyed import first_per_key
from tillstream.schemas import SALES_TABLES
from tillstream.sinks.store import Store
from tillstream.sinks.table import Table, TableSpec
from tillstream.sources.dataset import TableSource

ROLLUP_TABLE_NAME = "sales_rollups"
GRAINS = {"hour": HOUR, "day": DAY, "week": WEEK}

_ROLLUP_KEYS = ("breakdown", "group_value", "grain", "period_start")
_ROLLUP_SPEC = TableSpec(
    {
        "breakdown": "string",
        "group_value": "string",
        "grain": "string",
        "period_start": "timestamp",
        "window_count": "bigint",
        "total_revenue": money.AMOUNT_TYPE,
        "order_count": "bigint",
        "avg_order_value": money.AMOUNT_TYPE,
    },
    keys=_ROLLUP_KEYS,
)


def rollup_table(store: Store) -> Table:
    return store.table(ROLLUP_TABLE_NAME, _ROLLUP_SPEC)


def roll_up_sales(source: TableSource, store: Store) -> DataFrame:
    """Refresh the store's `sales_rollups` table from `source` and return it.

    Daily and weekly totals are aggregated from hourly ones. If retention has purged some or all of
    an hour's windows, its stored rollup has the higher window count and is preserved.
    """
    hour_keys = ["breakdown", "group_value", "hour"]
    windows = union_all(
        source.sales(table)
        .withColumnRenamed(table.key, "group_value")
        .withColumns({"breakdown": lit(table.key), "window_count": lit(1)})
        for table in SALES_TABLES
    )
    recomputed = _aggregate_sales(
        windows.withColumn("hour", floor_time("window_start", HOUR)), hour_keys
    )

    rollups = rollup_table(store)
    stored = (
        rollups.read().where("grain = 'hour'").withColumnRenamed("period_start", "hour")
    )
    candidates = [
        recomputed.withColumn("is_stored", lit(False)),
        stored.select(*recomputed.columns, lit(True).alias("is_stored")),
    ]
    hourly = first_per_key(
        union_all(candidates), hour_keys, [desc("window_count"), "is_stored"]
    )

    periods = explode_variants(
        {"grain": grain, "period_start": floor_time("hour", step)}
        for grain, step in GRAINS.items()
    )
    avg_order_value = money.mean_in_cents(col("total_revenue"), col("order_count"))
    totals = _aggregate_sales(hourly.select("*", periods), _ROLLUP_KEYS)
    rollups.replace(totals.withColumn("avg_order_value", avg_order_value))
    return rollups.read()


def _aggregate_sales(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("window_count").alias("window_count"),
        money.sum_subtotals(col("total_revenue")).alias("total_revenue"),
        F.sum("order_count").alias("order_count"),
    )
