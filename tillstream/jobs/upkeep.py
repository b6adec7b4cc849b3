"""Daily table maintenance, run alongside ingestion: retention, compaction and storage release."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillstream.functions.times import DAY, as_utc
from tillstream.operators.frames import union_all
from tillstream.session import run_concurrently
from tillstream.sinks.leftovers import (
    list_data_files,
    file_key,
    find_stale_folders,
    read_files,
    write_file_list,
)
from tillstream.sinks.manifest import until_committed
from tillstream.sinks.store import RELEASED, Store
from tillstream.sinks.table import DATA, Table

RETENTION_DAYS = 30
GRACE_PERIOD = DAY


def retention_cutoff(
    days: int = RETENTION_DAYS, as_of: datetime | None = None
) -> datetime:
    """Return the time before which rows are expired, relative to `as_of` (default: now)."""
    if days < 0:
        raise ValueError(
            f"the retention period must not be negative, but is {days} days"
        )
    return as_utc(as_of) - days * DAY


def purge_expired(
    spark: SparkSession, tables: Mapping[str, Table], cutoff: datetime
) -> DataFrame:
    """Delete rows older than `cutoff` from tables subject to retention and return per-table stats.

    Rows exactly at the cutoff are retained. Each table is updated in a single commit, so an
    interrupted run loses no data and is safe to retry.
    """

    def purge_table(name: str) -> DataFrame:
        table = tables[name]
        deleted_count = until_committed(lambda: table.drop_before(cutoff))
        return table.read().agg(
            lit(name).alias("table_name"),
            lit(deleted_count).cast("bigint").alias("deleted_rows"),
            count("*").alias("kept_rows"),
            F.min(table.spec.time_column).alias("oldest_kept"),
        )

    specs = {name: table.spec for name, table in tables.items()}
    expiring = [
        name
        for name, spec in specs.items()
        if spec.time_column and not spec.never_forgets
    ]
    return union_all(run_concurrently(spark, purge_table, expiring))


def compact(spark: SparkSession, tables: Mapping[str, Table]) -> None:
    """Compact each table's small writes so that reads avoid a shuffle."""
    run_concurrently(
        spark, until_committed, [table.compact for table in tables.values()]
    )


def release_storage(
    store: Store, tables: Mapping[str, Table], grace_period: timedelta
) -> DataFrame:
    """Write a list of the obsolete files in `tables` to a new folder under the store's `released`.

    Returns the list as `table_name`, `path` and `bytes`. Files that a query or write started within
    `grace_period` may need are excluded. Nothing is deleted or modified, so an interrupted run is
    safe to retry. Compact first, or superseded rows remain on disk alongside their newer versions.
    """
    stale_files = (
        (name, file)
        for name, table in tables.items()
        for folder in find_stale_folders(table, grace_period)
        for file in table.files.walk(folder)
    )
    return write_file_list(store.spark, f"{store.root}/{RELEASED}", stale_files)


def storage_report(tables: Mapping[str, Table], released: DataFrame) -> DataFrame:
    """Report `live_rows`, rows in unreleased files and `released_bytes` per timestamped table."""
    stats = [released.select("table_name", "bytes")]
    for name, table in tables.items():
        time_column = table.spec.time_column
        files = list_data_files(table, [f"{table.path}/{DATA}"])
        per_file = read_files(table, files).groupBy(
            file_key(col("_metadata.file_path"))
        )
        per_file = per_file.agg(
            count("*").alias("held"), F.min(time_column).alias("oldest")
        )
        unreleased = per_file.join(
            released.select(file_key(col("path"))), "file", "left_anti"
        )
        live_count = table.read().agg(count("*").alias("live"))
        stats.append(
            union_all([unreleased, live_count]).withColumn("table_name", lit(name))
        )
    return (
        union_all(stats)
        .groupBy("table_name")
        .agg(
            F.sum("live").alias("live_rows"),
            zeroifnull(F.sum("held")).alias("held_rows"),
            F.min("oldest").alias("oldest_held"),
            zeroifnull(F.sum("bytes")).alias("released_bytes"),
        )
    )
