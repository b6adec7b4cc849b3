"""Batch loads into a store: table imports, missed broker records and window backfills."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from tillstream.functions.times import (
    from_micros,
    duration_micros,
    timestamp_literal,
    to_micros,
)
from tillstream.operators.decode import (
    deduplicate_deliveries,
    refused,
    select_valid_records,
    validate,
)
from tillstream.operators.frames import union_all
from tillstream.operators.keyed import latest_per_key, first_per_key, lookup_join
from tillstream.operators.windows import (
    WINDOW_LENGTH,
    decode_for_tables,
    aggregate_window_metrics,
)
from tillstream.schemas import EVENTS_TABLE, WINDOW_TABLES, WindowTable
from tillstream.scratch import materialize
from tillstream.session import run_concurrently
from tillstream.sinks.store import Store
from tillstream.sources.dataset import Dataset, TableSource


def import_tables(
    store: Store,
    source: TableSource,
    with_log: bool = True,
    tables: Sequence[WindowTable] = WINDOW_TABLES,
) -> None:
    """Initialize a store from existing tables, preserving IDs and timestamps.

    Target tables that have already been written to are skipped.
    """
    source_dfs = {store.window_tables[table]: source.windows(table) for table in tables}
    if with_log:
        source_dfs[store.log] = source.events()
    new_tables = [table for table in source_dfs if not table.manifest().version]
    run_concurrently(
        store.spark, lambda table: table.replace(source_dfs[table]), new_tables
    )


def apply_window_upserts(
    store: Store, upserts_by_table: Mapping[WindowTable, DataFrame]
) -> None:
    """Apply upsert logs to the window tables, keeping the latest row per key.

    Existing rows are compared on `updated_at` too, so the operation is idempotent and does not
    depend on how the upserts are batched or ordered.
    """

    def apply_upserts(table: WindowTable) -> None:
        target = store.window_tables[table]
        combined_df = union_all([upserts_by_table[table], target.read()])
        target.replace(latest_per_key(combined_df, table.keys, "updated_at"))

    run_concurrently(store.spark, apply_upserts, upserts_by_table)


def load_between(
    export: Dataset, since: datetime | None = None, before: datetime | None = None
) -> dict[str, DataFrame]:
    """Return the rows written to an export's five tables in a time range, keyed by table name.

    Includes every event ingested in the range and each window's latest write within it.
    """

    def filter_time_range(df: DataFrame, time_col: str) -> DataFrame:
        df = (
            df if since is None else df.where(col(time_col) >= timestamp_literal(since))
        )
        return (
            df
            if before is None
            else df.where(col(time_col) < timestamp_literal(before))
        )

    dfs_by_table = {EVENTS_TABLE: filter_time_range(export.events(), "ingested_at")}
    for table in WINDOW_TABLES:
        upserts_df = filter_time_range(export.window_writes(table), "updated_at")
        dfs_by_table[table.name] = latest_per_key(upserts_df, table.keys, "updated_at")
    return dfs_by_table


def load_records(store: Store, records: DataFrame) -> DataFrame:
    """Insert records with new IDs into the log and quarantine invalid ones. Return all records."""
    validated_df = materialize(validate(records))
    write_tasks = [
        lambda: store.quarantine.upsert(refused(validated_df)),
        lambda: store.log.insert(
            deduplicate_deliveries(select_valid_records(validated_df))
        ),
    ]
    run_concurrently(store.spark, call, write_tasks)
    return validated_df


def merge_records(store: Store, records: DataFrame) -> DataFrame:
    """Run a catch-up load: insert records with new IDs into the log and quarantine invalid ones.

    Returns each valid event ID with its number of `deliveries`, its event log row after the merge,
    and its `outcome`: inserted or already_stored. Existing rows are never updated.
    """
    last_serial = store.log.manifest().last_serial
    validated_df = load_records(store, records)
    delivery_counts = materialize(
        select_valid_records(validated_df)
        .groupBy("event_id")
        .agg(count("*").alias("deliveries"))
    )
    outcome = when(col("log_id") > last_serial, "inserted").otherwise("already_stored")
    # An imported log may contain duplicate event IDs.
    matched_df = lookup_join(delivery_counts, store.events(), "event_id", "inner")
    return first_per_key(matched_df, ["event_id"], ["log_id"]).withColumn(
        "outcome", outcome
    )


def upsert_record_windows(
    store: Store,
    records: DataFrame,
    table: WindowTable,
    window: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Compute one table's window aggregates from records and upsert them by key.

    Returns the full updated table with each row's `outcome`: inserted, replaced or kept.
    """
    before_df = store.windows(table).select(
        *table.keys, col("updated_at").alias("stamp_before")
    )
    store.upsert_windows(
        aggregate_window_metrics(decode_for_tables(records, [table]), [table], window),
        [table],
    )
    outcome = (
        when(isnull("stamp_before"), "inserted")
        .when(col("stamp_before") != col("updated_at"), "replaced")
        .otherwise("kept")
    )
    after_df = store.windows(table).join(before_df, list(table.keys), "left")
    return after_df.select(*table.columns, outcome.alias("outcome"))


def backfill_windows(
    store: Store,
    events: DataFrame,
    tables: Sequence[WindowTable] = WINDOW_TABLES,
    window: timedelta = WINDOW_LENGTH,
) -> None:
    """Rebuild window tables from event log rows in one scan, with exact distinct session counts."""
    metrics_df = materialize(
        aggregate_window_metrics(events, tables, window, exact_sessions=True)
    )
    store.replace_windows(metrics_df, tables)


def repair_windows(
    store: Store, since: datetime, window: timedelta = WINDOW_LENGTH
) -> None:
    """Recompute and upsert the window containing `since` and all later windows."""
    start = from_micros(
        to_micros(since) // duration_micros(window) * duration_micros(window)
    )
    metrics_df = aggregate_window_metrics(
        store.events(start), WINDOW_TABLES, window, exact_sessions=True
    )
    store.upsert_windows(materialize(metrics_df), WINDOW_TABLES)
