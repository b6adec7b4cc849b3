"""The shop's stored tables: the event log, the quarantine and the four window tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.files import HadoopFileSystem
from tillstream.functions.money import AMOUNT_TYPE
from tillstream.functions.times import WEEK
from tillstream.operators.windows import cast_to_table_schema, select_table_rows
from tillstream.schemas import (
    EVENTS_TABLE,
    QUARANTINE_TABLE,
    WINDOW_TABLES,
    WindowTable,
)
from tillstream.session import run_concurrently
from tillstream.sinks.event_log import EventLog
from tillstream.sinks.table import MANIFESTS, Commit, Table, TableSpec

# The store subfolder that holds the lists of files for cleanup to delete.
RELEASED = "released"

_QUARANTINE_TABLE_SPEC = TableSpec(
    schemas.QUARANTINE_SCHEMA,
    schemas.ARRIVAL_ORDER,
    "appended_at",
    removed_when="reasons = ''",
)


class Store:
    """All tables and stream checkpoints under one root folder. A new store is empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = EventLog(spark, f"{self.root}/{EVENTS_TABLE}")
        self.quarantine = self.table(QUARANTINE_TABLE, _QUARANTINE_TABLE_SPEC)
        self.window_tables = {
            table: self.table(table.name, _build_window_table_spec(table))
            for table in WINDOW_TABLES
        }

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether the event log or any window table has been written under `root`."""
        fs = HadoopFileSystem(spark, root)
        names = [EVENTS_TABLE, *[table.name for table in WINDOW_TABLES]]
        return any(fs.exists(f"{root}/{name}/{MANIFESTS}") for name in names)

    def table(self, name: str, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{name}", spec)

    def served_tables(self) -> dict[str, Table]:
        """Return the five tables that reports read, keyed by name."""
        window_tables = {
            definition.name: table for definition, table in self.window_tables.items()
        }
        return {EVENTS_TABLE: self.log, **window_tables}

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/checkpoints/{stream_name}"

    def now(self) -> datetime:
        return datetime.now(timezone.utc)

    def events(self, since: datetime | None = None) -> DataFrame:
        return self.log.read(since)

    def windows(self, table: WindowTable, since: datetime | None = None) -> DataFrame:
        return cast_to_table_schema(self.window_tables[table].read(since), table)

    def sales(self, table: WindowTable, since: datetime | None = None) -> DataFrame:
        return self.window_tables[table].read(since)

    def newest_events(self) -> DataFrame:
        return self.log.newest_events()

    @contextmanager
    def staged(self, batches: Mapping[str, DataFrame]) -> Iterator[Commit]:
        """Stage batches (one row per key) for any of `served_tables` and yield a commit function.

        Rows become visible on commit: new event IDs are inserted and windows are upserted by key.
        """
        stage_fns = {name: table.stage for name, table in self.served_tables().items()}
        stage_fns[EVENTS_TABLE] = self.log.stage_insert
        commits = run_concurrently(
            self.spark, lambda name: stage_fns[name](batches[name]), batches
        )
        yield lambda: run_concurrently(self.spark, call, commits)

    def upsert_windows(
        self, metrics_df: DataFrame, tables: Sequence[WindowTable]
    ) -> dict[WindowTable, DataFrame]:
        """Upsert the output of `aggregate_window_metrics`, setting `updated_at`.

        `metrics_df` is read once per table. Returns the rows written to each table that got any.
        """
        written_dfs = run_concurrently(
            self.spark,
            lambda table: self.window_tables[table].upsert(
                _to_timestamped_rows(metrics_df, table)
            ),
            tables,
        )
        return {
            table: cast_to_table_schema(df, table)
            for table, df in zip(tables, written_dfs)
            if df
        }

    def replace_windows(
        self, metrics_df: DataFrame, tables: Sequence[WindowTable]
    ) -> None:
        """Like `upsert_windows`, but overwrite each table's entire contents."""
        run_concurrently(
            self.spark,
            lambda table: self.window_tables[table].replace(
                _to_timestamped_rows(metrics_df, table)
            ),
            tables,
        )


def _build_window_table_spec(table: WindowTable) -> TableSpec:
    """Build a spec with full-precision revenue, so sums across windows lose nothing to overflow."""
    columns = {
        **table.columns,
        **({"total_revenue": AMOUNT_TYPE} if table.is_sales else {}),
    }
    return TableSpec(columns, table.keys, "window_start", WEEK)


def _to_timestamped_rows(metrics_df: DataFrame, table: WindowTable) -> DataFrame:
    return select_table_rows(metrics_df, table).withColumn("updated_at", F.now())
