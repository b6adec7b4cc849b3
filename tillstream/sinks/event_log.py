"""The event log: a table of immutable rows, deduplicated by event ID."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    now,
    shiftright,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from tillstream.functions.times import DAY, floor_time
from tillstream.operators.frames import literal_rows, union_all
from tillstream.operators.keyed import lookup_join
from tillstream.schemas import EVENT_LOG_SCHEMA
from tillstream.scratch import materialize, scratch_scope
from tillstream.sinks import table
from tillstream.sinks.id_index import IdIndex
from tillstream.sinks.manifest import (
    Batch,
    ConcurrentChange,
    Folder,
    Manifest,
    until_committed,
)
from tillstream.sinks.table import Commit, Filter, Table, TableSpec

_SPEC = TableSpec(EVENT_LOG_SCHEMA, time_column="event_time", serial_column="log_id")
# Maximum metadata entries one write adds to the manifest. Folders without them are scanned instead.
_MAX_METADATA_ENTRIES = 10_000


@dataclass(frozen=True)
class DedupStateGuarantee:
    """A guarantee that a stream's deduplication state held none of the incoming IDs at time `at`.

    The state will retain those IDs at least until time `until`. Both are epoch microseconds.
    """

    at: int
    until: int


class EventLog(Table):
    """Events partitioned by day. `log_id` increases monotonically across inserts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SPEC)
        self._stored_columns["_remembered_until"] = "bigint"
        self._index = IdIndex(spark, self.files, self.path)

    def insert(
        self,
        events: DataFrame,
        batch: Batch | None = None,
        guarantee: DedupStateGuarantee | None = None,
    ) -> None:
        """Insert the events (one per ID) not yet in the log, adding `log_id` and `ingested_at`.

        IDs are checked against the entire log, regardless of age. A `guarantee` from the batch's
        stream skips only the folders whose IDs are certain to still be in its deduplication state.
        The remaining folders are searched through their ID index.
        """
        until_committed(lambda: self._write_absent(events, batch, guarantee)())

    def stage_insert(self, events: DataFrame) -> Commit:
        """Stage an `insert` and return a function that commits it, retrying on conflict."""
        commit = self._write_absent(events)

        def commit_or_retry() -> None:
            try:
                commit()
            except ConcurrentChange:
                self.insert(events)

        return commit_or_retry

    def read_after(self, log_id: int, manifest: Manifest) -> DataFrame:
        """Read the rows inserted after `log_id` from the given version of the log."""
        folders = [folder for folder in manifest.folders if folder.last_serial > log_id]
        return self._current(folders).where(col("log_id") > log_id)

    def read_version(self, manifest: Manifest) -> DataFrame:
        return self._current(manifest.folders)

    def rewrite(
        self, manifest: Manifest, folders: Collection[Folder], row_filter: Filter
    ) -> None:
        """Rewrite `folders` in a single commit, keeping only the rows that pass `row_filter`.

        Fails if rows were inserted since `manifest`, and makes any in-flight insert conflict.
        """
        rewritten = self._copy(folders, row_filter)
        self._manifests.commit(
            rewritten, removed=folders, after_serial=manifest.last_serial
        )

    def newest_events(self) -> DataFrame:
        """Return `kafka_topic` and `event_time` rows that include each topic's latest event.

        Daily partitions use manifest metadata, so only recent small batches are scanned.
        """
        folders = self.manifest().folders
        latest = dict(
            sorted(
                entry for folder in folders for entry in (folder.newest or {}).items()
            )
        )
        metadata_rows = [
            {"kafka_topic": topic, "event_time": timestamp_micros(lit(event_micros))}
            for topic, event_micros in latest.items()
        ]
        scanned_df = self._scan([folder for folder in folders if folder.newest is None])
        df = scanned_df.select("kafka_topic", "event_time")
        return (
            union_all([df, literal_rows(self.spark, metadata_rows)])
            if metadata_rows
            else df
        )

    def _write_absent(
        self,
        events: DataFrame,
        batch: Batch | None = None,
        guarantee: DedupStateGuarantee | None = None,
    ) -> Commit:
        manifest = self.manifest()
        stream = batch and batch.stream
        if batch and manifest.includes(batch):
            return lambda: None
        lookup_folders = [
            folder
            for folder in manifest.folders
            if not (
                guarantee
                and folder.stream == stream
                and guarantee.at < folder.remembered_until
            )
        ]
        with scratch_scope(self.spark):
            if lookup_folders:
                events = materialize(events)
                read_existing = (
                    partial(self._index.ids_near, events) if guarantee else self._scan
                )
                existing_df = read_existing(lookup_folders)
                new_df = lookup_join(
                    events, existing_df.select("event_id"), "event_id", "left_anti"
                )
                events = new_df.hint("rebalance", "event_id")
            state_expiry = guarantee.until if guarantee else 0
            metadata_columns = {
                "ingested_at": now(),
                "_remembered_until": lit(state_expiry),
            }
            log_df = _with_log_ids(events, manifest.last_serial + 1).withColumns(
                metadata_columns
            )
            folder = self._write(log_df, stream)
        if folder and folder.size >= table.SMALL_FOLDER_BYTES:
            [folder] = self._with_notes([folder])
        folder = folder and replace(folder, remembered_until=state_expiry)
        return partial(
            self._commit_batch, folder, batch, after_serial=manifest.last_serial
        )

    def _write_periods(self, df: DataFrame, stream: str | None = None) -> list[Folder]:
        daily_folders = super()._write_periods(df, stream)
        return daily_folders and self._with_notes(daily_folders)

    def _with_notes(self, folders: list[Folder]) -> list[Folder]:
        """Populate `newest` and `remembered_until` for a batch or one write's daily partitions."""
        day = unix_micros(floor_time("event_time", DAY))
        start = lit(folders[0].first_time) if folders[0].is_batch else day
        stats = (
            self._scan(folders)
            .groupBy(start.alias("start"), "kafka_topic")
            .agg(
                F.max(unix_micros("event_time")), F.min(zeroifnull("_remembered_until"))
            )
            .head(_MAX_METADATA_ENTRIES + 1)
        )
        if len(stats) > _MAX_METADATA_ENTRIES or any(
            None in tuple(row) for row in stats
        ):
            return folders
        latest = defaultdict(dict)
        expiries = defaultdict(list)
        for first_time, topic, event_micros, state_expiry in stats:
            latest[first_time][topic] = event_micros
            expiries[first_time].append(state_expiry)
        return [
            replace(
                folder,
                newest=latest[folder.first_time],
                remembered_until=min(expiries[folder.first_time]),
            )
            for folder in folders
        ]


def _with_log_ids(events: DataFrame, start_id: int) -> DataFrame:
    """Assign unique, non-consecutive log IDs by Cantor pairing of partition ID and row index.

    `monotonically_increasing_id` alone would consume 2^33 IDs per partition in every batch.
    """
    events = events.withColumn("log_id", monotonically_increasing_id())
    partition_id = shiftright("log_id", 33)
    row_index = col("log_id").bitwiseAND(2**33 - 1)
    diagonal = partition_id + row_index
    return events.withColumn(
        "log_id", start_id + shiftright(diagonal * (diagonal + 1), 1) + partition_id
    )
