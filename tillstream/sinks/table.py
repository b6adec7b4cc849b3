"""Parquet tables with upserts, compaction and retention, each run as a single Spark job.

An upsert writes only its own rows to a new folder; reads return the last committed row per key
(merge-on-read). Compaction merges these batches into daily or weekly partitions. Data files are
never overwritten or deleted, so concurrent readers are safe; `leftovers` lists what the storage's
own cleanup may remove.
"""

from bisect import bisect
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    unix_micros,
    xxhash64,
)

from tillstream.files import HadoopFileSystem
from tillstream.functions.times import (
    DAY,
    floor_time,
    duration_micros,
    floor_slot,
    timestamp_literal,
    to_micros,
)
from tillstream.operators.frames import union_all
from tillstream.operators.keyed import (
    MAX_BROADCAST_IDS,
    filter_by_key_hashes,
    first_per_key,
)
from tillstream.schemas import Columns, to_ddl
from tillstream.session import temporary_settings
from tillstream.sinks.manifest import (
    Batch,
    ConcurrentChange,
    Folder,
    Manifest,
    Manifests,
)

DATA, MANIFESTS = "data", "manifests"
MAX_LOOSE_BATCHES = 60
SMALL_FOLDER_BYTES = 32 * 2**20

Commit = Callable[[], object]
Filter = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMN = "epoch_day"
# Spark's default timestamp encoding has no statistics, so time filters couldn't skip any data.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys, partitioning and retention settings.

    `time_column` partitions rows by `period` (a day or a week) and must be one of `keys`, if any.
    Without it, rows are hashed by key into `buckets` buckets. The table tracks the maximum value
    of `serial_column`. An upserted row that matches the SQL condition `removed_when` is a
    tombstone that deletes its key. A table with `never_forgets` set is exempt from retention and
    keeps its tombstones for `last_writes`.
    """

    columns: Columns
    keys: Sequence[str] = ()
    time_column: str | None = None
    period: timedelta = DAY
    buckets: int = 1
    serial_column: str | None = None
    removed_when: str = "false"
    never_forgets: bool = False


class Table:
    """A table stored under `path`. Concurrent writers are safe where renames are atomic."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.files = HadoopFileSystem(spark, self.path)
        self._manifests = Manifests(self.files, f"{self.path}/{MANIFESTS}")
        self._stored_columns = {
            **spec.columns,
            **({"_version": "bigint"} if spec.keys else {}),
        }

    def manifest(self) -> Manifest:
        return self._manifests.latest()

    def history(self) -> Iterator[Manifest]:
        return self._manifests.history()

    def read(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> DataFrame:
        """Return the current rows in an optional time range, without listing other folders."""
        return self._current(self.manifest().folders, since, before)

    def last_writes(self, rows: DataFrame) -> DataFrame:
        """Return the latest write for each key in `rows`, including tombstones.

        Only those keys' partitions or buckets are read. `rows` should be cached or materialized.
        """
        keys = list(self.spec.keys)
        counts = dict(rows.groupBy(self._period()).count().collect())
        writes = self._scan(self.folders_of(self.manifest(), counts))
        if sum(counts.values()) <= MAX_BROADCAST_IDS:
            writes = filter_by_key_hashes(writes, rows, keys)
        return self._newest(writes.join(rows, keys, "left_semi")).select(
            *self.spec.columns
        )

    def folders_of(self, manifest: Manifest, periods: Collection[int]) -> list[Folder]:
        """Return the folders that overlap `periods`, each given as its starting epoch day."""
        starts = sorted(duration_micros(day * DAY) for day in periods)
        period_micros = duration_micros(self.spec.period)
        return [
            folder
            for folder in manifest.folders
            if bisect(starts, folder.last_time)
            > bisect(starts, folder.first_time - period_micros)
        ]

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame | None:
        """Upsert `rows`, which must have unique keys, and return the written rows."""
        folder = self._write_batch(rows)
        self._commit_batch(folder, batch)
        return folder and self._scan([folder]).select(*self.spec.columns)

    def stage(self, rows: DataFrame) -> Commit:
        """Stage an upsert and return a callable that commits it as the latest version."""
        return partial(self._commit_batch, self._write_batch(rows), None)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. Concurrent upserts take precedence."""
        base = self.manifest()
        added = self._write_periods(rows.withColumn("_version", lit(base.version)))
        self._manifests.commit(
            added, removed=base.folders, after_serial=base.last_serial
        )

    def compact(self) -> None:
        """Merge all batches into partitions and deduplicate by key, so reads need no shuffle."""
        folders = self.manifest().folders
        is_retained = self._is_present() | lit(self.spec.never_forgets)
        self._refile(
            _find_compaction_candidates(folders) | self._contested(folders),
            lambda rows: rows.where(is_retained),
        )

    def drop_before(self, cutoff: datetime) -> int:
        """Delete rows older than `cutoff` and return the number deleted.

        Fully expired partitions are just dropped from the manifest. Only folders that span the
        cutoff are rewritten.
        """
        affected = _filter_folders_by_time(self.manifest().folders, before=cutoff)
        expired_count = self._current(affected, before=cutoff).count()
        if expired_count:
            spanning = _filter_folders_by_time(affected, since=cutoff)
            is_retained = self._in_range(since=cutoff)
            rewritten = self._copy(spanning, lambda rows: rows.where(is_retained))
            self._manifests.commit(rewritten, removed=affected)
        return expired_count

    def _current(
        self,
        folders: Collection[Folder],
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> DataFrame:
        rows = self._latest_writes(_filter_folders_by_time(folders, since, before))
        rows = rows.where(self._is_present() & self._in_range(since, before))
        return rows.select(*self.spec.columns)

    def _latest_writes(self, folders: Collection[Folder]) -> DataFrame:
        """Return the latest write per key. Only folders that overlap in time need a shuffle.

        If a few small folders overlap large ones, only the keys in the small ones are shuffled.
        """
        overlapping = self._contested(folders)
        if not overlapping:
            return self._scan(folders)
        disjoint_dfs = (
            [self._scan(disjoint)] if (disjoint := set(folders) - overlapping) else []
        )
        large = {folder for folder in overlapping if folder.size >= SMALL_FOLDER_BYTES}
        can_broadcast = (
            sum(folder.most_rows for folder in overlapping - large) <= MAX_BROADCAST_IDS
        )
        if not large or not can_broadcast or _find_overlapping_folders(large):
            return union_all([self._newest(self._scan(overlapping)), *disjoint_dfs])
        small_df = self._scan(overlapping - large)
        matched_df, unmatched_df = (
            filter_by_key_hashes(self._scan(large), small_df, self.spec.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return union_all(
            [
                self._newest(matched_df.unionByName(small_df)),
                unmatched_df,
                *disjoint_dfs,
            ]
        )

    def _newest(self, writes: DataFrame) -> DataFrame:
        return first_per_key(writes, self.spec.keys, [desc("_version")])

    def _contested(self, folders: Collection[Folder]) -> set[Folder]:
        return _find_overlapping_folders(folders) if self.spec.keys else set()

    def _scan(self, folders: Collection[Folder]) -> DataFrame:
        """Read the stored rows, replacing each batch's write ID with its commit version."""
        paths = sorted(f"{self.path}/{folder.path}" for folder in folders)
        rows = self.spark.read.schema(to_ddl(self._stored_columns)).parquet(*paths)
        cases = [
            f"when {_get_write_id(folder.path)} then {folder.version}"
            for folder in folders
            if folder.is_batch
        ]
        if not (self.spec.keys and cases):
            return rows
        version = expr(f"case _version {' '.join(cases)} else _version end")
        return rows.withColumn("_version", version)

    def _is_present(self) -> Column:
        return expr(f"not ({self.spec.removed_when})")

    def _in_range(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Column:
        condition = lit(True)
        if since is not None:
            condition &= col(self.spec.time_column) >= timestamp_literal(since)
        if before is not None:
            condition &= col(self.spec.time_column) < timestamp_literal(before)
        return condition

    def _period(self) -> Column:
        """Return a row's partition value: its period's starting epoch day, or its hash bucket."""
        if self.spec.time_column:
            return floor_slot(floor_time(self.spec.time_column, self.spec.period), DAY)
        return pmod(xxhash64(*self.spec.keys), self.spec.buckets)

    def _commit_batch(
        self,
        folder: Folder | None,
        batch: Batch | None,
        after_serial: int | None = None,
    ) -> None:
        """Commit a batch. Auto-compact once enough accumulate, skipping large compacted folders."""
        if folder is None:
            return
        self._manifests.commit([folder], batch=batch, after_serial=after_serial)
        folders = self.manifest().folders
        if sum(folder.is_batch for folder in folders) >= MAX_LOOSE_BATCHES:
            with suppress(ConcurrentChange):
                self._refile(_find_compaction_candidates(folders), lambda rows: rows)

    def _refile(self, folders: Collection[Folder], row_filter: Filter) -> None:
        if folders:
            self._manifests.commit(self._copy(folders, row_filter), removed=folders)

    def _copy(self, folders: Collection[Folder], row_filter: Filter) -> list[Folder]:
        """Rewrite the rows that pass `row_filter` by period, separately for each stream."""
        rewritten = []
        for stream in {folder.stream for folder in folders}:
            rows = self._latest_writes(
                [folder for folder in folders if folder.stream == stream]
            )
            rewritten += self._write_periods(row_filter(rows), stream)
        return rewritten

    def _write_batch(self, rows: DataFrame) -> Folder | None:
        return self._write(
            rows.select(*self.spec.columns).hint("rebalance", *self.spec.keys)
        )

    def _write_periods(
        self, rows: DataFrame, stream: str | None = None
    ) -> list[Folder]:
        """Write one folder per period. Rebalancing splits skewed partitions across tasks."""
        is_partitioned = self.spec.time_column or self.spec.buckets > 1
        rebalance_columns = [_PARTITION_COLUMN] if is_partitioned else self.spec.keys
        rows = rows.withColumn(_PARTITION_COLUMN, self._period()).hint(
            "rebalance", *rebalance_columns
        )
        parent = self._write(rows, stream, split_by=[_PARTITION_COLUMN])
        if parent is None:
            return []

        def build_partition_folder(name: str) -> Folder:
            path = f"{parent.path}/{name}"
            start = duration_micros(int(name.split("=")[1]) * DAY)
            bounds = {
                "first_time": start,
                "last_time": start + duration_micros(self.spec.period) - 1,
            }
            return replace(
                parent, path=path, size=self._size(path), is_batch=False, **bounds
            )

        names = self.files.names(f"{self.path}/{parent.path}")
        return [
            build_partition_folder(name)
            for name in names
            if name.startswith(_PARTITION_COLUMN)
        ]

    def _write(
        self, rows: DataFrame, stream: str | None = None, split_by: Sequence[str] = ()
    ) -> Folder | None:
        """Write `rows` to a new, uncommitted folder in a single pass. Return None if empty."""
        time_column = self.spec.time_column
        serial_column = self.spec.serial_column
        time_micros = (
            unix_micros(time_column)
            if time_column
            else self._period() * duration_micros(DAY)
        )
        draft = self.files.new_draft(f"{self.path}/{DATA}")
        missing = (
            self._stored_columns.keys() - self.spec.columns.keys() - set(rows.columns)
        )
        defaults = {
            name: _get_write_id(draft.path) if name == "_version" else 0
            for name in missing
        }
        cast_exprs = [
            f"cast({defaults.get(name, name)} as {data_type}) as {name}"
            for name, data_type in self._stored_columns.items()
        ]
        observation = Observation()
        rows = rows.selectExpr(*cast_exprs, *split_by).observe(
            observation,
            count("*").alias("most_rows"),
            F.min(time_micros).alias("first_time"),
            F.max(time_micros).alias("last_time"),
            F.max(serial_column or lit(0)).alias("last_serial"),
        )
        if time_column:
            rows = rows.sortWithinPartitions(*split_by, time_column)
        with temporary_settings(rows.sparkSession, _WRITE_SETTINGS):
            rows.write.parquet(draft.path, partitionBy=split_by or None)
        stats = observation.get
        if not stats["most_rows"]:
            draft.discard()
            return None
        path = draft.path.removeprefix(f"{self.path}/")
        return Folder(path, self._size(path), is_batch=True, stream=stream, **stats)

    def _size(self, path: str) -> int:
        return self.files.size(f"{self.path}/{path}")


def _get_write_id(path: str) -> int:
    """Return a batch's placeholder `_version`, since the real one is only assigned at commit."""
    return -int(path[-15:], 16)


def _filter_folders_by_time(
    folders: Collection[Folder],
    since: datetime | None = None,
    before: datetime | None = None,
) -> list[Folder]:
    return [
        folder
        for folder in folders
        if (since is None or folder.last_time >= to_micros(since))
        and (before is None or folder.first_time < to_micros(before))
    ]


def _find_overlapping_folders(folders: Collection[Folder]) -> set[Folder]:
    """Return the folders whose time range overlaps another folder's."""
    return {
        folder
        for folder in folders
        if any(other is not folder and other.overlaps(folder) for other in folders)
    }


def _find_compaction_candidates(folders: Collection[Folder]) -> set[Folder]:
    """Return all batch folders, plus small folders that overlap a batch or each other."""
    batches = {folder for folder in folders if folder.is_batch}
    small = {folder for folder in folders if folder.size < SMALL_FOLDER_BYTES}
    return batches | _find_overlapping_folders(batches | small)
