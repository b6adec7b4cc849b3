"""The main job, which ingests broker records into the event log, quarantine and window tables.

It runs two streaming queries. One validates records and writes the log and the quarantine; it
accepts events of any age. The other maintains all window tables; it counts every delivery that has
a timestamp and a key, and is the only one that drops late records.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    current_timestamp,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import interval, duration_micros
from tillstream.jobs.sync import Mirror
from tillstream.operators.decode import (
    deduplicate_deliveries,
    refused,
    select_valid_records,
    validate,
)
from tillstream.operators.frames import union_all
from tillstream.operators.windows import (
    WINDOW_LENGTH,
    decode_for_tables,
    aggregate_window_metrics,
)
from tillstream.schemas import (
    EVENTS_TABLE,
    QUARANTINE_TABLE,
    WINDOW_TABLES,
    WindowTable,
)
from tillstream.session import run_concurrently
from tillstream.sinks.event_log import DedupStateGuarantee
from tillstream.sinks.manifest import Batch
from tillstream.sinks.store import Store
from tillstream.sources.records import RecordSource
from tillstream.streaming import runner
from tillstream.streaming.runner import LIVE_TIMING, StreamTiming

# State eviction can wait for the next records, so no-data micro-batches are unnecessary.
_LOG_SETTINGS = {
    **runner.LARGE_STATE_SETTINGS,
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Ingest:
    """Configures and runs the ingest queries. Resumes from checkpoints if rerun on the same store.

    `followers` are callbacks run after each event log batch to update derived tables.
    With a `mirror`, each batch is also written to the serving database before it completes.
    """

    source: RecordSource
    store: Store
    pace: StreamTiming = LIVE_TIMING
    window: timedelta = WINDOW_LENGTH
    tables: Sequence[WindowTable] = WINDOW_TABLES
    followers: Sequence[Callable[[], None]] = ()
    mirror: Mirror | None = None

    def run(self) -> None:
        """Run the event log and window queries. If either fails, both stop."""
        runner.run(self.start_log, self.start_windows)

    def start_log(self) -> StreamingQuery:
        """Start the query that logs events, deduplicated by ID, and quarantines invalid records.

        A backlog runs in a few large batches, each of which looks up its IDs in the log. A live run
        can't scan the log every ten seconds. With `StreamTiming.memory`, it keeps seen IDs in the
        state store and scans only rows from other writers and rows whose state may have expired.
        """
        validated_df = validate(self.source.stream(self.store.spark))
        if self.pace.memory is not None:
            validated_df = _with_first_seen_ids(validated_df, self.pace.memory)
        checkpoint = self.store.checkpoint(EVENTS_TABLE)
        return runner.start(
            validated_df,
            self._write_log,
            checkpoint,
            self.pace,
            _LOG_SETTINGS,
            is_bulky=True,
        )

    def start_windows(self) -> StreamingQuery:
        """Start the query that upserts changed windows. Rows hold full aggregates, never deltas."""
        events = decode_for_tables(self.source.stream(self.store.spark), self.tables)
        metrics = aggregate_window_metrics(
            runner.apply_watermark(events, self.pace), self.tables, self.window
        )
        checkpoint = self.store.checkpoint(
            "-".join(table.name for table in self.tables)
        )
        return runner.start(metrics, self._write_windows, checkpoint, self.pace)

    def _write_log(self, batch_df: DataFrame, batch: Batch) -> None:
        write_fns = [
            lambda: self._insert(batch_df, batch),
            lambda: self.store.quarantine.upsert(refused(batch_df)),
        ]
        run_concurrently(self.store.spark, call, write_fns)
        if self.mirror:
            self.mirror.follow_log(self.store.log)
        for callback in self.followers:
            callback()

    def _insert(self, batch_df: DataFrame, batch: Batch) -> None:
        events = deduplicate_deliveries(select_valid_records(batch_df))
        dedup_guarantee = None
        if self.pace.memory is not None:
            first_seen_ids = batch_df.where(isnotnull("seen_at"))
            if (
                now := first_seen_ids.agg(F.max(unix_micros("seen_at"))).first()[0]
            ) is None:
                return
            events = events.join(
                first_seen_ids.select("event_id"), "event_id", "left_semi"
            )
            dedup_guarantee = DedupStateGuarantee(
                at=now, until=now + duration_micros(self.pace.memory)
            )
        self.store.log.insert(events, batch, dedup_guarantee)

    def _write_windows(self, metrics: DataFrame, _: Batch) -> None:
        written = self.store.upsert_windows(metrics, self.tables)
        if self.mirror:
            self.mirror.upsert_windows(written)


def _with_first_seen_ids(validated_df: DataFrame, state_ttl: timedelta) -> DataFrame:
    """Append an (`event_id`, `seen_at`) row for each valid ID not in the deduplication state.

    The watermark uses processing time, so no record is ever late. Both sides of the union reuse
    one shuffle of whole records, which Spark computes once, so no payload is reparsed for its ID.
    """
    packed_df = validated_df.select(struct("*").alias("record")).repartition(
        "record.record_offset"
    )
    records = packed_df.select(inline(array("record")))
    first_seen_ids = (
        select_valid_records(records)
        .select("event_id", current_timestamp().alias("seen_at"))
        .withWatermark("seen_at", interval(state_ttl))
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    return union_all([records, first_seen_ids])


def get_table_counts(store: Store) -> DataFrame:
    """Return each ingest table's row count and the number of records those rows represent."""
    count_inputs = {
        EVENTS_TABLE: (store.events(), lit(1)),
        QUARANTINE_TABLE: (store.quarantine.read(), lit(1)),
        **{
            table.name: (store.windows(table), table.count_column)
            for table in WINDOW_TABLES
        },
    }
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(records_per_row), lit(0)).alias("record_count"),
        )
        for name, (df, records_per_row) in count_inputs.items()
    )
