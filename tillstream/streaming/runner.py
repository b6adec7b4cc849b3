"""Helpers for starting streaming queries and managing their shared lifecycle."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillstream.files import HadoopFileSystem
from tillstream.functions.times import DAY, MINUTE, SECOND, interval
from tillstream.operators.windows import WINDOW_CLOCK, with_window_clock
from tillstream.scratch import cached, is_local, materialize_with_metrics, scratch_scope
from tillstream.session import get_shuffle_partitions, temporary_settings
from tillstream.sinks.manifest import Batch

_POLL_SECONDS = 0.2

# Use RocksDB for state that grows with traffic, and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so only one may start at a time.
_start_lock = threading.Lock()
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamTiming:
    """Trigger, watermark and state retention settings for a stream.

    trigger: interval between micro-batches; None processes the available data and then stops.
    lateness: watermark delay relative to the latest event; None keeps all windows open.
    memory: how long the event log stream retains an ID in its deduplication state, which avoids a
        lookup in the log; None retains no IDs. The log is deduplicated by ID either way.

    A stream can resume with a different `trigger`, but `memory` cannot be enabled or disabled.
    """

    trigger: timedelta | None = None
    lateness: timedelta | None = None
    memory: timedelta | None = None


BACKLOG_TIMING = StreamTiming()
LIVE_TIMING = StreamTiming(trigger=10 * SECOND, lateness=2 * MINUTE, memory=30 * DAY)


def apply_watermark(events: DataFrame, pace: StreamTiming) -> DataFrame:
    """Add `WINDOW_CLOCK` and, if configured, a watermark to drop late rows and evict state."""
    events_with_clock = with_window_clock(events)
    if pace.lateness is None:
        return events_with_clock
    return events_with_clock.withWatermark(WINDOW_CLOCK, interval(pace.lateness))


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    pace: StreamTiming,
    settings: Mapping[str, str] | None = None,
    is_bulky: bool = False,
) -> StreamingQuery:
    """Start an update-mode query that writes to `sink` and saves progress under `checkpoint`.

    Each micro-batch is computed once, and empty batches are skipped. Batches are cached, unless
    `is_bulky` is set (output size scales with input size) and the query is processing a backlog,
    in which case they are materialized to shared storage. Scratch data is removed after each batch.

    The last batch is replayed after a failure, so `sink` must be idempotent. `settings` apply
    to this query only.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with scratch_scope(spark), ExitStack() as stack:
            if is_bulky and pace.trigger is None:
                batch_df, row_count = materialize_with_metrics(batch_df, count("*"))
            else:
                row_count = stack.enter_context(cached(batch_df)).count()
            if row_count:
                # Stateful queries disable adaptive execution, but sinks need it to size files.
                with temporary_settings(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    sink(batch_df, batch)
                _log.info("%s: batch %d had %d rows", checkpoint, batch_id, row_count)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if pace.trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval(pace.trigger))
    settings = {**_get_local_mode_settings(spark, checkpoint), **(settings or {})}
    with _start_lock, temporary_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint)


@contextmanager
def running(*starters: Callable[[], StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Start a group of queries and stop them all when the block exits for any reason."""
    queries: list[StreamingQuery] = []
    try:
        for starter in starters:
            queries.append(starter())
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as one fails."""
    while queries:
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]


def run(*starters: Callable[[], StreamingQuery]) -> None:
    """Run queries to completion. If one fails, stop the others and raise its error."""
    with running(*starters) as queries:
        await_all(queries)


def _get_local_mode_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return settings that reduce per-batch overhead when the session and checkpoint are local.

    Having more state store partitions than cores brings no benefit, and a local file system
    provides its own checksums and renames.
    """
    if not (is_local(spark) and HadoopFileSystem(spark, checkpoint).is_plain_disk):
        return {}
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
