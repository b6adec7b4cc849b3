"""Sources of broker records. Each returns the columns of `schemas.RECORD_SCHEMA`."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillstream.functions.routing import TOPICS
from tillstream.operators.sequences import Sequences, previous
from tillstream.schemas import ARRIVAL_ORDER, RECORD_SCHEMA, to_ddl

BACKLOG_BATCH_SETTING = "spark.tillstream.backlogBatchBytes"
_BACKLOG_BATCH_BYTES = 16 * 2**30
# Each batch deduplicates its IDs against those logged by earlier batches, so keep the count low.
_MAX_BACKLOG_BATCHES = 16

# Typical Parquet row group size (read by a single task), and the minimum input worth a task.
_ROW_GROUP_BYTES, _TASK_BYTES = 128 * 2**20, 2**19

# Spark puts partition columns last, even if the partition folders are only created later.
_FILE_SCHEMA = to_ddl(
    dict(sorted(RECORD_SCHEMA.items(), key=lambda column: column[0] == "topic"))
)


class RecordSource(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaSource:
    """Reads from Kafka topics. Requires Spark's Kafka connector on the classpath.

    A new stream starts at the latest offsets. If a resumed stream needs offsets that the broker
    has already deleted, it continues without failing; `offset_gap_audit` detects this data loss.
    """

    servers: str
    topics: Sequence[str] = TOPICS
    starting_offsets: str = "latest"
    records_per_batch: int | None = None
    records_per_task: int = 500_000

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            # Split a hot Kafka partition across several tasks.
            "maxRecordsPerPartition": str(self.records_per_task),
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(spark.readStream.load(format="kafka", **self.options()))


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the record schema."""
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("appended_at"),
        col("value").alias("payload"),
    )


def repartition_for_parsing(records: DataFrame, size_bytes: int | None) -> DataFrame:
    """Repartition records if an input of `size_bytes` has too few row groups to use all cores.

    Parsing a payload costs several times more than shuffling it. Larger inputs are left unchanged.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if (
        size_bytes is None
        or not _TASK_BYTES < size_bytes < cores * _ROW_GROUP_BYTES // 4
    ):
        return records
    return records.repartition(
        min(cores, size_bytes // _TASK_BYTES + 1), "record_offset"
    )


@dataclass(frozen=True)
class RecordFiles:
    """Reads Parquet records from a folder or glob pattern. `topics=None` selects all topics."""

    path: str
    topics: Sequence[str] | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    total_bytes: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(_FILE_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return repartition_for_parsing(
            self._subscribed(reader.parquet(self.path)), self.total_bytes
        )

    def as_backlog(self, spark: SparkSession, size_bytes: int) -> "RecordFiles":
        """Split a backlog of `size_bytes` into batches so an interrupted run can resume partway.

        Spark streams files by modification time, and an ID's first delivery must be read first.
        Files that aren't in arrival order are therefore read as a single batch.
        """
        min_batch_bytes = int(
            spark.conf.get(BACKLOG_BATCH_SETTING, str(_BACKLOG_BATCH_BYTES))
        )
        if size_bytes <= min_batch_bytes or not self._is_in_arrival_order(spark):
            return replace(self, total_bytes=size_bytes)
        return replace(
            self,
            bytes_per_batch=max(min_batch_bytes, size_bytes // _MAX_BACKLOG_BATCHES),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the currently available records as a batch DataFrame."""
        return self._subscribed(spark.read.schema(_FILE_SCHEMA).parquet(self.path))

    def _is_in_arrival_order(self, spark: SparkSession) -> bool:
        arrival_key = struct(*ARRIVAL_ORDER)
        modified_at = col("_metadata.file_modification_time")
        file_stats = (
            spark.read.schema(_FILE_SCHEMA)
            .parquet(self.path)
            .groupBy(
                modified_at.alias("modified"), col("_metadata.file_path").alias("path")
            )
            .agg(F.min(arrival_key).alias("first"), F.max(arrival_key).alias("last"))
        )
        with_previous = Sequences.whole(file_stats, ["modified", "path"]).scan(
            before=previous(struct("modified", "last"))
        )
        return with_previous.rows.where(
            "before.modified = modified or before.last > first"
        ).isEmpty()

    def _subscribed(self, records: DataFrame) -> DataFrame:
        records = records.select(*RECORD_SCHEMA)
        return (
            records
            if self.topics is None
            else records.where(col("topic").isin(*self.topics))
        )
