"""Sinks for messages, which are rows with `topic` and `payload` columns."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillstream.files import HadoopFileSystem
from tillstream.sources.records import RecordFiles


class TopicSink(Protocol):
    def send(self, messages: DataFrame) -> None:
        """Append each message to its topic, writing from the executors."""


@dataclass(frozen=True)
class KafkaTopicSink:
    """Writes to Kafka topics with at-least-once delivery. Requires Spark's Kafka connector."""

    servers: str
    retries: int = 5

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.retries": str(self.retries),
        }

    def send(self, messages: DataFrame) -> None:
        kafka_df = messages.select("topic", col("payload").alias("value"))
        kafka_df.write.save(format="kafka", **self.options())


@dataclass
class FileTopicSink:
    """Writes one folder per topic, readable by `RecordFiles`. Each task acts as a topic partition.

    Offsets continue from the highest stored offset, so concurrent writers are not supported.
    """

    path: str
    _next_offset: int | None = field(default=None, init=False)

    def send(self, messages: DataFrame) -> None:
        start_offset = self._next_offset or self._offset_after_stored(messages)
        observation = Observation()
        index_in_partition = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records = messages.select(
            "topic",
            spark_partition_id().cast("bigint").alias("partition_id"),
            (start_offset + index_in_partition).alias("record_offset"),
            current_timestamp().alias("appended_at"),
            "payload",
        ).observe(observation, (F.max("record_offset") + 1).alias("next"))
        self._next_offset = None
        records.write.partitionBy("topic").mode("append").parquet(self.path)
        self._next_offset = observation.get["next"] or start_offset

    def _offset_after_stored(self, messages: DataFrame) -> int:
        spark = messages.sparkSession
        if not HadoopFileSystem(spark, self.path).exists(self.path):
            return 0
        return (
            RecordFiles(self.path)
            .read(spark)
            .agg(F.max("record_offset") + 1)
            .first()[0]
            or 0
        )
