"""Replay archived records into a stream in stages to simulate restarts and late data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros, width_bucket

from tillstream.files import HadoopFileSystem
from tillstream.scratch import new_scratch_path
from tillstream.sources.records import RecordFiles


class Replay:
    """Partitions records by the integer `stage` and feeds them to `source` one stage at a time."""

    def __init__(self, records: DataFrame, stage: Column):
        spark = records.sparkSession
        folder = new_scratch_path(spark, "replay")
        self._files = HadoopFileSystem(spark, folder)
        self._waiting = f"{folder}/waiting"
        self._arrived = f"{folder}/arrived"
        records.withColumn("stage", stage).write.partitionBy("stage").parquet(
            self._waiting
        )
        self._files.make_folder(self._arrived)
        self.source = RecordFiles(f"{self._arrived}/*")

    @classmethod
    def in_equal_spans(cls, records: DataFrame, num_stages: int) -> "Replay":
        """Split the records' broker timestamp range into stages of equal duration."""
        appended_micros = unix_micros("appended_at")
        start, end = records.agg(
            F.min(appended_micros), F.max(appended_micros) + 1
        ).first()
        return cls(
            records, width_bucket(appended_micros, lit(start), lit(end), num_stages)
        )

    def release(self, stage: int) -> None:
        """Make all of a stage's records visible to `source` at once. No-op for an empty stage."""
        pending_path = f"{self._waiting}/stage={stage}"
        if self._files.exists(pending_path):
            self._files.move(pending_path, f"{self._arrived}/{stage}")

    def release_in_turn(self) -> Iterator[int]:
        """Release the pending stages in ascending order, yielding after each."""
        names = [
            name
            for name in self._files.names(self._waiting)
            if name.startswith("stage=")
        ]
        for stage in sorted(int(name.removeprefix("stage=")) for name in names):
            self.release(stage)
            yield stage
