"""A folder of exported tables, each stored as a `<name>.parquet` file or folder."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream import schemas
from tillstream.files import HadoopFileSystem
from tillstream.functions.times import as_utc
from tillstream.operators.keyed import latest_per_key
from tillstream.schemas import Columns, WindowTable, to_ddl
from tillstream.sources.records import RecordFiles, repartition_for_parsing

# The name of the exported upsert log for each window table.
WRITE_LOGS = {
    schemas.SALES_BY_CATEGORY: "category_upserts",
    schemas.SALES_BY_COUNTRY: "country_upserts",
    schemas.DEVICE_STATS: "device_upserts",
    schemas.EVENT_TYPE_COUNTS: "event_type_upserts",
}


class TableSource(Protocol):
    """Read access to the event log and window tables of an export or a live store."""

    spark: SparkSession

    def now(self) -> datetime:
        """Return the as-of timestamp of the tables."""

    def events(self, since: datetime | None = None) -> DataFrame:
        """Return logged events, optionally filtered to `event_time >= since`."""

    def windows(self, table: WindowTable, since: datetime | None = None) -> DataFrame:
        """Return one row per window and key, optionally filtered to `window_start >= since`."""

    def sales(self, table: WindowTable, since: datetime | None = None) -> DataFrame:
        """Return a sales table's `windows` for summing, with no revenue nulled by overflow."""

    def newest_events(self) -> DataFrame:
        """Return `kafka_topic` and `event_time` rows, including each topic's latest in the log."""


@dataclass(frozen=True)
class Dataset:
    """Reads an export with explicit schemas. Time filters are pushed down to the Parquet scan."""

    spark: SparkSession
    folder: str
    exported_at: datetime | None = None

    def now(self) -> datetime:
        return as_utc(self.exported_at)

    def events(self, since: datetime | None = None) -> DataFrame:
        event_log = self._read("event_log", schemas.EVENT_LOG_SCHEMA)
        return (
            event_log if since is None else event_log.where(col("event_time") >= since)
        )

    def windows(self, table: WindowTable, since: datetime | None = None) -> DataFrame:
        upserts = self.window_writes(table)
        if since is not None:
            upserts = upserts.where(col("window_start") >= since)
        return latest_per_key(upserts, table.keys, "updated_at")

    def sales(self, table: WindowTable, since: datetime | None = None) -> DataFrame:
        return self.windows(table, since)

    def newest_events(self) -> DataFrame:
        return self.events().select("kafka_topic", "event_time")

    def window_writes(self, table: WindowTable) -> DataFrame:
        """Return every upsert to a window table, including superseded ones."""
        return self._read(WRITE_LOGS[table], table.columns)

    def records(self) -> DataFrame:
        """Return the raw broker records."""
        return self._read("topic_records", schemas.RECORD_SCHEMA)

    def records_to_parse(self) -> DataFrame:
        """Return the raw broker records, repartitioned as needed for parallel parsing."""
        return repartition_for_parsing(self.records(), self._record_bytes())

    def record_source(self) -> RecordFiles:
        """Return a streaming source over the broker records of all topics.

        A large export is split into several batches if its files are in arrival order.
        """
        # Streaming reads reject the path of a single file but accept a glob pattern.
        source = RecordFiles(f"{self.folder}/{{topic_records.parquet}}")
        return source.as_backlog(self.spark, self._record_bytes())

    def outbox(self) -> DataFrame:
        """Return the unvalidated events waiting to be published."""
        return self._read("outbox_events", schemas.EVENT_SCHEMA)

    def request_counters(self) -> DataFrame:
        return self._read("request_counters", schemas.REQUEST_COUNTER_COLUMNS)

    def scrape_results(self) -> DataFrame:
        return self._read("scrape_results", schemas.SCRAPE_RESULT_COLUMNS)

    def known_values(self) -> DataFrame:
        """Return the distinct canonical values that producers are expected to use."""
        return self._read("known_values", schemas.KNOWN_VALUE_COLUMNS).distinct()

    def _record_bytes(self) -> int:
        return HadoopFileSystem(self.spark, self.folder).size(
            f"{self.folder}/topic_records.parquet"
        )

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )
