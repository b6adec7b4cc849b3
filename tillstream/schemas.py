"""Explicit schemas for every message and table. The library never relies on schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# The producer-side event schema. In a JSON message, event_time is called "timestamp".
EVENT_SCHEMA: Columns = {
    "event_id": "string",
    "event_type": "string",
    "customer_id": "string",
    "session_id": "string",
    "product_id": "string",
    "category": "string",
    "price": "double",
    "quantity": "int",
    "country": "string",
    "device": "string",
    "payment_method": "string",
    "event_time": "timestamp",
}
WIRE_NAMES = {
    name: "timestamp" if name == "event_time" else name for name in EVENT_SCHEMA
}

RECORD_SCHEMA: Columns = {
    "topic": "string",
    "partition_id": "bigint",
    "record_offset": "bigint",
    "appended_at": "timestamp",
    "payload": "binary",
}
ARRIVAL_ORDER = ("appended_at", "topic", "partition_id", "record_offset")

LOGGED_EVENT_SCHEMA: Columns = {
    **{
        name: data_type
        for name, data_type in EVENT_SCHEMA.items()
        if name != "event_time"
    },
    "price": "decimal(10,2)",
    "kafka_topic": "string",
    "event_time": "timestamp",
}
EVENT_LOG_SCHEMA: Columns = {
    "log_id": "bigint",
    **LOGGED_EVENT_SCHEMA,
    "ingested_at": "timestamp",
}
LOG_ORDER = ("event_time", "log_id")

QUARANTINE_SCHEMA: Columns = {
    **RECORD_SCHEMA,
    "event_id": "string",
    "reasons": "string",
}

EVENTS_TABLE = "events"
QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True, eq=False)
class WindowTable:
    """An aggregate table with one row of metrics per time window and `key` value."""

    name: str
    key: str
    figures: Columns

    @property
    def is_sales(self) -> bool:
        """Whether the table counts only purchases rather than events of every type."""
        return "order_count" in self.figures

    @property
    def count_column(self) -> str:
        return "order_count" if self.is_sales else "event_count"

    @property
    def keys(self) -> tuple[str, str]:
        return ("window_start", self.key)

    @property
    def columns(self) -> Columns:
        return {
            "window_start": "timestamp",
            "window_end": "timestamp",
            self.key: "string",
            **self.figures,
            "updated_at": "timestamp",
        }


_SALES_METRICS = {
    "total_revenue": "decimal(14,2)",
    "order_count": "int",
    "avg_order_value": "decimal(14,2)",
}
SALES_BY_CATEGORY = WindowTable("sales_by_category", "category", _SALES_METRICS)
SALES_BY_COUNTRY = WindowTable("sales_by_country", "country", _SALES_METRICS)
DEVICE_STATS = WindowTable(
    "device_stats", "device", {"event_count": "int", "unique_sessions": "int"}
)
EVENT_TYPE_COUNTS = WindowTable(
    "event_type_counts", "event_type", {"event_count": "int"}
)

SALES_TABLES = (SALES_BY_CATEGORY, SALES_BY_COUNTRY)
WINDOW_TABLES = (*SALES_TABLES, DEVICE_STATS, EVENT_TYPE_COUNTS)

# The `job_name` under which the reporting service's metrics are scraped.
API_JOB = "api"

REQUEST_COUNTER_COLUMNS: Columns = {
    "instance_name": "string",
    "job_name": "string",
    "handler_path": "string",
    "http_method": "string",
    "status_class": "string",
    "scraped_at": "timestamp",
    "requests_total": "double",
}
SCRAPE_RESULT_COLUMNS: Columns = {
    "instance_name": "string",
    "job_name": "string",
    "scraped_at": "timestamp",
    "up_value": "double",
}
KNOWN_VALUE_COLUMNS: Columns = {"field_name": "string", "known_value": "string"}
