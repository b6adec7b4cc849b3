"""Builders for small test inputs. All IDs, customers and payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.schemas import Columns
from tillstream.sources.records import RecordFiles

START = datetime(2026, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def at(minutes: float = 0, seconds: float = 0, days: float = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def make_uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_event(number: int = 1, **changes) -> dict:
    """Build a complete purchase event (two books at 10 each) with optional field overrides."""
    return {
        "event_id": make_uuid(number),
        "event_type": "purchase",
        "customer_id": "CUST-1",
        "session_id": "visit-1",
        "product_id": "PROD-1",
        "category": "Books",
        "price": 10.0,
        "quantity": 2,
        "country": "France",
        "device": "Desktop",
        "payment_method": "Wallet",
        "event_time": START,
        **changes,
    }


def logged(number: int = 1, **changes) -> dict:
    row = {"log_id": number, "kafka_topic": "orders", **make_event(number, **changes)}
    return {
        "ingested_at": row["event_time"],
        **row,
        "price": Decimal(str(row["price"])),
    }


def payload(number: int = 1, **changes) -> bytes:
    fields = make_event(number, **changes)
    event_time = fields.pop("event_time")
    fields["timestamp"] = (
        event_time.isoformat() if isinstance(event_time, datetime) else event_time
    )
    return json.dumps(fields).encode()


def records(payloads: Iterable[bytes | None], first_offset: int = 0) -> list[dict]:
    """Build records for a single broker partition, one second apart."""
    return [
        {
            "topic": "orders",
            "partition_id": 0,
            "record_offset": offset,
            "appended_at": at(seconds=offset),
            "payload": content,
        }
        for offset, content in enumerate(payloads, first_offset)
    ]


def make_arrow_table(rows: Iterable[Mapping], columns: Columns) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def df_from_dicts(
    spark: SparkSession, rows: Iterable[Mapping], columns: Columns
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns))


def df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    return df_from_dicts(spark, [dict(zip(columns, row)) for row in rows], columns)


def make_event_log_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return df_from_dicts(spark, rows, schemas.EVENT_LOG_SCHEMA)


def make_records_df(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    return df_from_dicts(spark, records(payloads), schemas.RECORD_SCHEMA)


class RecordSourceDir:
    """A source directory that tests write records to, one Parquet file per batch."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.source = RecordFiles(str(folder))
        self._folder = folder
        self._numbers = count()
        self._offset = 0

    def deliver(self, *payloads: bytes | None) -> None:
        self.deliver_records(records(payloads, self._offset))
        self._offset += len(payloads)

    def deliver_records(self, rows: Iterable[Mapping]) -> None:
        filename = f"{next(self._numbers):04d}.parquet"
        pq.write_table(
            make_arrow_table(rows, schemas.RECORD_SCHEMA), self._folder / f".{filename}"
        )
        (self._folder / f".{filename}").rename(self._folder / filename)
