"""Synthetic events for load tests and demos, as a batch or streaming DataFrame.

Values are derived from a hash of the seed and the event's sequence number, so runs are
reproducible and a retried task produces the same events.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    floor,
    format_string,
    lit,
    md5,
    pmod,
    regexp_replace,
    substring,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tillstream.functions.routing import EVENT_TYPES
from tillstream.functions.times import SECOND, as_utc, duration_micros
from tillstream.schemas import EVENT_SCHEMA

EVENTS_PER_SECOND = 100

# Values for the categorical fields, sampled uniformly.
VOCABULARY = {
    "event_type": EVENT_TYPES,
    "category": (
        "Electronics",
        "Books",
        "Fashion",
        "Gaming",
        "Sports",
        "Furniture",
        "Health",
        "Beauty",
    ),
    "country": ("France", "Germany", "USA", "Canada", "Italy", "Spain", "Tunisia"),
    "device": ("Desktop", "Mobile", "Tablet"),
    "payment_method": ("Credit Card", "PayPal", "Apple Pay", "Google Pay"),
}
# Inclusive ranges for generated numbers.
CUSTOMER_ID_RANGE = (1000, 9999)
PRODUCT_ID_RANGE = (100, 999)
PRICE_RANGE_CENTS = (10_00, 2500_00)
QUANTITY_RANGE = (1, 5)


def generate_events(
    spark: SparkSession,
    count: int,
    start: datetime | None = None,
    events_per_second: int = EVENTS_PER_SECOND,
    seed: int = 0,
) -> DataFrame:
    """Generate `count` events with evenly spaced timestamps beginning at `start`."""
    elapsed_micros = floor(col("id") * duration_micros(SECOND) / events_per_second)
    event_time = timestamp_micros(unix_micros(lit(as_utc(start))) + elapsed_micros)
    return _populate_event_columns(
        spark.range(count).withColumn("event_time", event_time), seed
    )


def generate_stream(
    spark: SparkSession, events_per_second: int = EVENTS_PER_SECOND, seed: int = 0
) -> DataFrame:
    """Generate an unbounded stream of events with wall-clock timestamps."""
    rate_df = spark.readStream.load(format="rate", rowsPerSecond=events_per_second)
    return _populate_event_columns(
        rate_df.withColumnsRenamed({"value": "id", "timestamp": "event_time"}), seed
    )


def _populate_event_columns(df: DataFrame, seed: int) -> DataFrame:
    def generate_int(field: str, bounds: Sequence[int]) -> Column:
        low, high = bounds
        return (
            pmod(xxhash64(lit(f"{seed}:{field}"), "id"), high - low + 1).cast("int")
            + low
        )

    def generate_uuid(field: str) -> Column:
        digest = md5(concat(lit(f"{seed}:{field}:"), col("id").cast("string")))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )

    columns = {
        "event_id": generate_uuid("event_id"),
        "customer_id": format_string(
            "CUST-%d", generate_int("customer_id", CUSTOMER_ID_RANGE)
        ),
        "session_id": substring(generate_uuid("session_id"), 1, 12),
        "product_id": format_string(
            "PROD-%d", generate_int("product_id", PRODUCT_ID_RANGE)
        ),
        "price": generate_int("price", PRICE_RANGE_CENTS) / 100,
        "quantity": generate_int("quantity", QUANTITY_RANGE),
    }
    for field, values in VOCABULARY.items():
        columns[field] = element_at(
            lit(list(values)), generate_int(field, (1, len(values)))
        )
    return df.withColumns(columns).select(*EVENT_SCHEMA)
