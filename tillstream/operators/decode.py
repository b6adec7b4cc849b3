"""Decode Kafka records into typed events. Supports both streaming and batch DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from tillstream.functions import payloads
from tillstream.functions.money import round_to_cents
from tillstream.functions.rules import is_valid, storage_rejection_reasons
from tillstream.operators.frames import with_pushdown_barrier
from tillstream.operators.keyed import first_per_key
from tillstream.schemas import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    LOGGED_EVENT_SCHEMA,
    QUARANTINE_SCHEMA,
    WIRE_NAMES,
)

# VARIANT preserves numeric precision and distinguishes JSON numbers from quoted strings.
# Timestamps are validated as strings.
_PARSE_SCHEMA = {**EVENT_SCHEMA, "price": "variant", "event_time": "string"}


def decode(
    records: DataFrame,
    fields: Iterable[str] = EVENT_SCHEMA,
    wire_names: Mapping[str, str] = WIRE_NAMES,
) -> DataFrame:
    """Add the given payload fields as columns, parsing each payload once and keeping all records.

    A field is null if it is missing or malformed, and all are null if the payload is not a single
    JSON object. The price is returned as its original text in `price_text`, so each consumer can
    choose its own precision.
    """
    fields = list(dict.fromkeys(fields))
    payload_schema = {wire_names[name]: _PARSE_SCHEMA[name] for name in fields}
    event = payloads.parse_json_fields(col("payload"), payload_schema)
    events = with_pushdown_barrier(records, {"_event": event}).selectExpr(
        *records.columns, *[f"_event.`{wire_names[name]}` as {name}" for name in fields]
    )
    conversions = {}
    if "price" in fields:
        events = events.withColumnRenamed("price", "price_text")
        conversions["price_text"] = payloads.number_text(col("price_text"))
    if "event_time" in fields:
        conversions["event_time"] = payloads.parse_iso_timestamp(col("event_time"))
    return with_pushdown_barrier(events, conversions) if conversions else events


def decode_event_types(
    records: DataFrame, event_types: Sequence[str], fields: Iterable[str] = EVENT_SCHEMA
) -> DataFrame:
    """Decode records of the given event types, filtering out most others before parsing."""
    candidates = records.where(payloads.may_contain_any(col("payload"), event_types))
    return decode(candidates, ["event_type", *fields]).where(
        col("event_type").isin(*event_types)
    )


def to_typed_events(decoded: DataFrame) -> DataFrame:
    """Convert fully decoded records to events with Kafka topic, partition, offset and revenue."""
    return decoded.withColumn("price", col("price_text").cast("double")).select(
        col("topic").alias("kafka_topic"),
        "partition_id",
        "record_offset",
        *EVENT_SCHEMA,
        (col("price") * col("quantity")).alias("revenue"),
    )


def validate(records: DataFrame) -> DataFrame:
    """Decode records and add rejection `reasons`, which is empty for records the event log accepts.

    `price` is rounded to cents to match the event log. Only rejected records keep their payload.
    """
    return validate_decoded(decode(records))


def validate_decoded(decoded: DataFrame) -> DataFrame:
    """Validate records that are already fully decoded. See `validate`."""
    with_price = decoded.withColumn("price", round_to_cents(col("price_text"), 10))
    validated = with_pushdown_barrier(
        with_price, {"reasons": storage_rejection_reasons()}
    )
    return validated.withColumn("payload", when(~is_valid(), col("payload"))).drop(
        "price_text"
    )


def refused(validated: DataFrame) -> DataFrame:
    """Return the rejected records in the quarantine schema."""
    return validated.where(~is_valid()).select(*QUARANTINE_SCHEMA)


def select_valid_records(validated: DataFrame) -> DataFrame:
    """Return valid records in the event log schema, with lowercase event IDs and arrival order."""
    return (
        validated.where(is_valid())
        .withColumns({"event_id": lower("event_id"), "kafka_topic": col("topic")})
        .select(*LOGGED_EVENT_SCHEMA, *ARRIVAL_ORDER)
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate `select_valid_records` output by event ID, keeping the first to reach Kafka."""
    return first_per_key(deliveries, ["event_id"], ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
