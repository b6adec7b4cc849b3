"""Broker delivery audits: missing offsets, duplicates, late records and schema drift."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    lower,
    map_keys,
    map_values,
    posexplode,
    reverse,
    schema_of_variant,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from tillstream.functions import payloads
from tillstream.functions.rules import is_valid
from tillstream.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    duration_micros,
    micros_between,
    shift_timestamp,
    floor_slot,
)
from tillstream.operators.decode import decode, validate
from tillstream.operators.frames import union_all, with_pushdown_barrier
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.operators.keyed import first_per_key
from tillstream.operators.sequences import Sequences, previous, running_max
from tillstream.operators.windows import WINDOW_LENGTH
from tillstream.schemas import ARRIVAL_ORDER, WIRE_NAMES
from tillstream.scratch import materialize
from tillstream.session import temporary_settings
from tillstream.streaming.runner import LIVE_TIMING

LATENESS_BOUNDS_MINUTES = (0, 1, 2, 5, 10, 30, 60, 1440)

_PARTITION_KEYS = ("topic", "partition_id")
_OFFSET_KEYS = (*_PARTITION_KEYS, "record_offset")

# Maps VARIANT type name prefixes to JSON types. All other types are numeric.
_JSON_KINDS = {
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each broker partition."""
    offset = col("record_offset")
    prev_record = col("before")
    with_previous = Sequences.by_key(
        records.select(*_OFFSET_KEYS, "appended_at"), _PARTITION_KEYS, ["record_offset"]
    ).scan(before=previous(struct(offset, "appended_at")))
    return with_previous.rows.where(offset - prev_record.record_offset > 1).select(
        *_PARTITION_KEYS,
        (prev_record.record_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_record.record_offset - 1).alias("missing_count"),
        prev_record.appended_at.alias("before_at"),
        col("appended_at").alias("after_at"),
    )


def partition_load(
    records: DataFrame, trigger: timedelta = LIVE_TIMING.trigger
) -> DataFrame:
    """Return the record count, bytes, topic share and peak batch size per broker partition.

    A batch is one `trigger` interval of broker time. The share is computed after aggregating to
    one row per partition.
    """
    record_count = col("record_count")
    return (
        records.groupBy(*_PARTITION_KEYS, floor_slot("appended_at", trigger))
        .agg(count("*").alias("records"), F.sum(length("payload")).alias("bytes"))
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.sum("records").alias("record_count"),
            zeroifnull(F.sum("bytes")).alias("payload_bytes"),
            F.max("records").alias("peak_batch_records"),
        )
        .withColumn(
            "topic_share",
            record_count / F.sum(record_count).over(Window.partitionBy("topic")),
        )
    )


def late_records(
    records: DataFrame,
    lateness: timedelta = LIVE_TIMING.lateness,
    trigger: timedelta = LIVE_TIMING.trigger,
    window: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Return the records that a watermark would drop from windowed aggregations.

    A batch is one `trigger` interval of broker time. Its watermark is the maximum event time of all
    earlier batches minus `lateness`. A record is late if its window ends at or before the watermark.
    """
    return (
        _with_prior_max_event_time(records, trigger, window)
        .withColumn("lateness_mark", shift_timestamp("newest_before", -lateness))
        .where(col("window_end") <= col("lateness_mark"))
        .select(*_OFFSET_KEYS, "event_time", "window_end", "lateness_mark")
    )


def lateness_tradeoff(
    records: DataFrame,
    bounds_in_minutes: Sequence[int] = LATENESS_BOUNDS_MINUTES,
    trigger: timedelta = LIVE_TIMING.trigger,
    window: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Return the count and share of `late_records` for each watermark delay.

    The share is relative to all records with an event time. A longer delay drops fewer records but
    keeps more windows open.
    """
    overdue = micros_between("window_end", "newest_before")
    late_counts = [
        count_if(overdue >= duration_micros(bound * MINUTE))
        for bound in bounds_in_minutes
    ]
    return (
        _with_prior_max_event_time(records, trigger, window)
        .agg(count("*").alias("timed"), array(*late_counts).alias("late"))
        .select("timed", posexplode("late").alias("place", "late_records"))
        .select(
            get(lit(list(bounds_in_minutes)), "place").alias("lateness_minutes"),
            "late_records",
            try_divide("late_records", "timed").alias("late_share"),
        )
    )


def rejection_trend(records: DataFrame) -> DataFrame:
    """Return the count and share of rejected records per hour of broker time, topic and reason.

    A spike in one reason on one topic points to the faulty producer. Records are pre-aggregated by
    combination of reasons, so the window sum and explode process only a few rows.
    """
    keys = ["hour_start", "topic"]
    return (
        validate(records)
        .groupBy(
            floor_time("appended_at", HOUR).alias("hour_start"), "topic", "reasons"
        )
        .count()
        .withColumn("delivered", F.sum("count").over(Window.partitionBy(*keys)))
        .where(~is_valid())
        .withColumn("reason", explode(split("reasons", ",")))
        .groupBy(*keys, "reason")
        .agg(
            F.sum("count").alias("record_count"),
            (F.sum("count") / F.max("delivered")).alias("record_share"),
        )
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Return event ids delivered more than once, with their number of distinct payloads.

    Payloads are compared by SHA-256 digest to avoid shuffling them. The few topics are counted
    with `collect_set`, because a second distinct count would triple the shuffled rows.
    """
    deliveries = decode(records, ["event_id"]).where(isnotnull("event_id"))
    return (
        deliveries.groupBy(lower("event_id").alias("event_id"))
        .agg(
            count("*").alias("deliveries"),
            count_distinct(unhex(sha2("payload", 256))).alias("distinct_payloads"),
            size(collect_set("topic")).cast("bigint").alias("topic_count"),
            F.min("appended_at").alias("first_appended_at"),
            F.max("appended_at").alias("last_appended_at"),
        )
        .where("deliveries > 1")
    )


def reconcile_with_log(
    records: DataFrame, window: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Find windows that count more events than the log and break down the difference by cause.

    Windows count every delivery. The log excludes invalid records and duplicate event ids.
    """
    keys = ["window_start", "event_type"]
    validated = materialize(
        validate(records).select(
            floor_time("event_time", window).alias("window_start"),
            "event_type",
            when(is_valid(), lower("event_id")).alias("stored_id"),
            *ARRIVAL_ORDER,
        )
    ).dropna(subset=keys)
    is_storable = isnotnull("stored_id")
    deduplicated = first_per_key(
        validated.where(is_storable), ["stored_id"], ARRIVAL_ORDER
    )
    combined = union_all(
        [
            validated.select(*keys, is_storable.alias("is_storable")),
            deduplicated.select(*keys, lit(True).alias("is_logged")),
        ]
    )
    return (
        combined.groupBy(*keys)
        .agg(
            count("is_storable").alias("window_count"),
            count("is_logged").alias("logged_count"),
            (count_if("is_storable") - count("is_logged")).alias("redelivered_count"),
            count_if(~col("is_storable")).alias("unstorable_count"),
        )
        .where(col("window_count") != col("logged_count"))
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Return the top-level field names and JSON types observed in payloads.

    Producers use few distinct schemas, so records are counted per schema before exploding the
    fields. If an object has duplicate keys, the last occurrence is used.
    """
    parsed = with_pushdown_barrier(
        records, {"members": payloads.parse_json_members(col("payload"))}
    )
    schema_counts = (
        parsed.where(isnotnull("members"))
        .groupBy(
            map_keys("members").alias("names"),
            transform(map_values("members"), _json_kind).alias("kinds"),
        )
        .agg(
            count("*").alias("record_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    with temporary_settings(records.sparkSession, payloads.ALLOW_DUPLICATE_KEYS_CONF):
        schema_counts = materialize(schema_counts)
    last_index = size("names") - array_position(reverse("names"), col("field_name"))
    return (
        schema_counts.withColumn("field_name", explode(array_distinct("names")))
        .groupBy("field_name", get("kinds", last_index.cast("int")).alias("json_kind"))
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_declared", col("field_name").isin(*WIRE_NAMES.values()))
    )


def _with_prior_max_event_time(
    records: DataFrame, trigger: timedelta, window: timedelta
) -> DataFrame:
    """Add the maximum event time of all earlier batches, dropping records with no event time."""
    timestamped = materialize(
        decode(records, ["event_time"])
        .where(isnotnull("event_time"))
        .select(
            *_OFFSET_KEYS,
            "event_time",
            floor_slot("appended_at", trigger).alias("batch"),
        )
    )
    batches = Groups.of(timestamped, ["batch"], F.max("event_time").alias("newest"))
    prior_max = (
        Sequences.whole(batches.totals, ["batch"])
        .scan(newest_so_far=running_max(col("newest")))
        .scan(newest_before=previous(col("newest_so_far")))
        .rows.select("batch", ROW_COUNT, "newest_before")
    )
    window_end = shift_timestamp(floor_time("event_time", window), window)
    return (
        replace(batches, totals=prior_max)
        .join_to(timestamped)
        .withColumn("window_end", window_end)
    )


def _json_kind(value: Column, place: Column) -> Column:
    """Return the JSON type of the payload field at index `place`.

    A VARIANT doesn't preserve whether a number beyond 64 bits was written as an integer, so the
    payload is re-parsed as strings in that case only.
    """
    type_name = substring_index(schema_of_variant(value), "<", 1)
    json_types = create_map(
        *[lit(text) for pair in _JSON_KINDS.items() for text in pair]
    )
    raw_values = map_values(
        from_json(col("payload").cast("string"), "map<string,string>")
    )
    is_oversized_int = (F.abs(value.try_cast("double")) >= 2.0**63) & get(
        raw_values, place
    ).rlike(r"\A-?\d+\z")
    return coalesce(
        json_types[type_name], when(is_oversized_int, "integer").otherwise("number")
    )
