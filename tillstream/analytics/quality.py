"""Data quality audits of the stored tables. They report issues without modifying any data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, max_by, struct, trim, when

from tillstream.functions.routing import topic_for
from tillstream.operators.groups import Groups
from tillstream.operators.windows import stack_tables
from tillstream.schemas import WindowTable

VOCABULARY_FIELDS = ("event_type", "category", "country", "device", "payment_method")


def unknown_values(events: DataFrame, known_values: DataFrame) -> DataFrame:
    """Return logged values missing from `known_values`, with the likely intended spelling.

    Events are pre-aggregated by combination of values, so only a few rows are unpivoted.
    """
    observed = (
        events.groupBy(*VOCABULARY_FIELDS)
        .agg(count("*").alias("events"), F.min("event_time").alias("first"))
        .unpivot(
            ["events", "first"], list(VOCABULARY_FIELDS), "field_name", "field_value"
        )
        .groupBy("field_name", "field_value")
        .agg(F.sum("events").alias("event_count"), F.min("first").alias("first_seen"))
    )
    known = known_values.withColumnRenamed("known_value", "field_value")
    suggestions = known.groupBy("field_name", _normalize_value("field_value")).agg(
        F.min("field_value").alias("likely_value")
    )
    return (
        observed.join(known, ["field_name", "field_value"], "left_anti")
        .select("*", _normalize_value("field_value"))
        .join(suggestions, ["field_name", "loose_value"], "left")
        .drop("loose_value")
    )


def topic_routing(events: DataFrame) -> DataFrame:
    """Check each observed (event type, topic) pair against the event type's expected topic."""
    expected = col("expected_topic")
    routing_status = (
        when(expected.isNull(), "unroutable")
        .when(expected == col("kafka_topic"), "ok")
        .otherwise("misrouted")
    )
    type_total = F.sum("count").over(Window.partitionBy("event_type"))
    return (
        events.groupBy("event_type", "kafka_topic")
        .count()
        .withColumn("expected_topic", topic_for(col("event_type")))
        .select(
            "event_type",
            "kafka_topic",
            expected,
            routing_status.alias("verdict"),
            col("count").alias("event_count"),
            (col("count") / type_total).alias("type_share"),
        )
    )


def overwritten_windows(writes_by_table: Mapping[WindowTable, DataFrame]) -> DataFrame:
    """Return windows whose current count is lower than a previously written count.

    Counts only increase while a stream runs, so such a window was overwritten with partial
    aggregates by a stream that had lost its state.
    """
    keys = ["table_name", "window_start", "group_value"]
    record_count = col("record_count")
    updated_at = col("updated_at")
    writes = stack_tables(writes_by_table).select(*keys, record_count, updated_at)
    windows = Groups.of(
        writes,
        keys,
        max_by(record_count, updated_at).alias("current_count"),
        F.max(record_count).alias("peak_count"),
        F.max(struct(record_count, updated_at))["updated_at"].alias("peak_at"),
    )
    return (
        windows.where("current_count < peak_count")
        .join_to(writes)
        .where(updated_at > col("peak_at"))
        .groupBy(*keys, "current_count", "peak_count", "peak_at")
        .agg(F.min(updated_at).alias("overwritten_at"))
    )


def _normalize_value(column_name: str) -> Column:
    return lower(trim(column_name)).alias("loose_value")
