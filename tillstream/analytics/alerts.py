"""Current and historical state of the "no new events" and "API down" alert rules.

Rules are evaluated every minute. A breach starts as `pending` and becomes `firing` once it has
lasted for the rule's hold duration. Missing data counts as a breach.
"""

import logging
from collections.abc import Callable
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    forall,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    when,
)

from tillstream.functions.money import is_finite
from tillstream.functions.routing import TOPICS
from tillstream.functions.times import (
    MINUTE,
    as_utc,
    seconds_between,
    ceil_slot,
    floor_slot,
    slot_start,
)
from tillstream.operators import sequences
from tillstream.operators.frames import (
    explode_variants,
    literal_rows,
    union_all,
    explode_range,
)
from tillstream.operators.sequences import Sequences
from tillstream.schemas import API_JOB
from tillstream.sources.dataset import TableSource

NO_NEW_EVENTS = "no_new_events"
API_DOWN = "api_down"

LOOKBACK_MINUTES = 5
NO_EVENTS_HOLD_MINUTES = 5
API_DOWN_HOLD_MINUTES = 2
FRESHNESS_THRESHOLD_SECONDS = 120

_LOOKBACK = LOOKBACK_MINUTES * MINUTE
_log = logging.getLogger(__name__)


def no_new_events(
    spark: SparkSession,
    open_tables: Callable[[], TableSource],
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row with `alerting` set if the log has no events from the last five minutes.

    The event log is opened and read eagerly. On failure, `alerting` is true and the count is null.
    """
    try:
        tables = open_tables()
        as_of = as_of or tables.now()
        event_count = tables.events(as_utc(as_of) - _LOOKBACK).count()
    except (PySparkException, Py4JJavaError, OSError, ValueError):
        _log.exception("the event log can't be read")
        event_count = None
    row = {
        "evaluated_at": as_utc(as_of),
        "event_count": lit(event_count).cast("double"),
        "alerting": not event_count,
    }
    return literal_rows(spark, [row])


def get_alert_status(
    tables: TableSource, scrapes: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the `alert_state` of both rules, applying hold durations and using only recent data.

    The API rule has one row per scraped instance, plus a service-level row with a null instance
    that is in breach when no instance is reporting. A null sample marks its instance as stale.
    """
    now = as_utc(as_of or tables.now())
    return union_all(
        [_no_new_events_status(tables, now), _api_down_status(scrapes, now)]
    ).select(
        "alert_name",
        "instance_name",
        _alert_state(col("breaches")).alias("alert_state"),
    )


def event_freshness(tables: TableSource, as_of: datetime | None = None) -> DataFrame:
    """Return the latest logged event's age per topic. Subscribed topics with none are stale."""
    subscribed_topics = literal_rows(
        tables.spark, [{"kafka_topic": topic} for topic in TOPICS]
    )
    age = seconds_between("latest_event_time", lit(as_utc(as_of or tables.now())))
    return (
        union_all([tables.newest_events(), subscribed_topics])
        .groupBy("kafka_topic")
        .agg(F.max("event_time").alias("latest_event_time"))
        .withColumn("age_seconds", age)
        .withColumn("is_fresh", coalesce(age < FRESHNESS_THRESHOLD_SECONDS, lit(False)))
    )


def no_new_events_timeline(events: DataFrame) -> DataFrame:
    """Replay the "no new events" alert for each minute from the first ingestion to the last.

    An event counts from its ingestion minute until its event time is five minutes old. These two
    boundaries are aggregated into per-minute deltas, and a running sum gives the event count.
    """
    first, last = col("first"), col("last")
    intervals = events.groupBy(
        ceil_slot("ingested_at", MINUTE).alias("first"),
        (floor_slot("event_time", MINUTE) + LOOKBACK_MINUTES).alias("last"),
    ).count()
    visible_count = when(first <= last, col("count")).otherwise(0)
    boundaries = [
        {"changed": first, "change": visible_count, "stored": first},
        {
            "changed": greatest(first, last + 1),
            "change": -visible_count,
            "stored": None,
        },
    ]
    deltas = (
        intervals.select(explode_variants(boundaries))
        .groupBy("changed")
        .agg(F.sum("change").alias("change"), F.max("stored").alias("stored"))
    )

    change_minute = col("changed")
    totals = Sequences.whole(deltas, ["changed"]).scan(
        event_count=sequences.running_sum(col("change")),
        level_since=sequences.running_max(when(col("change") != 0, change_minute)),
        first_minute=sequences.running_min(change_minute),
        last_minute=sequences.remaining_max(col("stored")),
        next_change=sequences.following(change_minute),
    )
    end = least(col("next_change") - 1, "last_minute")
    minutes = explode_range(
        totals.rows.where(isnotnull("last_minute")), "minute", change_minute, end
    )
    breach_since = when(
        col("event_count") == 0, coalesce("level_since", "first_minute")
    )
    return minutes.select(
        slot_start(col("minute"), MINUTE).alias("evaluated_at"),
        "event_count",
        *_alert_columns(breach_since, NO_EVENTS_HOLD_MINUTES),
    )


def api_down_timeline(scrapes: DataFrame) -> DataFrame:
    """Replay the "API down" alert per instance for each minute from its first sample to its last.

    Each minute uses the latest sample from the preceding five minutes. Scrapes are first
    downsampled to one per minute, so each instance's window partition has at most a row per minute.
    """
    sampled = col("sampled")
    minute = col("minute")
    up = col("up_value")
    per_minute = (
        scrapes.where((col("job_name") == API_JOB) & is_finite(up))
        .groupBy("instance_name", ceil_slot("scraped_at", MINUTE).alias("sampled"))
        .agg(max_by(up, "scraped_at").alias("up_value"))
    )
    instance_window = Window.partitionBy("instance_name")
    end = coalesce(lead(sampled).over(instance_window.orderBy(sampled)) - 1, sampled)
    minutes = explode_range(
        per_minute.withColumn("until", end), "minute", sampled, col("until")
    )

    running_window = instance_window.orderBy(minute)
    after_last_up = F.max(when(up >= 1, minute + 1)).over(running_window)
    breach_start = coalesce(after_last_up, F.min(minute).over(running_window))
    return (
        minutes.withColumn("up_value", when(minute - sampled < LOOKBACK_MINUTES, up))
        .withColumn("since", when(up.isNull() | (up < 1), breach_start))
        .select(
            "instance_name",
            slot_start(minute, MINUTE).alias("evaluated_at"),
            up,
            *_alert_columns(col("since"), API_DOWN_HOLD_MINUTES),
        )
    )


def find_incidents(events: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Return one row per incident, meaning each time either alert fired and triggered a page.

    Breaches resolved within the hold duration are excluded. "No new events" has a null instance.
    """
    timelines = [
        no_new_events_timeline(events).withColumn("alert_name", lit(NO_NEW_EVENTS)),
        api_down_timeline(scrapes).withColumn("alert_name", lit(API_DOWN)),
    ]
    return (
        union_all(timelines)
        .where(col("alert_state") == "firing")
        .groupBy("alert_name", "instance_name", "breach_since")
        .agg(
            F.min("evaluated_at").alias("fired_at"),
            F.max("evaluated_at").alias("last_firing_at"),
            count("*").alias("firing_minutes"),
        )
    )


def _no_new_events_status(tables: TableSource, now: datetime) -> DataFrame:
    eval_times = _evaluation_times(now, NO_EVENTS_HOLD_MINUTES)
    breaches = [
        count_if((col("ingested_at") <= time) & (col("event_time") >= time - _LOOKBACK))
        == 0
        for time in eval_times
    ]
    return tables.events(since=eval_times[-1] - _LOOKBACK).agg(
        lit(NO_NEW_EVENTS).alias("alert_name"), array(*breaches).alias("breaches")
    )


def _api_down_status(scrapes: DataFrame, now: datetime) -> DataFrame:
    eval_times = _evaluation_times(now, API_DOWN_HOLD_MINUTES)
    scraped_at = col("scraped_at")
    up = when(is_finite(col("up_value")), col("up_value"))
    latest_samples = [
        max_by(
            up, when((scraped_at > time - _LOOKBACK) & (scraped_at <= time), scraped_at)
        )
        for time in eval_times
    ]
    instances = (
        scrapes.where(
            (col("job_name") == API_JOB) & (scraped_at > eval_times[-1] - _LOOKBACK)
        )
        .groupBy("instance_name")
        .agg(array(*[value < 1 for value in latest_samples]).alias("breaches"))
    )
    breaches = [col("breaches")[i] for i in range(len(eval_times))]
    service = instances.agg(
        array(*[count(flag) == 0 for flag in breaches]).alias("breaches")
    )
    statuses = union_all([instances.where(breaches[0].isNotNull()), service])
    return statuses.withColumn("alert_name", lit(API_DOWN))


def _evaluation_times(now: datetime, hold_minutes: int) -> list[datetime]:
    """Return the evaluation times, latest first, at which a rule must be in breach to fire now."""
    return [now - minutes * MINUTE for minutes in range(hold_minutes + 1)]


def _alert_state(breaches: Column) -> Column:
    is_firing = forall(breaches, lambda is_breach: is_breach)
    return when(is_firing, "firing").when(breaches[0], "pending").otherwise("normal")


def _alert_columns(breach_since: Column, hold_minutes: int) -> list[Column]:
    """Build `breach_since` and `alert_state` from the row's `minute` and the breach start."""
    state = (
        when(breach_since.isNull(), "normal")
        .when(col("minute") - breach_since >= hold_minutes, "firing")
        .otherwise("pending")
    )
    return [
        slot_start(breach_since, MINUTE).alias("breach_since"),
        state.alias("alert_state"),
    ]
