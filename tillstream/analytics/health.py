"""System health metrics: request rates, ingestion lag and traffic anomalies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillstream.functions import times
from tillstream.functions.money import is_finite
from tillstream.functions.times import HOUR, MINUTE
from tillstream.operators.frames import explode_range
from tillstream.operators.percentiles import exact_percentiles
from tillstream.operators.sequences import Sequences, previous
from tillstream.schemas import API_JOB
from tillstream.scratch import materialize_with_metrics

RATE_RANGE = 5 * MINUTE
BASELINE_DAYS = 7
# An hour is anomalous if its count and baseline differ by this factor plus this many events.
ANOMALY_FACTOR, ANOMALY_MARGIN = 3, 5

_SERIES_KEYS = ("instance_name", "handler_path", "http_method", "status_class")
_LAG_PERCENTILES = {
    "p50_micros": 50,
    "p95_micros": 95,
    "p99_micros": 99,
    "max_micros": 100,
}


def request_rate(
    counters: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = HOUR,
    job: str = API_JOB,
) -> DataFrame:
    """Compute trailing five-minute requests per second by handler, at each minute of `lookback`.

    A decrease is treated as a counter reset to zero. An increase counts in every window that
    contains both of its samples; nothing is extrapolated to the window boundaries.
    """
    end = times.as_utc(as_of)
    start = end - lookback
    total = col("requests_total")
    scraped_at = col("scraped_at")
    samples = (
        counters.where((col("job_name") == job) & is_finite(total))
        .where((scraped_at > start - RATE_RANGE) & (scraped_at <= end))
        .select(*_SERIES_KEYS, scraped_at, total)
        .distinct()
    )
    with_previous = Sequences.by_key(
        samples, _SERIES_KEYS, ["scraped_at"], is_costly=True
    ).scan(before=previous(struct(scraped_at, total)))
    prev = col("before")
    increase = when(total < prev.requests_total, total).otherwise(
        total - prev.requests_total
    )
    first_minute = times.ceil_slot(greatest(scraped_at, lit(start)), MINUTE)
    last_minute = least(
        times.ceil_slot(times.shift_timestamp(prev.scraped_at, RATE_RANGE), MINUTE) - 1,
        times.floor_slot(lit(end), MINUTE),
    )
    return (
        explode_range(
            with_previous.rows.where(prev.isNotNull()),
            "minute",
            first_minute,
            last_minute,
        )
        .groupBy(*_SERIES_KEYS, "minute")
        .agg(F.sum(increase).alias("rise"))
        .groupBy(
            times.slot_start(col("minute"), MINUTE).alias("evaluated_at"),
            "handler_path",
        )
        .agg(
            (F.sum("rise") / RATE_RANGE.total_seconds()).alias("requests_per_second"),
            F.count("*").alias("series_count"),
        )
    )


def ingest_lag_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion lag per ingestion day and topic."""
    lags = events.select(
        times.utc_date("ingested_at").alias("ingest_day"),
        "kafka_topic",
        times.micros_between("event_time", "ingested_at").alias("lag"),
    )
    keys = ["ingest_day", "kafka_topic"]
    count_conditions = {
        "over_two_minutes": col("lag") > times.duration_micros(2 * MINUTE)
    }
    percentiles = exact_percentiles(
        lags, keys, "lag", list(_LAG_PERCENTILES.values()), count_conditions
    )
    return percentiles.groupBy(*keys).agg(
        F.max("row_count").alias("event_count"),
        *[
            F.max(when(col("percent") == percent, col("lag"))).alias(name)
            for name, percent in _LAG_PERCENTILES.items()
        ],
        F.max("over_two_minutes").alias("over_two_minutes"),
    )


def traffic_anomalies(events: DataFrame) -> DataFrame:
    """Detect hourly spikes and drops per event type against the prior week's same-hour median.

    Each hourly count is exploded to its own hour and the same hour of the next seven days. An hour
    with no rows has a zero count and a zero baseline, so no cross join of types and hours is needed.
    """
    hour = times.floor_slot("event_time", HOUR).alias("hour")
    hourly_counts, first_hour, last_hour = materialize_with_metrics(
        events.groupBy("event_type", hour).count(), F.min("hour"), F.max("hour")
    )

    days_ago = col("days_ago")
    count = col("count")
    baseline_counts = sort_array(collect_list(when(days_ago > 0, count)), asc=False)
    with_baseline = (
        hourly_counts.withColumn(
            "days_ago", explode(lit(list(range(BASELINE_DAYS + 1))))
        )
        .withColumn("hour", col("hour") + 24 * days_ago)
        .where(
            col("hour").between(lit(first_hour) + 24 * BASELINE_DAYS, lit(last_hour))
        )
        .groupBy("event_type", times.slot_start(col("hour"), HOUR).alias("hour_start"))
        .agg(
            zeroifnull(F.max(when(days_ago == 0, count))).alias("event_count"),
            zeroifnull(get(baseline_counts, BASELINE_DAYS // 2)).alias("baseline"),
        )
    )
    actual = col("event_count")
    baseline = col("baseline")
    anomaly = when(actual >= ANOMALY_FACTOR * baseline + ANOMALY_MARGIN, "spike").when(
        baseline >= ANOMALY_FACTOR * actual + ANOMALY_MARGIN, "drop"
    )
    return with_baseline.withColumn("anomaly", anomaly).where(isnotnull("anomaly"))
