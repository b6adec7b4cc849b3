"""Unsupervised detection of crawlers and card testers.

The baseline is learned from the event log: the pauses between events and the transition
probabilities between event types. Each session counts once per transition type, so a high-volume
crawler can't dominate the baseline. Each session then gets z-scores for how much faster (`haste`)
and how much less likely (`surprise`) its transitions are.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.analytics.sessions import session_sequences
from tillstream.functions.times import seconds_between
from tillstream.operators.sequences import previous
from tillstream.scratch import materialize

# By chance alone, about three sessions in a million would score this high.
THRESHOLD = 4.5


def classify_sessions(events: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each session's `automation_score` and `verdict`: human, crawler or card_tester.

    Speed alone can flag a session. Unusual transitions only raise the score of a fast session,
    since humans also behave unusually, but slowly. An automated session whose events are mostly
    payments is classified as a card tester.
    """
    transitions = materialize(_aggregate_transitions(events))
    surprisals = materialize(_transition_surprisals(transitions))
    count = col("count")
    pause_stats = _mean_and_stddev(
        transitions,
        col("log_pauses") / count,
        col("squared_log_pauses") / count,
        lit(1),
    )
    surprisal = col("surprise")
    surprisal_stats = _mean_and_stddev(
        surprisals, surprisal, surprisal**2, col("sessions")
    )

    num_pauses = F.sum(count) - 1
    sessions = (
        transitions.join(surprisals, ["from_type", "event_type"], "left")
        .groupBy("session_id")
        .agg(
            F.sum(count).alias("event_count"),
            zeroifnull(F.sum(when(col("event_type") == "payment", count))).alias(
                "payments"
            ),
            expm1(try_divide(F.sum("log_pauses"), num_pauses)).alias(
                "typical_pause_seconds"
            ),
            (0 - _z_score(F.sum("log_pauses"), num_pauses, *pause_stats)).alias(
                "haste"
            ),
            _z_score(F.sum(count * surprisal), num_pauses, *surprisal_stats).alias(
                "surprise"
            ),
        )
    )
    speed_score = col("haste")
    score = greatest(
        speed_score, (speed_score + least(surprisal, speed_score)) / math.sqrt(2)
    )
    verdict = (
        when(score < threshold, "human")
        .when(2 * col("payments") > col("event_count"), "card_tester")
        .otherwise("crawler")
    )
    return sessions.withColumns({"automation_score": score, "verdict": verdict})


def automated_sessions(events: DataFrame) -> DataFrame:
    """Return the IDs of automated sessions, to exclude from funnels and device metrics."""
    return (
        classify_sessions(events).where(col("verdict") != "human").select("session_id")
    )


def _aggregate_transitions(events: DataFrame) -> DataFrame:
    """Aggregate counts and pauses per session and transition. First events have null `from_type`."""
    transitions = session_sequences(events, "event_type").scan(
        before=previous(struct("event_type", "event_time"))
    )
    log_pause = log1p(seconds_between("before.event_time", "event_time"))
    from_type = col("before.event_type").alias("from_type")
    return transitions.rows.groupBy("session_id", from_type, "event_type").agg(
        F.count("*").alias("count"),
        F.sum(log_pause).alias("log_pauses"),
        F.sum(log_pause**2).alias("squared_log_pauses"),
    )


def _transition_surprisals(transitions: DataFrame) -> DataFrame:
    """Compute the surprisal of each transition type: -log P(`event_type` | `from_type`)."""
    counts = (
        transitions.where(isnotnull("from_type"))
        .groupBy("from_type", "event_type")
        .agg(F.count("*").alias("sessions"))
    )
    totals = counts.groupBy("from_type").agg(F.sum("sessions").alias("total"))
    surprisal = log(col("total") / col("sessions"))
    return (
        counts.join(totals, "from_type").withColumn("surprise", surprisal).drop("total")
    )


def _mean_and_stddev(
    transitions: DataFrame, value: Column, square: Column, weight: Column
) -> tuple[float, float]:
    mean, mean_square = (
        transitions.where(isnotnull("from_type"))
        .agg(
            *[
                zeroifnull(F.sum(weight * term) / F.sum(weight))
                for term in (value, square)
            ]
        )
        .first()
    )
    return mean, math.sqrt(max(mean_square - mean**2, 0.0))


def _z_score(total: Column, count: Column, mean: float, stddev: float) -> Column:
    """Return the z-score of a sum of `count` values, or 0 if there are none."""
    return zeroifnull(try_divide(total - count * mean, stddev * sqrt(count)))
