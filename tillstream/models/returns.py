"""Retention model that predicts which existing customers will return."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, lit, log1p, when

from tillstream.functions.events import is_anonymous
from tillstream.functions.times import DAY, WEEK, as_utc, seconds_between
from tillstream.models.logistic import fit_logistic_regression
from tillstream.scratch import materialize


def return_prediction(
    events: DataFrame, cutoff: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Predict the `probability` that each customer seen before `cutoff` returns within `horizon`.

    The model is trained on a snapshot from one horizon earlier, so its labels are known before
    `cutoff`. `came_back` is the observed outcome and does not affect the prediction.
    """
    cutoff = as_utc(cutoff)
    train_cutoff = cutoff - horizon
    event_time = col("event_time")
    sessions = materialize(
        events.where(event_time < cutoff + horizon)
        .groupBy("customer_id", "session_id")
        .agg(
            F.min(event_time).alias("started_at"),
            bool_or((event_time >= train_cutoff) & (event_time < cutoff)).alias(
                "active_before_cut"
            ),
            bool_or(event_time >= cutoff).alias("active_after_cut"),
        )
    )
    train_df = _build_customer_histories(
        sessions, train_cutoff, horizon, "active_before_cut"
    )
    probability = fit_logistic_regression(train_df.withColumn("weight", lit(1)))
    return _build_customer_histories(
        sessions, cutoff, horizon, "active_after_cut"
    ).select(
        "customer_id",
        "past_sessions",
        col("label").alias("came_back"),
        probability.alias("probability"),
    )


def _build_customer_histories(
    sessions: DataFrame, cutoff: datetime, horizon: timedelta, label_col: str
) -> DataFrame:
    """Build each customer's label and frequency, recency and tenure features as of `cutoff`."""
    started_at = col("started_at")
    past_start = when(started_at < cutoff, started_at)

    def days_since(timestamp: Column) -> Column:
        return seconds_between(timestamp, lit(cutoff)) / DAY.total_seconds()

    features = [
        count(past_start),
        count_if(past_start >= cutoff - horizon),
        days_since(F.max(past_start)),
        days_since(F.min(past_start)),
        is_anonymous().cast("int"),
    ]
    return (
        sessions.groupBy("customer_id")
        .agg(
            count(past_start).alias("past_sessions"),
            bool_or(label_col).alias("label"),
            array(*map(log1p, features)).alias("features"),
        )
        .where("past_sessions > 0")
    )
