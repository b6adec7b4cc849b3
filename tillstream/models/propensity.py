"""Purchase propensity model based on the first events of each session."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    transform,
    when,
    xxhash64,
)

from tillstream.functions.events import is_anonymous, is_purchase
from tillstream.functions.routing import EVENT_TYPES
from tillstream.functions.times import as_utc
from tillstream.models.logistic import fit_logistic_regression
from tillstream.operators.keyed import top_per_key
from tillstream.schemas import LOG_ORDER
from tillstream.scratch import materialize

OPENING_EVENTS = 3

_EVENT_TYPE_COLUMNS = [f"type_{position}" for position in range(1, OPENING_EVENTS + 1)]
_FEATURE_COLUMNS = [*_EVENT_TYPE_COLUMNS, "device_bucket", "is_anonymous"]
_DEVICE_BUCKETS = 16


def purchase_propensity(events: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Predict the purchase `probability` of each session starting at or after `train_cutoff`.

    A session is scored only if it starts with `OPENING_EVENTS` non-purchase events; `purchased` is
    the observed outcome. Training uses only data before `train_cutoff`. Sessions with the same
    features and label form one weighted row, so fitting cost does not grow with session count.
    """
    cutoff = as_utc(train_cutoff)
    sessions = materialize(_summarise_session_openings(events))
    purchased_at = col("first_purchase_at")
    train_df = (
        sessions.where(col("opened_at") < cutoff)
        .groupBy(
            *_FEATURE_COLUMNS,
            coalesce(purchased_at < cutoff, lit(False)).alias("label"),
        )
        .agg(count("*").alias("weight"))
    )
    features = _encode_features()
    probability = fit_logistic_regression(train_df.withColumn("features", features))
    scoring_df = sessions.where(col("started_at") >= cutoff).withColumn(
        "features", features
    )
    return scoring_df.select(
        "session_id",
        purchased_at.isNotNull().alias("purchased"),
        probability.alias("probability"),
    )


def _encode_features() -> Column:
    def one_hot(name: str, values: Iterable) -> Column:
        return transform(
            lit(list(values)), lambda value: (value == col(name)).cast("double")
        )

    return concat(
        *[one_hot(name, EVENT_TYPES) for name in _EVENT_TYPE_COLUMNS],
        one_hot("device_bucket", range(_DEVICE_BUCKETS)),
        one_hot("is_anonymous", [True]),
    )


def _summarise_session_openings(events: DataFrame) -> DataFrame:
    event_rank = col("place")
    first_events = top_per_key(
        events, ["session_id"], LOG_ORDER, OPENING_EVENTS, "place"
    )
    openings = (
        first_events.where(~is_purchase())
        .groupBy("session_id")
        .agg(
            count("*").alias("length"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("opened_at"),
            min_by(pmod(xxhash64("device"), _DEVICE_BUCKETS), event_rank).alias(
                "device_bucket"
            ),
            max_by(is_anonymous(), event_rank).alias("is_anonymous"),
            *[
                F.max(when(event_rank == position, col("event_type"))).alias(name)
                for position, name in enumerate(_EVENT_TYPE_COLUMNS, start=1)
            ],
        )
        .where(col("length") == OPENING_EVENTS)
    )
    purchases = (
        events.where(is_purchase())
        .groupBy("session_id")
        .agg(F.min("event_time").alias("first_purchase_at"))
    )
    return openings.join(purchases, "session_id", "left")
