"""Weekly forecast of hourly orders per country: level * time-of-day factor * weekday factor.

The event log is first aggregated to one row per country and hour of the week. The model is fitted
on that table, whose size depends only on the number of known countries.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_if,
    floor,
    greatest,
    lit,
    pmod,
    sin,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.functions.events import is_purchase
from tillstream.functions.times import HOUR, WEEK, as_utc, floor_slot, slot_start
from tillstream.operators.frames import explode_range
from tillstream.scratch import materialize, materialize_with_metrics

_HOURS_PER_WEEK = WEEK // HOUR
_DAILY_HARMONICS = (1, 2)
# Number of orders at which observed data starts to outweigh the prior. The time-of-day prior is
# the pattern across all countries, and the weekday prior is an average day.
_PRIOR_ORDERS_PER_COUNTRY = 20
_PRIOR_ORDERS_PER_WEEKDAY = 200


def order_forecast(
    events: DataFrame, known_values: DataFrame, week_start: datetime
) -> DataFrame:
    """Return hourly forecast and actual orders per known country for the week from `week_start`.

    `week_start` must be a whole hour. The forecast uses only earlier events.
    """
    start = as_utc(week_start)
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"week_start must be a whole hour, not {week_start}")
    first_slot = floor_slot(lit(start), HOUR)
    history = materialize(
        _orders_by_hour_of_week(events, known_values, start, first_slot)
    )

    by_country = Window.partitionBy("country")
    level = try_divide(
        F.sum("past_orders").over(by_country), F.sum("past_hours").over(by_country)
    )
    forecast = level * _time_of_day_factor(history) * _weekday_factor(history)
    return history.select(
        "country",
        slot_start(first_slot + col("hour"), HOUR).alias("hour_start"),
        "actual_orders",
        zeroifnull(forecast).alias("forecast_orders"),
    )


def _orders_by_hour_of_week(
    events: DataFrame, known_values: DataFrame, start: datetime, first_slot: Column
) -> DataFrame:
    """Count actual and historical orders per country and `hour` of the week."""
    offset, hour = col("offset"), col("hour")
    hourly_orders, min_offset = materialize_with_metrics(
        events.where(col("event_time") < start + WEEK)
        .groupBy(
            "country", (floor_slot("event_time", HOUR) - first_slot).alias("offset")
        )
        .agg(count_if(is_purchase()).alias("orders")),
        F.min(offset),
    )
    history_hours = -min(min_offset or 0, 0)
    counts = hourly_orders.groupBy(
        "country", pmod(offset, _HOURS_PER_WEEK).alias("hour")
    ).agg(
        F.sum(when(offset < 0, col("orders"))).alias("past_orders"),
        F.sum(when(offset >= 0, col("orders"))).alias("actual_orders"),
    )
    countries = known_values.where(col("field_name") == "country").select(
        col("known_value").alias("country")
    )
    return (
        explode_range(countries, "hour", lit(0), lit(_HOURS_PER_WEEK - 1))
        .join(counts, ["country", "hour"], "left")
        .fillna(0)
        .withColumn("past_hours", floor((hour + history_hours) / _HOURS_PER_WEEK))
    )


def _time_of_day_factor(history: DataFrame) -> Column:
    """Estimate daily seasonality per country as a low-order Fourier series with mean 1."""
    orders = col("past_orders")
    by_country = Window.partitionBy("country")
    fourier_terms = [
        trig_fn(2 * math.pi * harmonic * col("hour") / 24)
        for harmonic in _DAILY_HARMONICS
        for trig_fn in (cos, sin)
    ]
    priors = history.agg(
        *[
            zeroifnull(try_divide(F.sum(orders * term), F.sum(orders)))
            for term in fourier_terms
        ]
    ).first()
    factor = lit(1.0)
    for term, prior in zip(fourier_terms, priors):
        weighted = (
            F.sum(orders * term).over(by_country) + _PRIOR_ORDERS_PER_COUNTRY * prior
        )
        factor += (
            2
            * term
            * weighted
            / (F.sum(orders).over(by_country) + _PRIOR_ORDERS_PER_COUNTRY)
        )
    return greatest(factor, lit(0.0))


def _weekday_factor(history: DataFrame) -> Column:
    """Return the smoothed ratio of a weekday's orders to an average day's, across all countries."""
    rate = history.agg(try_divide(F.sum("past_orders"), F.sum("past_hours"))).scalar()
    by_day = Window.partitionBy(floor(col("hour") / 24))
    observed = F.sum("past_orders").over(by_day)
    expected = rate * F.sum("past_hours").over(by_day)
    return (observed + _PRIOR_ORDERS_PER_WEEKDAY) / (
        expected + _PRIOR_ORDERS_PER_WEEKDAY
    )
