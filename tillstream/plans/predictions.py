"""Models trained on the exported event log. Predictive models hold out the log's last week."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import sessions
from tillstream.models import (
    automation,
    forecast,
    propensity,
    recommendations,
    returns,
    segments,
)
from tillstream.plans.defaults import FORECAST_FROM, LEARN_BEFORE, read_log
from tillstream.sources.dataset import Dataset


def purchase_propensity(
    spark: SparkSession, data_dir: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Predict each holdout session's purchase probability from its first three events."""
    return propensity.purchase_propensity(read_log(spark, data_dir), learn_before)


def customer_return_prediction(
    spark: SparkSession, data_dir: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Predict the probability that each known customer returns within a week."""
    return returns.return_prediction(read_log(spark, data_dir), learn_before)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by activity and spending."""
    return segments.customer_segments(read_log(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Recommend ten products per customer, excluding any they viewed, added to a cart or bought."""
    return recommendations.recommend_products(read_log(spark, data_dir), learn_before)


def hourly_order_forecast(
    spark: SparkSession, data_dir: str, week_start: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast one week of hourly orders per country from the history before `week_start`."""
    known_values = Dataset(spark, data_dir).known_values()
    return forecast.order_forecast(read_log(spark, data_dir), known_values, week_start)


def automated_session_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session as human, crawler or card tester."""
    return automation.classify_sessions(read_log(spark, data_dir))


def human_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered funnel from login to purchase, excluding crawlers and card testers."""
    events_df = read_log(spark, data_dir)
    return sessions.ordered_funnel(
        events_df, excluded=automation.automated_sessions(events_df)
    )
