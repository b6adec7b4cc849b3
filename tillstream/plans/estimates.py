"""Approximate metrics computed with sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import sketches
from tillstream.plans.defaults import read_log
from tillstream.sources.dataset import Dataset


def approx_unique_sessions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique sessions per device by hour, by day and overall."""
    return sketches.unique_sessions_rollup(read_log(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order value per category."""
    return sketches.order_value_quantiles(read_log(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and sessions account for the most traffic."""
    return sketches.heavy_hitters(read_log(spark, data_dir))


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    known_values = Dataset(spark, data_dir).known_values()
    return sketches.audience_overlap(read_log(spark, data_dir), known_values)
