"""Session and customer behaviour analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import customers, sessions
from tillstream.plans.defaults import read_log


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its time span, entry, exit and sales."""
    return sessions.summarize_sessions(read_log(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered session funnel: login, search, cart, checkout, purchase."""
    return sessions.ordered_funnel(read_log(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between consecutive event types within sessions."""
    return sessions.transitions(read_log(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common session paths."""
    return sessions.top_paths(read_log(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent sessions per minute."""
    return sessions.concurrency(read_log(spark, data_dir))


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to the customer's latest view of the product in the preceding week."""
    return customers.last_view_before_purchase(read_log(spark, data_dir))


def payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are part of a burst by one customer, as in card testing."""
    return customers.payment_bursts(read_log(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_log(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each weekly cohort of new customers."""
    return customers.weekly_cohorts(read_log(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active customer counts."""
    return customers.rolling_actives(read_log(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked through shared sessions."""
    return customers.stitch_identities(read_log(spark, data_dir))
