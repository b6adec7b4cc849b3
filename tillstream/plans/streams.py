"""Additional streaming jobs, each run over the exported broker records as a single backlog."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.defaults import open_store
from tillstream.sources.dataset import Dataset
from tillstream.streaming.carts import OpenCarts
from tillstream.streaming.job import StreamJob
from tillstream.streaming.payments import CheckoutPayments
from tillstream.streaming.runner import BACKLOG_TIMING
from tillstream.streaming.sales import DeduplicatedSales, SalesByCustomerStatus
from tillstream.streaming.traffic import EventRates, TrendingProducts
from tillstream.streaming.visits import CustomerVisits


def stream_event_rate_by_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute events per second by topic over five-minute windows that slide every minute."""
    return _run_backlog_job(EventRates, spark, data_dir, output)


def stream_trending_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten most viewed products in each ten-minute window."""
    return _run_backlog_job(TrendingProducts, spark, data_dir, output)


def stream_dedup_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events and aggregate sales per minute and category."""
    return _run_backlog_job(DeduplicatedSales, spark, data_dir, output)


def stream_new_vs_returning_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate orders per minute by customer status in the event log: buyer, visitor or unknown."""
    history_df = Dataset(spark, data_dir).events()
    return _run_backlog_job(
        SalesByCustomerStatus, spark, data_dir, output, history=history_df
    )


def stream_customer_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each customer's events into visits using a 30-minute inactivity gap."""
    return _run_backlog_job(CustomerVisits, spark, data_dir, output)


def stream_checkout_payment_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each checkout to payments in the following ten minutes, keeping unpaid checkouts."""
    return _run_backlog_job(CheckoutPayments, spark, data_dir, output)


def stream_open_carts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the current contents of each session's cart."""
    return _run_backlog_job(OpenCarts, spark, data_dir, output)


def _run_backlog_job(
    job: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    **inputs: DataFrame,
) -> DataFrame:
    source = Dataset(spark, data_dir).record_source()
    return job(source, open_store(spark, output), BACKLOG_TIMING, **inputs).run()
