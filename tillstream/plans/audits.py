"""Data quality audits of broker records and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import delivery, quality
from tillstream.plans.defaults import read_log
from tillstream.schemas import WINDOW_TABLES
from tillstream.sources.dataset import Dataset


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silent data loss by finding offset gaps in each broker partition."""
    return delivery.offset_gaps(Dataset(spark, data_dir).records())


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late records that a two-minute watermark would drop from window aggregations."""
    return delivery.late_records(Dataset(spark, data_dir).records_to_parse())


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each candidate watermark delay would drop from window aggregations."""
    return delivery.lateness_tradeoff(Dataset(spark, data_dir).records_to_parse())


def broker_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records, bytes and peak batch size per broker partition, for sizing topics and batches."""
    return delivery.partition_load(Dataset(spark, data_dir).records())


def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records rejected by each event log validation rule, per hour and topic."""
    return delivery.rejection_trend(Dataset(spark, data_dir).records_to_parse())


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that were delivered more than once."""
    return delivery.duplicate_deliveries(Dataset(spark, data_dir).records_to_parse())


def reconcile_windows_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile window counts with the event log by counting invalid and duplicate records per window."""
    return delivery.reconcile_with_log(Dataset(spark, data_dir).records_to_parse())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types observed in producer payloads."""
    return delivery.schema_drift(Dataset(spark, data_dir).records_to_parse())


def vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the event log that are not among the known reference values."""
    known_values = Dataset(spark, data_dir).known_values()
    return quality.unknown_values(read_log(spark, data_dir), known_values)


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether logged events arrived on the expected topic for their event type."""
    return quality.topic_routing(read_log(spark, data_dir))


def overwritten_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored windows where partial aggregates overwrote more complete ones."""
    dataset = Dataset(spark, data_dir)
    writes_by_table = {table: dataset.window_writes(table) for table in WINDOW_TABLES}
    return quality.overwritten_windows(writes_by_table)
