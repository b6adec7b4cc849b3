"""Tests for configuration and scratch storage in a shared Spark session."""

from contextlib import ExitStack
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.rows import make_event_log_df, logged
from tillstream.scratch import materialize, materialize_with_metrics, get_checkpoint_dir
from tillstream.session import temporary_settings

CONFIG_KEY = "spark.tillstream.test.value"


def test_settings_are_restored_after_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    first.enter_context(temporary_settings(spark, {CONFIG_KEY: "first"}))
    second.enter_context(temporary_settings(spark, {CONFIG_KEY: "second"}))
    first.close()
    assert spark.conf.get(CONFIG_KEY) == "second"
    second.close()
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_table_write_records_timestamp_statistics_and_preserves_settings(spark, store):
    original_conf = spark.conf.getAll
    store.log.replace(make_event_log_df(spark, [logged()]))
    assert spark.conf.getAll == original_conf
    [path] = store.events().inputFiles()
    column_index = store.events().columns.index("event_time")
    assert (
        pq.read_metadata(path).row_group(0).column(column_index).statistics.has_min_max
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize(("size", "expected"), [(4, [4, 3]), (0, [0, None])])
def test_materialize_collects_metrics_during_write(spark, size, expected):
    input_df = spark.range(size).distinct()
    materialized_df, *metrics = materialize_with_metrics(
        input_df, count("*"), F.max("id")
    )
    assert (materialized_df.count(), metrics) == (size, expected)


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
