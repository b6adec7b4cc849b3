"""Scratch storage in the shared checkpoint directory, so intermediates survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstream.files import HadoopFileSystem
from tillstream.session import temporary_settings

_SCOPE_PROPERTY = "tillstream.scratchScope"
_COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    return HadoopFileSystem(spark, parent).make_session_folder(
        f"{parent.rstrip('/')}/tillstream"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory.

    Data written there is deleted when the enclosing `scratch_scope` exits or, outside any scope,
    when the application ends.
    """
    return f"{_get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def new_unscoped_path(spark: SparkSession, label: str) -> str:
    """Return a unique path like `new_scratch_path`, but outside any `scratch_scope`."""
    return f"{_get_session_dir(spark, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data written in the block by this thread and its workers."""
    sc = spark.sparkContext
    parent = _get_scratch_dir(spark)
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = HadoopFileSystem(spark, parent).new_draft(parent)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        scope_dir.discard()


def _get_scratch_dir(spark: SparkSession) -> str:
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return scope_dir or _get_session_dir(spark, get_checkpoint_dir(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialized `rows`, followed by the aggregates observed during the write."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"_{index}") for index, aggregate in enumerate(aggregates)
    ]
    return (materialize(rows.observe(observation, *metrics)), *observation.get.values())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    with temporary_settings(rows.sparkSession, _COALESCE_PARTITIONS_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
