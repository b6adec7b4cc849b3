"""Shared helpers for corpus operators: row keys and settings that reduce scratch disk usage."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from tillstream.operators.groups import ROW_COUNT, Groups, get_hot_key_threshold
from tillstream.session import temporary_settings

_LOW_DISK_CONF = {
    # Every step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Arrow batches are held off-heap, in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def lean_scratch(operator: Callable) -> Callable:
    """Decorate an operator to clean up its shuffle files. Its first argument must be a DataFrame."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs):
        with temporary_settings(df.sparkSession, _LOW_DISK_CONF):
            return operator(df, *args, **kwargs)

    return wrapper


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> Column:
    """Return a composite key that identifies a document even if `doc_id` is null or non-unique.

    Rows with the same ID and the same text share a key.
    """
    return struct(col("doc_id"), xxhash64("text").alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns in a `row` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def group_by_row_key(results: DataFrame) -> Groups:
    """Prepare per-`key` results for a skew-safe join to `wrap_with_key` output, using `copies`."""
    return Groups.counted(results.withColumnRenamed("copies", ROW_COUNT), ["key"])


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` per (`key`, `copies`). Duplicates are dropped map-side first."""
    key_groups = group_by_row_key(keys)
    matched = key_groups.join_to(wrap_with_key(docs))
    return (
        matched.dropDuplicates(["key"]) if key_groups.most_rows > 1 else matched
    ).select("row.*")


def explode_copies(results: DataFrame) -> DataFrame:
    """Replicate each (`key`, `copies`) row `copies` times, spreading hot keys across tasks."""
    chunk_size = get_hot_key_threshold(results.sparkSession)
    chunk_start = col("first")
    chunks = results.withColumn(
        "first", explode(sequence(lit(1), "copies", lit(chunk_size)))
    )
    copy_index = explode(
        sequence(chunk_start, least(chunk_start + chunk_size - 1, "copies"))
    )
    return (
        chunks.repartition("key", chunk_start)
        .withColumn("copy", copy_index)
        .drop("first", "copy")
    )
