"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    named_struct,
    sequence,
)

_RANGE_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that emits one row per variant.

    Each variant maps output column names to columns or literals.
    """
    structs = [named_struct(*map(lit, chain(*variant.items()))) for variant in variants]
    return inline(array(*structs))


def literal_rows(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_variants(rows))


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating them once per row regardless of downstream filters.

    Catalyst pushes a predicate below a projection by inlining the projected expressions, which
    would repeat a JSON parse for each condition. Predicates on generator output aren't pushed down.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    generator = explode_variants([{name: col(name) for name in columns}])
    return df.withColumns(dict(columns)).select(*passthrough_cols, generator)


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end`, inclusive.

    Rows with an empty range are dropped. Ranges are exploded in chunks to avoid large arrays.
    """
    chunk = col("_chunk")
    return (
        df.where(start <= end)
        .withColumn("_chunk", explode(sequence(start, end, lit(_RANGE_CHUNK))))
        .withColumn(
            output_col, explode(sequence(chunk, least(end, chunk + _RANGE_CHUNK - 1)))
        )
        .drop("_chunk")
    )
