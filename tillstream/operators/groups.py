"""Skew-aware joins between rows and their group aggregates.

A window shuffles all rows of a key to one task. So does a join with their aggregate, a plan shape
that AQE skew handling doesn't recognise. This module broadcasts the aggregates of the few hot keys
and shuffles only the rows of the remaining keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillstream.scratch import materialize_with_metrics

ROW_COUNT = "row_count"

HOT_KEY_ROWS_SETTING = "spark.tillstream.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 10_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class Groups:
    """Per-key aggregates. `totals` has one row per key, with a `ROW_COUNT` of at most `most_rows`."""

    keys: Sequence[str]
    totals: DataFrame
    all_rows: int
    most_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *aggregates: Column,
        having: Column | None = None,
    ) -> "Groups":
        """Materialize row counts and aggregates per key, optionally filtered by `having`."""
        totals = df.groupBy(*keys).agg(count("*").alias(ROW_COUNT), *aggregates)
        return cls.counted(totals if having is None else totals.where(having), keys)

    @classmethod
    def counted(cls, totals: DataFrame, keys: Sequence[str]) -> "Groups":
        """Build groups from pre-aggregated `totals` that include each key's `ROW_COUNT`."""
        totals, total_rows, max_group_size = materialize_with_metrics(
            totals, F.sum(ROW_COUNT), F.max(ROW_COUNT)
        )
        return cls(keys, totals, total_rows or 0, max_group_size or 0)

    def where(self, condition: Column | str) -> "Groups":
        return replace(self, totals=self.totals.where(condition))

    def join_to(self, df: DataFrame) -> DataFrame:
        """Inner-join the aggregates back to their source rows, or to a subset of them."""
        keys = list(self.keys)
        # Fewer than `_MAX_HOT_KEYS` keys can exceed this threshold, which bounds the broadcast size.
        threshold = max(
            get_hot_key_threshold(df.sparkSession), self.all_rows // _MAX_HOT_KEYS
        )
        if self.most_rows <= threshold:
            return df.join(self.totals, keys)
        hot_totals = broadcast(self.totals.where(col(ROW_COUNT) > threshold))
        non_hot_rows = df.join(hot_totals, keys, "left_anti")
        return df.join(hot_totals, keys).unionByName(
            non_hot_rows.join(self.totals, keys)
        )

    def join_many(self, left: DataFrame, right: DataFrame, spread_by: str) -> DataFrame:
        """Inner-join the groups' source rows (`left`) to `right`, which may have many rows per key.

        Hot keys are salted with a hash of `spread_by`, and the matching rows of `right` are
        replicated for each salt value.
        """
        keys = list(self.keys)
        num_salts = ceil(col(ROW_COUNT) / get_hot_key_threshold(left.sparkSession))
        counts = replace(self, totals=self.totals.select(*keys, ROW_COUNT))
        salted = counts.join_to(left).withColumn(
            "_lane", pmod(xxhash64(spread_by), num_salts) + 1
        )
        replicated = right.join(counts.totals, keys)
        replicated = replicated.withColumn(
            "_lane", explode(sequence(lit(1), num_salts))
        )
        joined = salted.drop(ROW_COUNT).join(
            replicated.drop(ROW_COUNT), [*keys, "_lane"]
        )
        return joined.drop("_lane")
