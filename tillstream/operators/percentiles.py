"""Exact percentiles for groups of any size, without sorting or collecting an entire group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tillstream.operators.keyed import prefilter_by_keys
from tillstream.operators.sequences import Sequences, running_sum
from tillstream.scratch import materialize

# Bins are 0.4% wide, so all 38-digit numbers fit in fewer than 50,000 bins.
_BINS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the value at ascending rank ceil(percent * n / 100) for each group and `percent`.

    The first pass builds a histogram to find the bin containing each target rank. The second counts
    values in those bins only. Keys and values must be non-null. The result also includes each
    group's `row_count` and a count of matching rows for each entry in `count_conditions`.
    """
    count_conditions = {"row_count": lit(True), **(count_conditions or {})}
    value = col(value_col).cast("double")
    magnitude = floor(log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = df.withColumn("_bin", when(value < 0, -magnitude).otherwise(magnitude))
    bin_keys = [*keys, "_bin"]

    by_group = Window.partitionBy(*keys)
    preceding_bins = by_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    target_bins = materialize(
        binned.groupBy(*bin_keys)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .select(
            *bin_keys,
            col("row_count").alias("_in_bin"),
            zeroifnull(F.sum("row_count").over(preceding_bins)).alias("_below"),
            *[F.sum(name).over(by_group).alias(name) for name in count_conditions],
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("_place", expr("(percent * row_count + 99) div 100 - _below"))
        .where(col("_place").between(1, col("_in_bin")))
    )

    counts = (
        prefilter_by_keys(binned, target_bins, bin_keys)
        .groupBy(*bin_keys, value_col)
        .count()
    )
    ranked = Sequences.by_key(counts, bin_keys, [value_col], is_costly=True).scan(
        _up_to=running_sum(col("count"))
    )
    return (
        ranked.rows.join(target_bins, bin_keys)
        .where(col("_place").between(col("_up_to") - col("count") + 1, col("_up_to")))
        .select(*keys, "percent", value_col, *count_conditions)
    )
