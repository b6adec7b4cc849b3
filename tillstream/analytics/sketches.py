"""Approximate aggregates from mergeable sketches: one scan, shuffle size independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from tillstream.functions import money
from tillstream.functions.events import is_purchase
from tillstream.functions.times import DAY, HOUR, floor_time
from tillstream.operators.frames import explode_variants
from tillstream.scratch import materialize

HEAVY_HITTER_FIELDS = ("customer_id", "product_id", "session_id")

# Sketch sizes and their resulting errors.
_HLL_LOG_SIZE = 12  # 1.6% standard error
_THETA_LOG_SIZE = 14  # 0.8% standard error
_QUANTILE_ACCURACY = 2_000  # rank error is at most n / 2,000
_MAX_TRACKED_ITEMS = 10_000  # count error is at most 0.03% of the rows

# Up to this quantity, an order's value fits in the 15 significant digits that a double guarantees.
_BULK_QUANTITY = 100_000

# Per-task sketches are merged in this many groups first, so no task receives all of them.
_MERGE_GROUPS = 256


def unique_sessions_rollup(events: DataFrame) -> DataFrame:
    """Count events and estimate unique sessions per device by hour, by day and overall.

    Hourly sketches are merged into the coarser grains, so a session that spans hours counts once
    per day. The overall rows use the start of the log's first day as their `period_start`.
    """
    hourly = events.groupBy("device", floor_time("event_time", HOUR).alias("hour")).agg(
        count("*").alias("event_count"),
        hll_sketch_agg(xxhash64("session_id"), _HLL_LOG_SIZE).alias("sessions"),
    )
    day = floor_time("hour", DAY)
    periods = {"hour": col("hour"), "day": day, "all": None}
    grains = explode_variants(
        {"grain": grain, "period": start} for grain, start in periods.items()
    )
    first_day = F.min("first_day").over(Window.partitionBy("grain", "period"))
    return (
        hourly.select("*", grains)
        .groupBy("grain", "period", "device")
        .agg(
            F.min(day).alias("first_day"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("unique_sessions"),
        )
        .withColumn("period_start", coalesce("period", first_day))
        .select("grain", "period_start", "device", "event_count", "unique_sessions")
    )


def order_value_quantiles(
    events: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per category. Each result is an actual order's value.

    The sketch stores doubles, which lose cent precision for very large amounts. Only bulk orders
    are affected, and their exact values are restored by a scan that skips files with no bulk orders.
    """
    value = money.line_value()
    orders = events.where(is_purchase()).withColumn("rounded", value.cast("double"))
    bulk_values = (
        orders.where(~col("quantity").between(-_BULK_QUANTITY, _BULK_QUANTITY))
        .groupBy("category", "rounded")
        .agg(F.min(value).alias("exact"))
    )
    fractions = [percent / 100 for percent in percents]
    sketch = percentile_approx("rounded", fractions, _QUANTILE_ACCURACY)
    percentiles = explode_variants(
        {"percentile_no": percent, "rounded": col("values")[index]}
        for index, percent in enumerate(percents)
    )
    order_value = coalesce("exact", money.round_to_cents(col("rounded")))
    return (
        orders.groupBy("category")
        .agg(count("*").alias("order_count"), sketch.alias("values"))
        .select("category", "order_count", percentiles)
        .join(bulk_values, ["category", "rounded"], "left")
        .select(
            "category", "percentile_no", "order_count", order_value.alias("order_value")
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the customers, products and sessions with roughly `min_share` or more of all events.

    The threshold is lowered by 10%, which exceeds the sketch's error, to avoid false negatives.
    """
    merge_group = pmod(spark_partition_id(), _MERGE_GROUPS).alias("group")
    partial_sketches = (
        events.select(merge_group, *HEAVY_HITTER_FIELDS)
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            *[
                expr(f"approx_top_k_accumulate({name}, {_MAX_TRACKED_ITEMS})").alias(
                    name
                )
                for name in HEAVY_HITTER_FIELDS
            ],
        )
        .unpivot("rows", list(HEAVY_HITTER_FIELDS), "field_name", "sketch")
    )
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}), {top_k})"
    return (
        partial_sketches.groupBy("field_name")
        .agg(F.sum("rows").alias("total_rows"), expr(top_k_expr).alias("top"))
        .select(
            "field_name",
            inline("top").alias("field_value", "estimated_count"),
            "total_rows",
        )
        .where(col("estimated_count") >= threshold * col("total_rows"))
    )


def audience_overlap(events: DataFrame, known_values: DataFrame) -> DataFrame:
    """Estimate the distinct and shared customer counts for each pair of known categories.

    One theta sketch of customers is built per category. Only categories in `known_values` are paired.
    """
    known_categories = known_values.where(col("field_name") == "category")
    audiences = materialize(
        events.groupBy("category")
        .agg(theta_sketch_agg(xxhash64("customer_id"), _THETA_LOG_SIZE).alias("sketch"))
        .join(known_categories, col("category") == col("known_value"), "left_semi")
    )
    later_names = F.filter("names", lambda name: name > col("category_a"))
    pairs = (
        audiences.agg(collect_list("category").alias("names"))
        .withColumn("category_a", explode("names"))
        .select("category_a", explode(later_names).alias("category_b"))
        .join(audiences.toDF("category_a", "sketch_a"), "category_a")
        .join(audiences.toDF("category_b", "sketch_b"), "category_b")
    )
    intersection = theta_intersection("sketch_a", "sketch_b")
    return pairs.select(
        "category_a",
        "category_b",
        theta_sketch_estimate("sketch_a").alias("customers_a"),
        theta_sketch_estimate("sketch_b").alias("customers_b"),
        theta_sketch_estimate(intersection).alias("shared_customers"),
    )
