"""Skew-tolerant window operations per key (lag, lead, running aggregates).

A window partitioned by key sends all rows of a key through one task. Here a hot key is
range-partitioned into slices by its sort order. Each slice is scanned by its own task, and values
that cross a slice boundary (a running total, the last row) come from one summary row per slice.
Every row is processed and the result matches a regular window. Without hot keys, the query plan
is a regular window.

Sampling is only used to choose slice boundaries. The boundaries, sliced rows and carry-over values
are each materialized once, so the source is read twice in total and a retried task assigns each
row to the same slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillstream.operators.groups import get_hot_key_threshold
from tillstream.scratch import materialize, materialize_with_metrics

SLICE = "_slice"
IS_SLICED = "_is_sliced"

# Together these cap the number of slice boundaries, and so the broadcast size, at about 125,000 entries.
_MAX_SAMPLE_ROWS = 1_000_000
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class Scan:
    """An ordered window computation that can be evaluated per slice and then merged.

    Attributes:
        within: Computes each row's value within its slice, given an ordered window.
        summary: Aggregates a slice to the value that later slices need, given each row's sort key.
        carry: Aggregates the summaries of the preceding slices, in order.
        combine: Merges `within` and `carry` into the final value. `carry` is null in the first slice.
        looks_ahead: Whether to carry values from the following slices instead of the preceding ones.
        descending: Whether the window passed to `within` is sorted in descending order.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    descending: bool = False


def previous(value: Column) -> Scan:
    """Build a lag scan: `value` from the previous row, or null for the first row."""
    value_struct = struct(value.alias("value"))
    return Scan(
        lag(value_struct).over,
        lambda sort_key: max_by(value_struct, sort_key),
        last,
        _unwrap_neighbour,
    )


def following(value: Column) -> Scan:
    """Build a lead scan: `value` from the next row, or null for the last row."""
    value_struct = struct(value.alias("value"))
    scan = Scan(
        lead(value_struct).over,
        lambda sort_key: min_by(value_struct, sort_key),
        last,
        _unwrap_neighbour,
    )
    return replace(scan, looks_ahead=True)


def latest(value: Column) -> Scan:
    """Build a forward-fill scan: the last non-null `value` up to and including the current row."""
    scan = _running_scan(value, lambda column: last(column, ignorenulls=True), coalesce)
    return replace(
        scan, summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key))
    )


def running_sum(value: Column) -> Scan:
    """Build a scan that sums `value` up to and including the current row, defaulting to 0."""
    return _running_scan(
        value, F.sum, lambda own, carried: zeroifnull(own) + zeroifnull(carried)
    )


def running_min(value: Column) -> Scan:
    return _running_scan(value, F.min, least)


def running_max(value: Column) -> Scan:
    return _running_scan(value, F.max, greatest)


def remaining_min(value: Column) -> Scan:
    """Build a scan for the minimum `value` from the current row to the last."""
    return replace(running_min(value), looks_ahead=True, descending=True)


def remaining_max(value: Column) -> Scan:
    """Build a scan for the maximum `value` from the current row to the last."""
    return replace(running_max(value), looks_ahead=True, descending=True)


@dataclass(frozen=True)
class Sequences:
    """A DataFrame treated as one ascending sequence of rows per key.

    `rows` has two extra columns: `SLICE` is the ordered slice index within a key, and `IS_SLICED`
    flags keys that were split. The `order` columns must be non-null and unique within a key.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def by_key(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        is_costly: bool = False,
        most_rows: float = math.inf,
    ) -> "Sequences":
        """Detect hot keys and split them into slices.

        `most_rows` is an upper bound on the row count; a small enough bound skips detection.
        `df` is read twice, so set `is_costly` to materialize it first if it is expensive to compute.
        """
        if is_costly:
            df, most_rows = materialize_with_metrics(df, count("*"))
        boundaries_df, max_boundaries = _choose_slice_boundaries(
            df, most_rows, keys, order_cols
        )
        if max_boundaries:
            return cls(
                materialize(
                    _assign_slices(df, keys, order_cols, boundaries_df, max_boundaries)
                ),
                keys,
                order_cols,
                True,
            )
        return cls(
            df.withColumns({SLICE: lit(0), IS_SLICED: lit(False)}),
            keys,
            order_cols,
            False,
        )

    @classmethod
    def whole(cls, df: DataFrame, order_cols: Sequence[str]) -> "Sequences":
        """Treat all rows as one global sequence, sliced like any hot key if it is large enough."""
        return cls.by_key(
            df.withColumn("_all", lit(0)), ["_all"], order_cols, is_costly=True
        )

    def scan(self, **scans: Scan) -> "Sequences":
        """Add one column per scan. Chained scans share a single shuffle."""
        # Partitioning by `IS_SLICED` lets a later scan's summaries read only the hot keys.
        slice_cols = [SLICE, IS_SLICED] if self.has_hot_keys else []
        window = Window.partitionBy(*self.keys, *slice_cols)
        df = self.rows.withColumns(
            {
                name: scan.within(_order_window(window, self.order, scan.descending))
                for name, scan in scans.items()
            }
        )
        output_cols = df.columns
        carry_cols = dict.fromkeys(scans, lit(None))
        if self.has_hot_keys:
            df = _attach(df, materialize(self._carries(scans)), [*self.keys, SLICE])
            carry_cols = {name: col(f"_carried_{name}") for name in scans}
        df = df.withColumns(
            {
                name: scan.combine(col(name), carry_cols[name])
                for name, scan in scans.items()
            }
        )
        return replace(self, rows=df.select(*output_cols))

    def per_slice(self, *aggregates: Column) -> DataFrame:
        """Aggregate by key and slice, so that no group is larger than one slice."""
        return self.rows.groupBy(*self.keys, SLICE, IS_SLICED).agg(*aggregates)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the values carried into each slice of a hot key from the key's other slices."""
        sort_key = struct(*self.order)
        summaries_df = (
            self.rows.where(IS_SLICED)
            .groupBy(*self.keys, SLICE)
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        )

        def build_carry_column(name: str, scan: Scan) -> Column:
            slice_window = _order_window(
                Window.partitionBy(*self.keys), [SLICE], scan.looks_ahead
            )
            preceding_frame = slice_window.rowsBetween(Window.unboundedPreceding, -1)
            return scan.carry(col(name)).over(preceding_frame).alias(f"_carried_{name}")

        return summaries_df.select(
            *self.keys, SLICE, *[build_carry_column(*item) for item in scans.items()]
        )


def collect_ordered(value: Column, order_cols: Sequence[str]) -> Column:
    """Collect the non-null values of a bounded group, such as a slice, into an ordered array."""
    entry = when(value.isNotNull(), struct(*order_cols, value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def _running_scan(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> Scan:
    def aggregate_within_slice(window: WindowSpec) -> Column:
        return aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    return Scan(aggregate_within_slice, lambda _: aggregate(value), aggregate, combine)


def _unwrap_neighbour(own: Column, carried: Column) -> Column:
    """Extract the lag or lead value, falling back to the carried one at a slice boundary.

    Values are wrapped in a struct to distinguish a null value from a missing adjacent row.
    """
    return coalesce(own, carried)["value"]


def _order_window(
    window: WindowSpec, order_cols: Sequence[str], descending: bool
) -> WindowSpec:
    return window.orderBy(
        *[desc(name) if descending else asc(name) for name in order_cols]
    )


def _choose_slice_boundaries(
    df: DataFrame, most_rows: float, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each hot key's ascending slice boundaries and the maximum boundary count per key."""
    hot_key_threshold = get_hot_key_threshold(df.sparkSession)
    if most_rows <= hot_key_threshold:
        return None, 0
    sample_df = df.select(*keys, *order_cols).sample(
        min(1.0, _SAMPLES_PER_SLICE / hot_key_threshold), seed=0
    )
    sample_df, sample_count = materialize_with_metrics(sample_df, count("*"))
    if sample_count < _SAMPLES_PER_SLICE:
        return None, 0
    sample_df = sample_df.sample(min(1.0, _MAX_SAMPLE_ROWS / sample_count), seed=1)
    sort_keys = sort_array(collect_list(struct(*order_cols)))
    boundaries = F.filter(
        sort_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries_df = (
        sample_df.groupBy(*keys).agg(boundaries.alias("_cuts")).where("size(_cuts) > 0")
    )
    boundaries_df, max_boundaries = materialize_with_metrics(
        boundaries_df, F.max(size("_cuts"))
    )
    return boundaries_df, max_boundaries or 0


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Assign each row a slice index by binary search over its key's boundaries.

    Each step is a plain column expression, so the search runs in the join's generated code and
    reads the broadcast boundaries in place. A higher-order function would copy them for every row.
    """
    initial_cols = {
        SLICE: lit(0),
        IS_SLICED: isnotnull("_cuts"),
        "_position": struct(*order_cols),
    }
    sliced_df = _attach(df, boundaries_df, keys).withColumns(initial_cols)
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col(SLICE) + 2**power
        reaches_boundary = get("_cuts", candidate_slice - 1) <= col("_position")
        sliced_df = sliced_df.withColumn(
            SLICE, when(reaches_boundary, candidate_slice).otherwise(col(SLICE))
        )
    return sliced_df.drop("_cuts", "_position")


def _attach(df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Left-join `lookup_df` using a null-safe broadcast join.

    The lookup is small enough to broadcast because the number of slice boundaries limits its size.
    """
    key_aliases = {name: f"_same_{name}" for name in join_keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    joined_df = df.join(
        broadcast(lookup_df.withColumnsRenamed(key_aliases)), join_conditions, "left"
    )
    return joined_df.drop(*key_aliases.values())
