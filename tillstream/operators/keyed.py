"""Per-key row selection. Each operator reduces a key's rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, xxhash64

MAX_BROADCAST_IDS = 500_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `top_n` rows per key by `order_by`, with a 1-based rank in `rank_col`.

    Spark plans a bounded row number as a window group limit, so each task shuffles at most `top_n`
    rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= top_n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    upserts: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest upsert per key. A key's rows that tie on `version_col` must be identical.

    Applying `max_by` per column lets Spark use a hash aggregate for numeric rows, avoiding a sort.
    """
    value_cols = [name for name in upserts.columns if name not in keys]
    latest = upserts.groupBy(*keys).agg(
        *[max_by(name, version_col).alias(name) for name in value_cols]
    )
    return latest.select(*upserts.columns)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    id_col: str,
    how: str,
    limit: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Join `df` to a lookup `table` that has unique IDs and may be much larger.

    If `df` has at most `limit` rows, `table` is filtered map-side so only matching rows are
    shuffled. `df` is read several times, so it should be cached or materialized.
    """
    return df.join(prefilter_by_keys(table, df, [id_col], limit), id_col, how)


def prefilter_by_keys(
    table: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Filter `table` by the keys in `keys_df` if there are few enough to broadcast.

    All matching rows are kept, but unmatched rows may remain.
    """
    return (
        filter_by_key_hashes(table, keys_df, keys)
        if keys_df.count() <= limit
        else table
    )


def filter_by_key_hashes(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join `table` to the key hashes of `keys_df`, whose size the caller must check.

    Keys are broadcast as 8-byte hashes, so the row count alone bounds the broadcast size.
    """
    key_hash = xxhash64(*keys)
    broadcast_hashes = broadcast(keys_df.select(key_hash.alias("_wanted")))
    return table.join(broadcast_hashes, key_hash == col("_wanted"), how)
