"""Pairwise comparison within hash buckets, without materializing the candidate pairs.

An entry is a `node` in a bucket, flagged as probe side (`probes`), index side (`indexed`) or both.
The cross product of a bucket's two sides is split into tiles of bounded size. This spreads a
skewed bucket across many tasks without skipping any comparison.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count_if,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstream.llm import tasks
from tillstream.llm.tasks import Batches, Columns, numbers
from tillstream.operators.groups import ROW_COUNT, Groups

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

TILE_SIDE = 1024
_PAIRS_PER_BATCH = 1 << 18


def assign_tiles(entries: DataFrame, keys: Sequence[str], side: int) -> DataFrame:
    """Add a `tile` id within each bucket, replicating entries to every tile they belong to.

    A probe and an indexed entry with the same `keys` are paired in exactly one tile, which holds
    at most about `side` of each. Entries with nothing to compare against are dropped.
    """
    n_rows = col("down")
    n_cols = col("across")
    tile = col("tile")
    buckets = Groups.of(
        entries,
        keys,
        ceil(count_if("probes") / side).alias("down"),
        ceil(count_if("indexed") / side).alias("across"),
        having=(col(ROW_COUNT) > 1) & (n_rows > 0) & (n_cols > 0),
    )
    row = pmod(xxhash64("node"), n_rows)
    column = pmod(xxhash64("node"), n_cols)
    row_tiles = sequence(row * n_cols, (row + 1) * n_cols - 1)
    column_tiles = sequence(column, n_rows * n_cols - 1, n_cols)
    tiles = (
        when(~col("indexed"), row_tiles)
        .when(~col("probes"), column_tiles)
        .otherwise(array_union(row_tiles, column_tiles))
    )
    roles = {
        "probes": col("probes") & (tile - tile % n_cols == row * n_cols),
        "indexed": col("indexed") & (tile % n_cols == column),
    }
    replicated = buckets.join_to(entries).withColumn("tile", explode(tiles))
    return replicated.withColumns(roles).select(*entries.columns, "tile")


def compare_in_tiles(
    tiled: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.RecordBatch, PairBatches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `compare` on each batch of complete tiles, with chunks of candidate-pair row indices."""
    tile_keys = [*keys, "tile"]

    def compare_partition(batches: Batches) -> Iterator[Columns]:
        for batch in tasks.rebatch_by_group(batches, tile_keys):
            yield from compare(batch, _iter_candidate_pairs(batch, tile_keys))

    sorted_tiles = tiled.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    return tasks.map_batches(sorted_tiles, compare_partition, schema)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tile_keys: Sequence[str]
) -> PairBatches:
    tiles = np.cumsum(tasks.change_mask(*batch.select(tile_keys).columns)) - 1
    probes, indexed = (
        np.flatnonzero(numbers(batch[role])) for role in ("probes", "indexed")
    )
    sizes = np.bincount(tiles[indexed], minlength=tiles[-1] + 1)
    offsets = tasks.lengths_to_offsets(sizes)[tiles[probes]]
    pair_counts = sizes[tiles[probes]]
    for start, end in tasks.chunks(pair_counts, _PAIRS_PER_BATCH):
        chunk = slice(start, end)
        candidates = tasks.concat_ranges(offsets[chunk], pair_counts[chunk])
        yield np.repeat(probes[chunk], pair_counts[chunk]), indexed[candidates]
