"""Exact deduplication by deterministic block ranking (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and each block is replaced by its global dense rank.
Adjacent ranks are then paired and ranked again until each document is reduced to a single rank.
All comparisons are byte-exact, so distinct texts cannot collide.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillstream.functions.text import ascii_lower
from tillstream.llm import tasks
from tillstream.llm.tables import (
    wrap_with_key,
    group_by_row_key,
    deduplicate_by_key,
    lean_scratch,
    row_key,
)
from tillstream.llm.tasks import Batches, Columns
from tillstream.operators.frames import union_all
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.scratch import materialize, materialize_with_metrics
from tillstream.session import temporary_settings

BLOCK_BYTES = 1024

# Per block: document key, block index, the document's block count, and rows represented.
_POSITION_COLUMNS = ["key", "place", "width", "copies"]
_DEDUP_COLUMNS = ["identity", "keep_id", "group_size", "kept"]
_MAX_LEVELS = 64
_SMALL_SORT_SAMPLE_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"
}


def normalize_text(text: Column) -> Column:
    """Normalize text for comparison: replace null with an empty string and lowercase A-Z."""
    return ascii_lower(coalesce(text, lit("")))


@lean_scratch
def mark_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `identity`, `keep_id`, `group_size` and `kept` to every row of (`doc_id`, `text`).

    Rows share an identity if and only if their texts match after `normalize_text`, at any length.
    Null and empty texts form one group. Each group keeps the row with the largest id, with null
    ids ranked lowest. Repeated rows all count toward the group size, but only one is kept. Empty
    input returns no rows. Other columns pass through unless they clash with the four new ones.
    """
    content_ids = _compute_content_ids(docs, block_bytes)
    keep_columns = {
        "keep_id": col("keeper.key.doc_id"),
        "kept": col("key") == col("keeper.key"),
    }
    dedup_results = (
        _group_duplicates(content_ids).join_to(content_ids).withColumns(keep_columns)
    )
    dedup_results = group_by_row_key(
        dedup_results.select("key", "copies", *_DEDUP_COLUMNS)
    )
    marked = dedup_results.join_to(wrap_with_key(docs.drop(*_DEDUP_COLUMNS)))
    return (_break_ties(marked) if dedup_results.most_rows > 1 else marked).select(
        "row.*", *_DEDUP_COLUMNS
    )


@lean_scratch
def drop_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `mark_copies` keeps, with all columns unchanged."""
    groups = _group_duplicates(_compute_content_ids(docs, block_bytes))
    return deduplicate_by_key(docs, groups.totals.select("keeper.*"))


def _group_duplicates(content_ids: DataFrame) -> Groups:
    canonical_row = F.max(struct("key", "copies")).alias("keeper")
    return Groups.of(
        content_ids, ["identity"], canonical_row, F.sum("copies").alias("group_size")
    )


def _break_ties(marked: DataFrame) -> DataFrame:
    """Leave `kept` set on one of each repeated row. Only materialized row ids distinguish them."""
    is_tied = col("kept") & (col(ROW_COUNT) > 1)
    tied = marked.where(is_tied).drop(ROW_COUNT)
    tied = materialize(tied.withColumn("serial", monotonically_increasing_id()))
    resolved = Groups.of(tied, ["key"], F.min("serial").alias("first")).join_to(tied)
    resolved = resolved.withColumn("kept", col("serial") == col("first"))
    return marked.where(~is_tied).union(resolved.select(*marked.columns))


def _compute_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return the content id (`identity`) and row count (`copies`) for each `key`."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    blocks = _split_into_blocks(docs, block_bytes)
    level_results = []
    for level in count():
        ranked, max_width = _rank_blocks(blocks)
        content_id = (col("name") * _MAX_LEVELS + level).alias("identity")
        level_results.append(
            ranked.where("width = 1").select("key", content_id, "copies")
        )
        if max_width <= 1:
            break
        blocks = _pair_adjacent_ranks(ranked.where("width > 1"))
    grouped = union_all(level_results).groupBy("key", "identity")
    return materialize(grouped.agg(F.sum("copies").alias("copies")))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def split_partition(batches: Batches) -> Iterator[Columns]:
        for batch in tasks.rebatch_by_text_size(batches):
            data, offsets = tasks.get_string_buffers(pc.ascii_lower(batch["text"]))
            block_counts = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
            doc_indices = tasks.parent_indices(block_counts)
            block_indices = tasks.concat_ranges(0, block_counts)
            block_offsets = np.append(
                offsets[doc_indices] + block_indices * block_bytes, len(data)
            )
            yield {
                "key": batch["key"].take(doc_indices),
                "place": block_indices,
                "width": block_counts[doc_indices],
                "copies": (block_indices == 0).astype(np.int64),
                "block": tasks.binary_array(data, block_offsets),
            }

    texts = docs.select(row_key().alias("key"), coalesce("text", lit("")).alias("text"))
    schema = "place long, width long, copies long, block binary"
    return tasks.map_batches(texts, split_partition, schema, carry=["key"])


def _pair_adjacent_ranks(ranked: DataFrame) -> DataFrame:
    """Concatenate pairs of adjacent ranks into blocks. An unpaired last rank gets its own block."""
    pair_ranks = [
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    return ranked.groupBy(
        "key",
        expr("place div 2").alias("place"),
        expr("(width + 1) div 2").alias("width"),
    ).agg(
        F.sum("copies").alias("copies"),
        concat_ws(":", *pair_ranks).cast("binary").alias("block"),
    )


def _rank_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Replace each `block` with its global dense rank (`name`). Also return the maximum `width`.

    To avoid skew, the range partitioning key includes more than the block: a block that makes up
    a third of the corpus is spread over a third of the partitions, even if it comes from one
    repeated row. Ranks are computed per partition, then offset using one summary row from each.
    """
    blocks = blocks.withColumn("origin", spark_partition_id())
    sorted_blocks = blocks.repartitionByRange("block", "key", "place", "origin")
    sorted_blocks = sorted_blocks.select(
        "block", *_POSITION_COLUMNS
    ).sortWithinPartitions("block")
    ranked = tasks.map_batches(
        sorted_blocks,
        _dense_rank_batches,
        "task int, rank long, edge binary",
        carry=_POSITION_COLUMNS,
    )
    with temporary_settings(blocks.sparkSession, _SMALL_SORT_SAMPLE_CONF):
        ranked, max_width = materialize_with_metrics(ranked, F.max("width"))

    partition_stats = (
        ranked.where(col("edge").isNotNull())
        .groupBy("task")
        .agg(
            F.min("edge").alias("first"),
            F.max("edge").alias("last"),
            F.max("rank").alias("top"),
        )
    )
    window = Window.orderBy("task")
    starts_new_rank = ~col("first").eqNullSafe(lag("last").over(window))
    rank_offsets = partition_stats.withColumn(
        "added", col("top") + starts_new_rank.cast("long")
    ).select("task", (F.sum("added").over(window) - col("top")).alias("shift"))
    with_offsets = ranked.join(broadcast(rank_offsets), "task")
    return (
        with_offsets.select(
            *_POSITION_COLUMNS, (col("shift") + col("rank")).alias("name")
        ),
        max_width or 0,
    )


def _dense_rank_batches(batches: Batches) -> Iterator[Columns]:
    """Dense-rank sorted blocks from 0, keeping only a batch's first and last block as `edge`."""
    partition_id = TaskContext.get().partitionId()
    last_block = None
    last_rank = -1
    for batch in batches:
        blocks = batch["block"]
        indices = np.arange(len(batch))
        is_new = tasks.change_mask(blocks)
        is_new[0] = blocks[0].as_py() != last_block
        ranks = last_rank + np.cumsum(is_new)
        last_block = blocks[-1].as_py()
        last_rank = ranks[-1]
        yield {name: batch[name] for name in _POSITION_COLUMNS} | {
            "task": np.full(len(batch), partition_id),
            "rank": ranks,
            "edge": blocks.take(
                pa.array(indices, mask=(indices > 0) & (indices < indices[-1]))
            ),
        }
