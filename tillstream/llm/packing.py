"""Pack tokenised documents into fixed-capacity training sequences.

Full-length pieces each get their own sequence. Shorter pieces are hash-partitioned into pools of
bounded size, and each pool is bin-packed by an island-model grouping genetic algorithm. Each island
is a separate Spark group. Between epochs, a shuffle migrates each island's best packing to the next
island in a ring topology.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    flatten,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm import tasks
from tillstream.llm.genetic import Island
from tillstream.llm.tables import lean_scratch, sanitize_text
from tillstream.llm.tasks import Batches, Columns, numbers
from tillstream.llm.tokens import ID_TYPE, encoder_for, broadcast_tokenizer
from tillstream.operators.sequences import collect_ordered
from tillstream.scratch import materialize, materialize_with_metrics

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_ISLANDS_PER_TASK = 4


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search settings. The budget applies per pool, regardless of the number of pools.

    Each pool of about `pool_pieces` pieces has `islands` islands of `population` packings. In each
    of the `epochs` epochs, an island generates `children` offspring, unless it already has a
    provably optimal packing.
    """

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 40
    seed: int = 0


@lean_scratch
def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
    search: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Tokenise (`doc_id`, `text`) rows and pack them into as few sequences as the search can find.

    Each document is encoded as its token IDs followed by `end_id`. Only documents longer than
    `capacity` are split, into full-length pieces with any remainder in the first piece. Returns one
    row per piece: `doc_id`, `piece` (zero-based), `start` within the document, `length`, `ids` as
    little-endian uint32 values, `sequence_id`, and `offset` within that sequence, with no gaps
    between pieces. Each pool's packing is at least as good as best-fit decreasing.

    Null or empty text is encoded as just `end_id`. Each row produces its own pieces, including
    duplicate rows and rows with null or duplicate IDs. Empty input returns no rows, and other
    columns are ignored.
    """
    if (
        min(
            capacity,
            search.pool_pieces,
            search.islands,
            search.population,
            search.epochs,
        )
        < 1
    ):
        raise ValueError("the capacity and the sizes of the search must be positive")
    pieces = _split_into_pieces(docs, capacity, end_id, tokenizer_path)
    is_short = col("length") < capacity
    pieces, short_count = materialize_with_metrics(
        pieces.withColumn("item", monotonically_increasing_id()), count_if(is_short)
    )
    short_pieces = pieces.where(is_short)
    placements = _pack_items(
        short_pieces.select("item", "length"), short_count, capacity, search
    )
    own_sequence_cols = {"sequence_id": col("item"), "offset": lit(0).cast("long")}
    full_pieces = pieces.where(~is_short).withColumns(own_sequence_cols)
    return full_pieces.unionByName(short_pieces.join(placements, "item")).drop("item")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into `ids`, `doc_ids` and `lengths` for each sequence."""
    ordered_pieces = collect_ordered(
        struct("doc_id", "length", "ids"), ["offset"]
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession.sparkContext, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in tasks.rebatch_by_text_size(batches):
            ids, offsets = encoder_for(tokenizer_bc.value).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = tasks.parent_indices(piece_counts)
            piece_idx = tasks.concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": ends - lengths,
                "length": lengths,
                "ids": tasks.binary_array(
                    ids, tasks.lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    schema = "piece int, start long, length long, ids binary"
    return tasks.map_batches(texts, tokenize_and_split, schema, carry=["doc_id"])


def _pack_items(
    items: DataFrame, item_count: int, capacity: int, search: GeneticSearchConfig
) -> DataFrame:
    """Bin-pack (`item`, `length`) rows and return each item's `sequence_id` and `offset`."""
    pool_count = item_count // search.pool_pieces + 1
    pools = items.groupBy(pmod(xxhash64("item"), pool_count).alias("pool"))
    pools = materialize(
        pools.agg(collect_ordered(struct("item", "length"), ["item"]).alias("items"))
    )

    islands = pools.select(
        "pool",
        explode(sequence(lit(0), lit(search.islands - 1))).alias("island"),
        col("items.length").alias("sizes"),
        array().cast("array<array<int>>").alias("population"),
    )
    partition_count = pool_count * search.islands // _ISLANDS_PER_TASK + 1
    for epoch in range(search.epochs):
        migrated = _migrate(islands, search.islands, partition_count)
        evolve = partial(_evolve_islands, capacity, search, epoch)
        schema = "population array<array<int>>, cost double, optimal boolean"
        evolved = tasks.map_batches(
            migrated, evolve, schema, carry=["pool", "island", "sizes"]
        )
        islands, unsolved_count = materialize_with_metrics(
            evolved, count_if(~col("optimal"))
        )
        if not unsolved_count:
            break

    best_packing = min_by(get("population", 0), struct("cost", "island")).alias(
        "packing"
    )
    packed = islands.groupBy("pool").agg(best_packing).join(pools, "pool")
    schema = "item long, sequence_id long, offset long"
    return materialize(tasks.map_batches(packed, _assign_sequence_offsets, schema))


def _migrate(islands: DataFrame, ring_size: int, partition_count: int) -> DataFrame:
    """Repartition the islands and copy each one's best packing to the next island in the ring."""
    elites = islands.withColumns(
        {
            "island": (col("island") + 1) % ring_size,
            "population": F.slice("population", 1, 1),
        }
    )
    combined = islands.union(elites).repartition(partition_count, "pool", "island")
    population = sort_array(flatten(collect_list("population"))).alias("population")
    return combined.groupBy("pool", "island").agg(
        first("sizes").alias("sizes"), population
    )


def _evolve_islands(
    capacity: int, search: GeneticSearchConfig, epoch: int, batches: Batches
) -> Iterator[Columns]:
    """Evolve each island for one epoch. The RNG is seeded, so task retries are deterministic."""
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            seed = [
                search.seed,
                epoch,
                row["pool"][0].as_py(),
                row["island"][0].as_py(),
            ]
            island = Island(numbers(row["sizes"].flatten()), capacity, seed)
            parents = [
                numbers(packing.values) for packing in row["population"].flatten()
            ]
            parents = parents or island.founders(search.population)
            population = island.evolve(parents, search.population, search.children)
            yield {name: row[name] for name in ("pool", "island", "sizes")} | {
                "population": [[packing.astype(np.int32) for packing in population]],
                "cost": [island.cost(population[0])],
                "optimal": [island.is_optimal(population[0])],
            }


def _assign_sequence_offsets(batches: Batches) -> Iterator[Columns]:
    """Assign sequence IDs and offsets. Each sequence uses its first item's ID, which is unique."""
    for batch in batches:
        for pool_items, packing in zip(batch["items"], batch["packing"]):
            order = np.argsort(numbers(packing.values), kind="stable")
            items, lengths = map(
                numbers, pool_items.values.take(pa.array(order)).flatten()
            )
            item_counts = np.bincount(numbers(packing.values))
            first_idx = np.repeat(
                tasks.lengths_to_offsets(item_counts)[:-1], item_counts
            )
            starts = tasks.lengths_to_offsets(lengths)[:-1]
            yield {
                "item": items,
                "sequence_id": items[first_idx],
                "offset": starts - starts[first_idx],
            }
