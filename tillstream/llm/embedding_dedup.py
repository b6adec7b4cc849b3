"""Deduplicate embeddings by random-hyperplane LSH, exact cosine checks and connected components."""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from tillstream.llm import buckets, tasks
from tillstream.llm.components import build_star_edges, with_component_minimum
from tillstream.llm.tables import lean_scratch
from tillstream.llm.tasks import Batches, Columns, numbers
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.scratch import materialize

_BUCKET_KEYS = ["label", "size", "table", "code"]
_FEWEST_BITS, _MOST_BITS = 8, 31
_ELEMENTS_PER_BATCH = 1 << 20
_ENTRIES_PER_TASK = 400_000


@lean_scratch
def near_vector_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
    tile_side: int = buckets.TILE_SIDE,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` per (`vec_id`, `embedding`, `label`).

    Vectors with the same label and dimension are linked if they share a bucket in any hash table
    and their double-precision cosine similarity is at least `threshold`. A pair exactly at the
    threshold is found with probability `recall`, closer pairs with higher probability, and
    identical vectors always. `n_links` counts the other directly linked rows, `component_id` is the
    smallest id in the connected component, and the row with that id is marked `kept`.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Duplicate rows link to each other and get identical results.
    `component_id` is null only if all ids in the component are null. Empty input returns no rows,
    and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    projected = vectors.select("vec_id", "embedding", "label")
    valid = projected.where(_is_valid_embedding())
    distinct = Groups.of(
        valid, ["label", "embedding"], F.min("vec_id").alias("component_id")
    )
    nodes = materialize(
        distinct.totals.withColumn("node", monotonically_increasing_id())
    )

    n_nodes, max_per_label = (
        nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    n_bits, n_tables = choose_lsh_params(max_per_label or 1, threshold, recall)
    partitioned = nodes.repartition((n_nodes or 0) * n_tables // _ENTRIES_PER_TASK + 1)
    matches = _verify_candidates(
        materialize(_with_lsh_codes(partitioned, n_bits, n_tables, seed)),
        threshold,
        tile_side,
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    edges = matches.where("parent != node")
    nodes = with_component_minimum(
        nodes.join(degrees, "node", "left"), edges, "component_id"
    )
    linked = replace(distinct, totals=nodes).join_to(valid)
    n_links = coalesce("links", lit(0)) + col(ROW_COUNT) - 1
    invalid = projected.where(~_is_valid_embedding()).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    result = linked.select("vec_id", n_links.alias("n_links"), "component_id").union(
        invalid
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def choose_lsh_params(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Choose bits per table to keep false positives rare, and enough tables to reach `recall`."""
    n_bits = min(max(math.ceil(math.log2(vectors)) + 2, _FEWEST_BITS), _MOST_BITS)
    p_collision = (1 - math.acos(threshold) / math.pi) ** n_bits
    return n_bits, (
        1
        if p_collision >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-p_collision))
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return coalesce(is_valid, lit(False))


def _with_lsh_codes(
    nodes: DataFrame, n_bits: int, n_tables: int, seed: int
) -> DataFrame:
    """Add `codes`: one hash per table, encoding which side of each hyperplane the vector is on."""
    passthrough = ["node", "label", "embedding", ROW_COUNT]

    def hash_partition(batches: Batches) -> Iterator[Columns]:
        for input_batch in batches:
            for start, end in tasks.chunks(
                np.full(len(input_batch), n_tables * n_bits), _ELEMENTS_PER_BATCH
            ):
                batch = input_batch.slice(start, end - start)
                codes = np.zeros((len(batch), n_tables), np.int32)
                for rows, matrix in _matrices_by_dimension(batch["embedding"]):
                    signs = (
                        matrix
                        @ _random_hyperplanes(matrix.shape[1], n_tables * n_bits, seed)
                        > 0
                    )
                    codes[rows] = signs.reshape(-1, n_tables, n_bits) @ (
                        1 << np.arange(n_bits)
                    )
                code_lists = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * n_tables, codes.ravel()
                )
                yield {name: batch[name] for name in passthrough} | {
                    "codes": code_lists
                }

    return tasks.map_batches(
        nodes.select(*passthrough), hash_partition, "codes array<int>", passthrough
    )


def _verify_candidates(
    hashed: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Return (`node`, `links`, `parent`): partial link counts and a spanning forest of the matches.

    Bucketing uses only ids. An embedding is shuffled only to tiles where it has candidates.
    """
    entries = hashed.select(
        "node",
        "label",
        F.size("embedding").alias("size"),
        posexplode("codes").alias("table", "code"),
        lit(True).alias("probes"),
        lit(True).alias("indexed"),
    )
    tiled = buckets.assign_tiles(entries, _BUCKET_KEYS, tile_side).join(
        hashed.drop("label"), "node"
    )
    tiled = tiled.withColumn("codes", F.slice("codes", 1, col("table")))
    schema = "node long, links long, parent long"
    return materialize(
        buckets.compare_in_tiles(
            tiled, _BUCKET_KEYS, partial(_link_similar_pairs, threshold), schema
        )
    )


def _link_similar_pairs(
    threshold: float, batch: pa.RecordBatch, pairs: buckets.PairBatches
) -> Iterator[Columns]:
    nodes = numbers(batch["node"])
    row_counts = numbers(batch[ROW_COUNT])
    matrices = list(_matrices_by_dimension(batch["embedding"]))
    for left, right in pairs:
        is_ordered = nodes[left] < nodes[right]
        left, right = _filter_first_collisions(
            batch["codes"], left[is_ordered], right[is_ordered]
        )
        is_similar = _cosine_similarities(matrices, left, right) >= threshold
        left, right = left[is_similar], right[is_similar]

        linked, endpoints = np.unique(
            nodes[np.concatenate((left, right))], return_inverse=True
        )
        degrees = np.bincount(
            endpoints, row_counts[np.concatenate((right, left))]
        ).astype(np.int64)
        forest = build_star_edges(nodes[left], nodes[right])
        parents = linked.copy()
        parents[np.searchsorted(linked, forest["node"])] = forest["parent"]
        yield {"node": linked, "links": degrees, "parent": parents}


def _filter_first_collisions(
    earlier_codes: pa.Array, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier table, so that each is verified only once."""
    codes = numbers(earlier_codes.flatten())
    counts = numbers(earlier_codes.value_lengths())
    starts = tasks.lengths_to_offsets(counts)
    is_first = np.ones(len(left), bool)
    pending = np.arange(len(left))
    for table in range(counts.max()):
        pending = pending[counts[left[pending]] > table]
        collided = (
            codes[starts[left[pending]] + table]
            == codes[starts[right[pending]] + table]
        )
        is_first[pending[collided]] = False
        pending = pending[~collided]
    return left[is_first], right[is_first]


def _cosine_similarities(
    matrices: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    cosines = np.zeros(len(left))
    for rows, matrix in matrices:
        norms = np.linalg.norm(matrix, axis=1)
        pairs = np.flatnonzero(np.isin(left, rows))
        for chunk in np.array_split(
            pairs, len(pairs) * matrix.shape[1] // _ELEMENTS_PER_BATCH + 1
        ):
            i = np.searchsorted(rows, left[chunk])
            j = np.searchsorted(rows, right[chunk])
            cosines[chunk] = np.vecdot(matrix[i], matrix[j]) / (norms[i] * norms[j])
    return cosines


def _matrices_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension and yield each group's row indices and matrix.

    Rows are scaled by a power of two, which preserves precision and keeps their squares in range.
    """
    dims = numbers(embeddings.value_lengths())
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            numbers(embeddings.take(rows).flatten()).astype(np.float64).reshape(-1, dim)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


@lru_cache(maxsize=2)
def _random_hyperplanes(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.RandomState([seed, size]).standard_normal((size, count))
