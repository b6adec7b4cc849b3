"""Hamming-distance search using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into parts and give each part a threshold of at least -1, such that
sum(threshold + 1) = distance + 1. Any two fingerprints within the distance are then within the
threshold in at least one part. Every such allocation gives exact results, so each fingerprint uses
the one with the lowest cost.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm import buckets, tasks
from tillstream.llm.components import EDGE_SCHEMA, build_star_edges
from tillstream.llm.tasks import Batches, Columns, numbers
from tillstream.scratch import materialize

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_HISTOGRAM_BITS = 16
_PROBE_BATCH_SIZE = 1 << 18
_FINGERPRINTS_PER_TASK = 50_000


def find_near_duplicate_edges(
    nodes: DataFrame, distance: int, tile_side: int = buckets.TILE_SIDE
) -> DataFrame:
    """Return edges connecting all distinct 64-bit `node` values within the Hamming `distance`.

    Candidate pairs are verified within tasks, which emit only a spanning forest of the matches.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    total = nodes.count()
    nodes = nodes.select("node").repartition(total // _FINGERPRINTS_PER_TASK + 1)
    cooccurrence = tasks.sum_arrays(
        nodes, partial(map, _bit_pair_counts), (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    parts = group_correlated_bits(cooccurrence, total, _part_count(total, distance))
    estimator_bc = nodes.sparkSession.sparkContext.broadcast(
        _CandidateEstimator(nodes, total, parts, distance)
    )

    def generate_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            bits = _unpack_bits(batch)
            thresholds = allocate_thresholds(estimator_bc.value.costs(bits))
            for part_idx, part in enumerate(parts):
                bucket_keys = part_idx << 32 | _pack_bits(bits, part)
                yield from _entries(
                    numbers(batch["node"]), bucket_keys, len(part), thresholds[part_idx]
                )

    def verify_candidates(
        batch: pa.RecordBatch, pairs: buckets.PairBatches
    ) -> Iterator[Columns]:
        fingerprints = numbers(batch["node"])
        for probe_rows, indexed_rows in pairs:
            left = fingerprints[probe_rows]
            right = fingerprints[indexed_rows]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            ) & (left < right)
            yield build_star_edges(left[is_match], right[is_match])

    schema = "node long, bucket long, probes boolean, indexed boolean"
    entries = materialize(tasks.map_batches(nodes, generate_entries, schema))
    tiled = buckets.assign_tiles(entries, ["bucket"], tile_side)
    return buckets.compare_in_tiles(tiled, ["bucket"], verify_candidates, EDGE_SCHEMA)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, part_count: int
) -> list[list[int]]:
    """Split the bits into `part_count` evenly sized parts, greedily adding the most correlated bit.

    `cooccurrence[i, j]` counts how many of the `total` fingerprints have both bits set. Grouping
    correlated bits confines the skew from a cluster of similar fingerprints to a few parts, which
    threshold allocation can then avoid.
    """
    joint_probs = cooccurrence / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for slots in np.array_split(np.arange(FINGERPRINT_BITS), part_count):
        part: list[int] = []
        for _ in slots:
            affinity = correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(affinity.argmax())))
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost exact thresholds per part and fingerprint using dynamic programming.

    `costs[part, threshold + 1, fingerprint]` covers thresholds from -1 to the search distance.
    """
    part_count, level_count, row_count = costs.shape
    min_costs, choices = costs[0], np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(level_count)[:, None]
    for part in range(1, part_count):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(level_count)
        ]
        choices[part] = [option.argmin(axis=0) for option in options]
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.zeros((part_count, row_count), np.int64)
    remaining = np.full(row_count, level_count - 1)
    for part in reversed(range(part_count)):
        allocation[part] = choices[part, remaining, np.arange(row_count)]
        remaining -= allocation[part]
    return allocation - 1


class _CandidateEstimator:
    """Estimates candidate counts from fixed-size histograms over all fingerprints.

    A part that is too wide for one histogram is split into two pieces, assumed to be independent.
    """

    def __init__(
        self, nodes: DataFrame, total: int, parts: list[list[int]], distance: int
    ):
        self.total = max(total, 1)
        self.parts = parts
        self.distance = distance
        self.pieces = pieces = [
            (part_idx, piece)
            for part_idx, part in enumerate(parts)
            for piece in np.array_split(part, -(-len(part) // _HISTOGRAM_BITS))
        ]
        bin_count = 1 << _HISTOGRAM_BITS

        def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = _unpack_bits(batch)
            return np.array(
                [
                    np.bincount(_pack_bits(bits, piece), minlength=bin_count)
                    for _, piece in pieces
                ]
            )

        histograms = tasks.sum_arrays(
            nodes, partial(map, build_histograms), (len(pieces), bin_count)
        )
        self.rings = [
            self._rings(histogram, len(piece))
            for histogram, (_, piece) in zip(histograms, pieces)
        ]

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Return expected candidate counts plus probe costs, shaped for `allocate_thresholds`."""
        radii = range(self.distance + 1)
        distance_pmf = np.zeros((len(self.parts), len(radii), len(bits)))
        distance_pmf[:, 0] = 1
        for (part_idx, piece), rings in zip(self.pieces, self.rings):
            piece_pmf, prev_pmf = (
                rings[:, _pack_bits(bits, piece)],
                distance_pmf[part_idx],
            )
            distance_pmf[part_idx] = [
                (piece_pmf[: r + 1] * prev_pmf[r::-1]).sum(axis=0) for r in radii
            ]
        probe_counts = np.array(
            [[_hamming_ball_size(len(part), r) for r in radii] for part in self.parts]
        )
        costs = (
            self.total * distance_pmf.cumsum(axis=1)
            + _PROBE_COST * probe_counts[:, :, None]
        )
        return np.pad(costs, ((0, 0), (1, 0), (0, 0)))

    def _rings(self, histogram: np.ndarray, width: int) -> np.ndarray:
        """Return the fraction of fingerprints at each exact distance from each value of a piece."""
        values = np.arange(1 << width)
        distance_pmf = np.zeros((self.distance + 1, len(values)), np.float32)
        distance_pmf[0] = histogram[values] / self.total
        for bit in range(width):
            distance_pmf[1:] += distance_pmf[:-1, values ^ (1 << bit)]
        return distance_pmf


def _part_count(total: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Fewer, wider parts need more probes but yield fewer false positives, which suits large corpora.
    """

    def estimate_cost(part_count: int) -> float:
        width = FINGERPRINT_BITS // part_count
        allocations = np.array_split(np.arange(distance + 1), part_count)
        probe_count = sum(
            _hamming_ball_size(width, len(allocation) - 1) for allocation in allocations
        )
        return probe_count * (_PROBE_COST + total / 2**width)

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def _entries(
    nodes: np.ndarray, bucket_keys: np.ndarray, width: int, thresholds: np.ndarray
) -> Iterator[Columns]:
    """Index each node under its bucket key, and probe all buckets within its threshold of that key."""
    for threshold in np.unique(thresholds).tolist():
        flip_masks = _hamming_ball(width, max(threshold, 0))
        rows = np.flatnonzero(thresholds == threshold)
        for chunk in np.array_split(
            rows, len(rows) * len(flip_masks) // _PROBE_BATCH_SIZE + 1
        ):
            yield {
                "node": np.repeat(nodes[chunk], len(flip_masks)),
                "bucket": (bucket_keys[chunk, None] ^ flip_masks).ravel(),
                "probes": np.full(len(chunk) * len(flip_masks), threshold >= 0),
                "indexed": np.tile(flip_masks == 0, len(chunk)),
            }


@cache
def _hamming_ball(width: int, radius: int) -> np.ndarray:
    bits = [1 << bit for bit in range(width)]
    return np.array(
        [sum(subset) for r in range(radius + 1) for subset in combinations(bits, r)]
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, r) for r in range(radius + 1))


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return numbers(batch["node"])[:, None] >> np.arange(FINGERPRINT_BITS) & 1


def _pack_bits(bits: np.ndarray, part: Sequence[int]) -> np.ndarray:
    return bits[:, part] @ (1 << np.arange(len(part)))


def _bit_pair_counts(batch: pa.RecordBatch) -> np.ndarray:
    bits = _unpack_bits(batch).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)
