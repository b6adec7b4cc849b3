"""Tests for SimHash fingerprints and the exact pigeonhole search for near duplicates."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import read_rows, sorted_tuples, tuples
from tests.llm.corpus import (
    ascii_lower,
    connected_components,
    make_documents_df,
    split,
    with_conflicting_columns,
    words,
)
from tests.rows import df_from_tuples
from tillstream.llm import pigeonhole, queries
from tillstream.llm.simhash import drop_near_copies, near_copy_groups


def reference_simhash(text: str | None) -> int:
    tokens = split(ascii_lower(text))
    shingles = [
        " ".join(tokens[n : n + 4]) for n in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_query_matches_brute_force(spark, export_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(export_dir, "documents")
    }
    components = connected_components(
        fingerprints.values(), find_near_pairs(set(fingerprints.values()), 4)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert max(map(len, components.values())) > 1
    assert sorted_tuples(queries.near_copies(spark, export_dir)) == sorted(expected)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, tiny_slices, distance):
    rng = random.Random(distance)

    def flip_bits(value: int, bits: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    values = [rng.getrandbits(64) for _ in range(200)]
    values += [
        flip_bits(value, range(64), distance + rng.randrange(2)) for value in values
    ]
    # Add a dense cluster that differs in only a few bits, so it shares a bucket in most bit groups.
    values += [flip_bits(values[0], range(20), rng.randrange(12)) for _ in range(2200)]
    nodes = {value - 2**63 for value in values}

    nodes_df = df_from_tuples(spark, zip(nodes), node="bigint")
    edges = tuples(
        pigeonhole.find_near_duplicate_edges(nodes_df, distance, tile_side=300)
    )
    assert connected_components(nodes, edges) == connected_components(
        nodes, find_near_pairs(nodes, distance)
    )


def test_thresholds_minimize_cost_of_exact_search():
    costs = np.random.default_rng(4).exponential(size=(3, 6, 40)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    exact_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, chosen in enumerate(thresholds.T):
        cheapest = min(
            exact_allocations,
            key=lambda allocation: costs[range(3), allocation, row].sum(),
        )
        assert tuple(chosen + 1) == cheapest


def test_groups_correlated_bits_together():
    rng = np.random.default_rng(5)
    true_groups = rng.permutation(np.arange(64) % 4)
    bits = (
        rng.integers(2, size=(2000, 4))[:, true_groups] ^ (rng.random((2000, 64)) < 0.1)
    ) * 1
    bit_groups = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(sorted(true_groups[group]) for group in bit_groups) == [
        [n] * 16 for n in range(4)
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(random.Random(6), 300_000))
    rows = [
        (3, None),
        (2, ""),
        (None, " \t"),
        (4, "One Two"),
        (4, "One Two"),
        (5, "one\ntwo"),
    ]
    rows += [(None, "alone É"), (6, long_text), (7, long_text + " more")]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
    actual = tuples(near_copy_groups(docs))
    group_ids = [2, 2, 2, 4, 4, 4, None, 6, 6]
    expected = [
        (doc_id, reference_simhash(text), n)
        for (doc_id, text), n in zip(rows, group_ids)
    ]
    assert sorted(str((a, b % 2**64, c)) for a, b, c in actual) == sorted(
        map(str, expected)
    )

    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_tuples(deduped_df.select("doc_id")) == [(None,), (2,), (4,), (6,)]


def test_empty_input_returns_no_rows(spark):
    assert near_copy_groups(make_documents_df(spark, [])).count() == 0
