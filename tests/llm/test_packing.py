"""Tests that sequence packing preserves tokens and keeps the sequence count low."""

import random
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import read_rows, sorted_tuples, tuples
from tests.llm.corpus import make_documents_df, random_prose, with_conflicting_columns
from tillstream.llm import queries
from tillstream.llm.genetic import Island, lower_bound
from tillstream.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    pack_documents,
)
from tillstream.llm.tokens import encoder_for

FRAGMENTS = [
    *" \n\n\t\r\xa0\u2028\x1cab'sZé×ß7.,!#|<日😀\0",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


def make_triplet_sizes(num_bins: int, capacity: int) -> list[int]:
    """Return size triplets that fill `num_bins` bins exactly, a hard case for greedy packing."""
    rng, sizes = random.Random(1), []
    for _ in range(num_bins):
        first = rng.randrange(capacity * 38 // 100, capacity * 49 // 100)
        second = rng.randrange(capacity // 4, (capacity - first) // 2 + 1)
        sizes += [first, second, capacity - first - second]
    return sizes


def best_fit_decreasing(sizes: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for size in sorted(sizes, reverse=True):
        candidates = [space for space in free_space if space >= size]
        free_space.append(
            (
                free_space.pop(free_space.index(min(candidates)))
                if candidates
                else capacity
            )
            - size
        )
    return len(free_space)


def count_sequences(pieces_df, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, *piece in sorted_tuples(
        pieces_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append(piece)
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_encoder_ids_match_tokenizer(tokenizer_dir, name, texts):
    encoder = encoder_for((tokenizer_dir / name).read_text())
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_island_packings_are_valid_and_within_bounds(sizes):
    island = Island(np.array(sizes), 20, [0])
    population = island.founders(3)
    best, *others = island.evolve(population, 3, 5)
    for packing in (best, *others, island.crossover(population[0], population[-1])):
        assert all(0 < load <= 20 for load in np.bincount(packing, sizes))
    assert sum(sizes) / 20 <= lower_bound(np.array(sizes), 20) <= best.max() + 1
    assert best.max() + 1 <= best_fit_decreasing(sizes, 20)


def test_genetic_search_beats_best_fit_decreasing_on_triplets(spark):
    sizes = make_triplet_sizes(40, 100)
    docs = make_documents_df(
        spark, [(n, " the" * (size - 1)) for n, size in enumerate(sizes)]
    )

    def pack_and_count(config: GeneticSearchConfig) -> int:
        return count_sequences(pack_documents(docs, 100, search=config), 100)

    baseline = pack_and_count(replace(GeneticSearchConfig(), epochs=1, children=0))
    assert (
        40
        <= pack_and_count(GeneticSearchConfig(children=300))
        < baseline
        <= best_fit_decreasing(sizes, 100)
    )


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, " the" * 7),
        (4, " the" * 8),
        (5, " the" * 15),
        (None, "x"),
    ]
    rows += [(6, "twice"), (6, "twice"), (7, random_prose(random.Random(2), 5000))]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "ids", "offset")
    pieces_df = pack_documents(
        docs, capacity=8, search=GeneticSearchConfig(pool_pieces=4)
    )
    splits_df = pieces_df.where("doc_id < 6").select(
        "doc_id", "piece", "start", "length"
    )
    assert sorted_tuples(splits_df) == [
        *[(1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 8), (4, 0, 0, 1), (4, 1, 1, 8)],
        *[(5, 0, 0, 8), (5, 1, 8, 8)],
    ]
    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [*tokenizer.encode(text or "").ids, 2]
    for doc_id, _, ids in sorted_tuples(pieces_df.select("doc_id", "piece", "ids")):
        actual[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert actual == expected

    ids_by_sequence = defaultdict(bytes)
    for sequence_id, _, ids in sorted_tuples(
        pieces_df.select("sequence_id", "offset", "ids")
    ):
        ids_by_sequence[sequence_id] += ids
    assert (
        dict(tuples(assemble_sequences(pieces_df).select("sequence_id", "ids")))
        == ids_by_sequence
    )
    assert len(ids_by_sequence) == count_sequences(pieces_df, 8)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0


def test_query_splits_all_documents_and_packs_no_worse_than_best_fit(
    spark, export_dir, tokenizer
):
    expected = []
    for row in read_rows(export_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            chunk = ids[max(end - 1024, 0) : end]
            expected.append(
                (row["doc_id"], piece, end - len(chunk), len(chunk), zlib.crc32(chunk))
            )
    pieces_df = queries.packed_pieces(spark, export_dir)
    assert sorted_tuples(pieces_df.drop("sequence_id", "offset")) == sorted(expected)
    assert count_sequences(pieces_df, 1024) <= best_fit_decreasing(
        [row[3] for row in expected], 1024
    )
