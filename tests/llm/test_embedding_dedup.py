"""Tests for LSH embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.compare import read_rows, sorted_tuples
from tests.llm.corpus import connected_components, with_conflicting_columns
from tillstream.llm import queries
from tillstream.llm.embedding_dedup import near_vector_groups, choose_lsh_params


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, min(group), i == min(group))
        for i, group in components.items()
    ]


def vector_with_similarity(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_groups_match_brute_force_with_dense_cluster_and_chain(spark, tiny_slices):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((120, 24)))
    vectors += [
        vector_with_similarity(rng, vectors[i], 0.93 + (-1) ** i * 1e-9)
        for i in range(3, 63)
    ]
    vectors += [
        vector_with_similarity(rng, vectors[0], rng.uniform(0.95, 1))
        for _ in range(150)
    ]
    vectors += [vectors[0]] * 60 + [vectors[1]]
    for _ in range(20):
        vectors.append(vector_with_similarity(rng, vectors[-1], 0.95))
    vectors, labels = np.array(vectors), (rng.random(len(vectors)) < 0.1) * 1
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))

    groups_df = near_vector_groups(
        make_embeddings_df(spark, rows), recall=1 - 1e-7, tile_side=40
    )
    assert sorted_tuples(groups_df) == brute_force_dedup(vectors, labels)


def test_default_recall_holds_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((1000, 64)))
    vectors += [vector_with_similarity(rng, vector, 0.9301) for vector in vectors]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    assert (
        990
        <= near_vector_groups(make_embeddings_df(spark, rows)).where("not kept").count()
        <= 1000
    )


@pytest.mark.parametrize("vectors", [1, 10**4, 10**12])
def test_lsh_params_meet_target_recall_at_any_scale(vectors):
    num_bits, num_tables = choose_lsh_params(vectors, 0.93, 0.999)
    assert (1 - (1 - math.acos(0.93) / math.pi) ** num_bits) ** num_tables <= 0.001


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 0)]
    rows += [(20, [1.0, 0.0], 0), (20, [1.0, 0.0], 0), (21, [1e300, 0.0], 0)]
    rows += [(None, [1e-300, 0.0], 0)]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "kept", "codes"
    )
    assert sorted_tuples(near_vector_groups(embeddings_df)) == [
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(15)],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_vector_groups(make_embeddings_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, export_dir):
    rows = sorted(read_rows(export_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert sorted_tuples(queries.near_vectors(spark, export_dir)) == brute_force_dedup(
        vectors, labels
    )
