"""Tests for connected components and bucket tiling, shared by the near-duplicate operators."""

import random
from collections import Counter
from itertools import pairwise, permutations

import pytest

from tests.compare import by_key, tuples
from tests.llm.corpus import connected_components
from tests.rows import df_from_tuples
from tillstream.llm import buckets
from tillstream.llm.components import component_roots


@pytest.mark.parametrize(
    "links_per_task", [16, 10**6], ids=["tiny tasks", "a task per core"]
)
def test_root_is_smallest_node_in_chain_star_and_random_graphs(
    spark, tiny_slices, links_per_task
):
    rng = random.Random(1)
    nodes = rng.sample(range(-1000, 1000), 300)
    edges = [*pairwise(nodes[:60]), *[(nodes[60], leaf) for leaf in nodes[61:160]]]
    edges += [tuple(rng.sample(nodes[160:], 2)) for _ in range(90)]
    expected = {
        node: min(component)
        for node, component in connected_components(nodes, edges).items()
    }
    roots_df = component_roots(
        df_from_tuples(spark, edges, node="bigint", parent="bigint"), links_per_task
    )
    assert by_key(roots_df, "node", "parent") == {
        node: root for node, root in expected.items() if node != root
    }


def test_giant_component_stays_distributed_across_tasks(spark, tiny_slices):
    tree_df = spark.range(1, 3000).selectExpr("id as node", "id div 9 as parent")
    roots_df = component_roots(tree_df, links_per_task=500)
    assert by_key(roots_df, "node", "parent") == dict.fromkeys(range(1, 3000), 0)
    assert max(Counter(tuples(roots_df.select("_metadata.file_path"))).values()) < 750


def test_tiling_compares_each_candidate_pair_once_and_bounds_tile_size(
    spark, fragmented
):
    rng = random.Random(2)
    roles = [(True, True), (True, False), (False, True)]
    rows = [
        (node, rng.choice([0, rng.randrange(60)]), *rng.choice(roles))
        for node in range(300)
    ]
    entries_df = spark.createDataFrame(
        rows, "node long, bucket int, probes boolean, indexed boolean"
    )

    def emit_pairs(batch, pairs):
        for left, right in pairs:
            yield {
                "probe": batch["node"].take(left),
                "entry": batch["node"].take(right),
            }

    tiled_df = buckets.assign_tiles(entries_df, ["bucket"], side=10)
    compared_pairs = tuples(
        buckets.compare_in_tiles(
            tiled_df, ["bucket"], emit_pairs, "probe long, entry long"
        )
    )
    expected = [
        (a[0], b[0]) for a, b in permutations(rows, 2) if a[1] == b[1] and a[2] and b[3]
    ]
    assert (
        sorted((probe, entry) for probe, entry in compared_pairs if probe != entry)
        == expected
    )
    assert max(Counter(tuples(tiled_df.select("bucket", "tile"))).values()) < 40
