"""Tests that skew-resistant operators match naive reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, spark_partition_id, zeroifnull

from tests.compare import (
    assert_same_table,
    by_key,
    physical_plan,
    sorted_tuples,
    tuples,
)
from tests.rows import df_from_tuples
from tillstream.operators import graphs, pairs, sequences
from tillstream.operators.frames import explode_range
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.operators.keyed import lookup_join, prefilter_by_keys, top_per_key
from tillstream.operators.percentiles import exact_percentiles
from tillstream.operators.sequences import SLICE, Sequences
from tillstream.session import temporary_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys (one null), many tied times and long runs of nulls."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", None, f"key-{rng.randrange(200)}"]),
            rng.choice([0, 0, rng.randrange(50)]),
            row_id,
            rng.randint(-9, 9) if rng.random() < 0.1 else None,
        )
        for row_id in range(1500)
    ]
    return df_from_tuples(spark, rows, key="string", time="int", id="int", value="int")


def test_sliced_scans_match_native_window_functions(skewed, tiny_slices):
    value = col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    forward_window = window.rowsBetween(0, Window.unboundedFollowing)
    cases = {
        "previous": (sequences.previous, lag(value).over(window)),
        "following": (sequences.following, lead(value).over(window)),
        "latest": (sequences.latest, last(value, ignorenulls=True).over(window)),
        "sum": (sequences.running_sum, zeroifnull(F.sum(value).over(window))),
        "min": (sequences.running_min, F.min(value).over(window)),
        "max": (sequences.running_max, F.max(value).over(window)),
        "min_ahead": (sequences.remaining_min, F.min(value).over(forward_window)),
        "max_ahead": (sequences.remaining_max, F.max(value).over(forward_window)),
    }
    expected_df = skewed.withColumns(
        {name: column for name, (_, column) in cases.items()}
    )
    expected_df = expected_df.withColumn("sum_before", lag("sum").over(window))
    sliced = (
        Sequences.by_key(skewed, ["key"], ["time", "id"])
        .scan(**{name: scan(value) for name, (scan, _) in cases.items()})
        .scan(sum_before=sequences.previous(col("sum")))
    )
    assert_same_table(sliced.rows.select(*expected_df.columns), expected_df)


def test_hot_key_is_split_into_small_slices_despite_tied_times(skewed, tiny_slices):
    sliced_df = Sequences.by_key(skewed, ["key"], ["time", "id"]).rows
    assert max(Counter(tuples(sliced_df.select("key", SLICE))).values()) < 50


def test_chained_scans_of_hot_keys_read_source_twice(spark, skewed, tiny_slices):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = skewed.mapInArrow(count_rows, skewed.schema)
    scanned = Sequences.by_key(source_df, ["key"], ["id"]).scan(
        last=sequences.previous(col("id"))
    )
    assert (
        len(tuples(scanned.scan(total=sequences.running_sum(col("last"))).rows)) == 1500
    )
    assert rows_read.value == 2 * 1500


def test_scan_without_hot_keys_avoids_join(skewed):
    scanned = Sequences.by_key(skewed, ["key"], ["id"]).scan(
        last=sequences.previous(col("id"))
    )
    assert "Join" not in physical_plan(scanned.rows)


def test_joining_group_totals_keeps_hot_key_rows_distributed(
    spark, skewed, tiny_slices
):
    df = skewed.repartition(8)
    total = F.sum("value").alias("total")
    expected_df = df.join(
        df.groupBy("key").agg(F.count("*").alias(ROW_COUNT), total), "key"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = Groups.of(df, ["key"], total).join_to(df)
        assert_same_table(joined_df, expected_df)
        partition_counts = Counter(
            tuples(joined_df.select("key", spark_partition_id()))
        )
    assert max(partition_counts.values()) < df.where("key = 'hot'").count() / 4


def test_top_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = physical_plan(top_per_key(skewed, ["key"], ["id"], 3, "place"))
    assert plan.index("Exchange") < plan.index("3, Partial")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_lookup_join_matches_native_join_with_and_without_broadcast(
    spark, skewed, how, limit
):
    lookup_df = df_from_tuples(
        spark, [("hot", 1), ("key-7", 2), ("unused", 3)], key="string", found="int"
    )
    assert_same_table(
        lookup_join(skewed, lookup_df, "key", how, limit),
        skewed.join(lookup_df, "key", how),
    )


def test_prefilter_applies_only_for_small_key_sets(spark, skewed):
    keys_df = df_from_tuples(spark, [("hot",), ("hot",), ("unused",)], key="string")
    assert_same_table(
        prefilter_by_keys(skewed, keys_df, ["key"]), skewed.where("key = 'hot'")
    )
    assert_same_table(prefilter_by_keys(skewed, keys_df, ["key"], limit=2), skewed)


def test_explode_range_handles_any_length(spark):
    bounds = [(-5, 25_000), (3, 3), (4, 3)]
    df = df_from_tuples(spark, bounds, first="bigint", last="bigint")
    exploded_df = explode_range(df, "number", col("first"), col("last"))
    expected = [
        (low, high, number) for low, high in bounds for number in range(low, high + 1)
    ]
    assert sorted_tuples(exploded_df) == expected


def test_exact_percentiles_match_nearest_rank(spark, tiny_slices):
    rng = random.Random(2)
    groups = {
        "single": [7],
        "tied": [3] * 99 + [4],
        "narrow": [2**60 + rng.randrange(500) for _ in range(700)],
        "wide": [
            rng.randint(-1, 1) * rng.randrange(10 ** rng.randrange(15))
            for _ in range(701)
        ],
    }
    percents = [1, 50, 99, 100]
    rows = [(name, value) for name in groups for value in groups[name]]
    df = df_from_tuples(spark, rows, name="string", value="bigint")
    assert sorted_tuples(exact_percentiles(df, ["name"], "value", percents)) == sorted(
        (
            name,
            percent,
            sorted(group)[math.ceil(percent * len(group) / 100) - 1],
            len(group),
        )
        for name, group in groups.items()
        for percent in percents
    )


def test_finds_all_frequent_pairs_with_skewed_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ITEMS_PER_BLOCK", 4)
    rng = random.Random(4)
    groups = [
        range(150),
        range(130, 170),
        *[rng.sample(range(100, 200), 5) for _ in range(120)],
    ]
    members = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    item_counts = Counter(item for _, item in members)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    actual_df = pairs.find_frequent_pairs(
        df_from_tuples(spark, members, group="int", item="int")
    )
    assert sorted_tuples(actual_df) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )


def test_connected_components_on_long_chain_and_star_graphs(spark, tiny_slices):
    chain = [(node, node + 1) for node in range(300)]
    star = [(node, 1000) for node in range(1001, 1200)]
    edges = [*chain, *star, (2000, 2001), (2001, 2000), (2000, 2000)]
    labels_df = graphs.connected_components(
        df_from_tuples(spark, edges, source="int", target="int")
    )
    components = defaultdict(list)
    for node, component in sorted_tuples(labels_df.select("node", "component")):
        components[component].append(node)
    assert list(components.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]


@pytest.fixture
def shares(tiny_slices) -> np.ndarray:
    """Return a 30-node transition matrix.

    Node 0 is a hub whose edges get split, and node 1 is a dangling node.
    """
    weights = (np.random.default_rng(1).random((30, 30)) < 0.1).astype(float)
    weights[0, :] = weights[:, 0] = 1
    weights /= weights.sum(axis=1, keepdims=True)
    weights[1, :] = 0
    return weights


NODES = ["", "pool", "#pool", *map(str, range(27))]


def make_edges_df(spark, weights: np.ndarray):
    edges = [
        (NODES[a], NODES[b], weight)
        for (a, b), weight in np.ndenumerate(weights)
        if weight
    ]
    return df_from_tuples(
        spark, edges, source="string", target="string", share="double"
    )


def test_page_rank_matches_power_iteration(spark, shares):
    num_nodes = len(shares)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(6):
        expected = 0.15 / num_nodes + 0.85 * (
            expected @ shares + expected[1] / num_nodes
        )
    nodes_df = df_from_tuples(spark, zip(NODES), node="string")
    scores_df = graphs.page_rank(nodes_df, make_edges_df(spark, shares), 6)
    assert by_key(scores_df, "node", "score") == pytest.approx(
        dict(zip(NODES, expected))
    )


def test_absorption_probability_matches_sum_of_matrix_powers(spark, shares):
    direct_probs = np.linspace(0, 0.3, len(shares))
    transitions = 0.7 * shares
    expected = (
        sum(np.linalg.matrix_power(transitions, power) for power in range(6))
        @ direct_probs
    )
    nodes_df = df_from_tuples(
        spark, zip(NODES, direct_probs), node="string", chance="double"
    )
    probabilities_df = graphs.absorption_probability(
        nodes_df, make_edges_df(spark, transitions), 6
    )
    assert by_key(probabilities_df, "node", "chance") == pytest.approx(
        dict(zip(NODES, expected))
    )
