"""Graph algorithms implemented as iterative joins and aggregations.

Neighbours are aggregated, never collected, so the cost of a high-degree node is linear in its edges.
Checkpoints in shared storage truncate lineage, so losing an executor recomputes at most a few steps.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillstream.operators.frames import explode_variants
from tillstream.operators.groups import ROW_COUNT, Groups, get_hot_key_threshold
from tillstream.scratch import cached, materialize, materialize_with_metrics
from tillstream.session import get_shuffle_partitions

_CHECKPOINT_INTERVAL = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of undirected (`source`, `target`) edges with one node of its `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the minimum hash, using a new salt per iteration. The graph shrinks by a constant
    fraction per iteration, even for a path graph, and fully contracted components drop out.
    """
    source, target = col("source"), col("target")
    canonical_edge = [
        least(source, target).alias("source"),
        greatest(source, target).alias("target"),
    ]

    def normalise_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
        distinct_edges = (
            pairs.where(source != target).select(*canonical_edge).distinct()
        )
        return materialize_with_metrics(distinct_edges, count("*"))

    edges, edge_count = normalise_edges(edges)
    merge_history: list[Groups] = []
    while edge_count or not merge_history:
        merges = _min_hash_neighbours(edges, salt=len(merge_history))
        merge_history.append(merges)
        contracted = _relabel(_relabel(edges, "source", merges), "target", merges)
        edges, edge_count = normalise_edges(contracted)

    # Replay the merges in reverse so each node inherits the label of the node it merged into.
    labels = merge_history.pop().totals.select("node", "component")
    for merges in reversed(merge_history):
        parent_labels = merges.totals.select("node", ROW_COUNT).join(
            labels, "node", "left"
        )
        parent_labels = parent_labels.withColumn(
            "component", coalesce("component", "node")
        )
        merged = merges.totals.select("node", "component")
        labels = materialize(
            _relabel(merged, "component", replace(merges, totals=parent_labels))
        )
    return labels


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank `score` of each `node` (a string ID) after a fixed number of iterations.

    `links` holds the transition probability (`share`) from `source` to `target`. Dangling nodes
    distribute their score uniformly. To avoid a global sum per iteration, a virtual node receives
    a copy of their incoming contributions and links to every node.
    """
    virtual_node = lit("pool")

    def prefix_id(name: str) -> Column:
        return concat(lit("#"), name)

    uniform_share = lit(1 / max(nodes.count(), 1)).alias("share")
    edges = links.select(
        prefix_id("source").alias("sender"), prefix_id("target").alias("node"), "share"
    )
    edges = edges.union(nodes.select(virtual_node, prefix_id("node"), uniform_share))
    dangling_nodes = nodes.subtract(links.select("source")).select(
        prefix_id("node").alias("node")
    )
    virtual_in_edges = edges.join(
        materialize(dangling_nodes), "node", "left_semi"
    ).withColumn("node", virtual_node)
    edges = materialize(edges.unionByName(virtual_in_edges))

    virtual_out_edges = edges.where(col("sender") == virtual_node).groupBy("node")
    scores = _propagate(
        virtual_out_edges.agg(
            F.sum("share").alias("value"), ((1 - damping) * F.sum("share")).alias("own")
        ),
        edges.withColumn("share", damping * col("share")),
        iterations,
    )
    return scores.where(col("node") != virtual_node).selectExpr(
        "substr(node, 2) node", "value score"
    )


def absorption_probability(
    one_step_probs: DataFrame, transitions: DataFrame, steps: int
) -> DataFrame:
    """Return the probability that a random walk from each `node` is absorbed within `steps` steps.

    The result is in `chance`. `one_step_probs` holds each node's one-step absorption probability
    (`chance`), and `transitions` the transition probability (`share`) from `source` to `target`.
    """
    return _propagate(
        one_step_probs.selectExpr("node", "chance as value", "chance as own"),
        transitions.selectExpr("target as sender", "source as node", "share"),
        steps - 1,
    ).withColumnRenamed("value", "chance")


def _propagate(nodes: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Iteratively set each node's `value` to `own` plus the `share`-weighted sum of sender values.

    Edges are cached partitioned and sorted, so they are not reshuffled at each step. The edges of
    a high-degree node are split into blocks, and its value is replicated to each block.
    """
    spark = edges.sparkSession
    senders = Groups.of(edges, ["sender"])
    block_size = get_hot_key_threshold(spark)
    num_blocks = ceil(col(ROW_COUNT) / block_size).alias("blocks")
    num_partitions = min(
        senders.all_rows // block_size + 1, get_shuffle_partitions(spark)
    )
    nodes = materialize(
        nodes.join(
            senders.totals.select(col("sender").alias("node"), num_blocks),
            "node",
            "left",
        )
    )
    edges = (
        senders.join_to(edges)
        .select(
            "sender",
            (pmod(xxhash64("node"), num_blocks) + 1).alias("block"),
            "node",
            "share",
        )
        .repartition(num_partitions, "sender", "block")
        .sortWithinPartitions("sender", "block")
    )
    values = nodes
    base_values = nodes.selectExpr("node", "own as value", "blocks")
    aggregates = [F.sum("value").alias("value"), F.max("blocks").alias("blocks")]
    with cached(edges):
        for steps_left in reversed(range(steps)):
            messages = values.selectExpr(
                "node sender", "value", "explode(sequence(1, blocks)) block"
            )
            joined = edges.join(messages, ["sender", "block"])
            contributions = base_values.union(
                joined.selectExpr("node", "share * value", "null")
            )
            values = contributions.groupBy("node").agg(*aggregates)
            if steps_left % _CHECKPOINT_INTERVAL == 0:
                values = materialize(values)
    return values.select("node", "value")


def _min_hash_neighbours(edges: DataFrame, salt: int) -> Groups:
    """Set each node's `component` to the minimum-hash node among itself and its neighbours."""
    source, target = col("source"), col("target")
    both_directions = explode_variants(
        [{"node": source, "other": target}, {"node": target, "other": source}]
    )
    candidates = [
        struct(xxhash64(name, lit(salt)).alias("hash"), col(name).alias("id"))
        for name in ("node", "other")
    ]
    min_hash_node = F.min(least(*candidates))["id"]
    return Groups.of(
        edges.select(both_directions), ["node"], min_hash_node.alias("component")
    )


def _relabel(df: DataFrame, node_col: str, labels: Groups) -> DataFrame:
    """Replace each node ID in `node_col` with its `component` label."""
    renamed = labels.totals.selectExpr(
        f"node as {node_col}", "component as _label", ROW_COUNT
    )
    relabelled = replace(labels, totals=renamed, keys=[node_col]).join_to(df)
    return relabelled.withColumn(node_col, col("_label")).select(*df.columns)
