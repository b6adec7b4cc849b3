"""Connected components of a near-duplicate graph.

These graphs consist of dense clusters, which a task-local union-find flattens in one pass. Only
nodes that appear in multiple tasks then need to be reconciled.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from tillstream.llm.tasks import Batches, Columns, map_batches, numbers
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.scratch import materialize, materialize_with_metrics

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def build_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Return a spanning forest that links each `node` to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    has_parent = roots != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}


def component_roots(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its root, the smallest node in its component, as `parent`.

    Each iteration runs union-find on partitions of at most about `links_per_task` edges, merging
    each node's parents, then applies pointer jumping to halve all paths. Graphs of any size are
    distributed across all cores, and a component never has to fit in a single task.
    """
    edges, n_edges = materialize_with_metrics(
        edges.select("node", "parent"), count("*")
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while n_edges:
        partitioned = edges.repartition(
            max(n_edges // links_per_task + 1, parallelism), "node"
        )
        edges, n_edges = materialize_with_metrics(
            map_batches(partitioned, _flatten_to_stars, EDGE_SCHEMA), count("*")
        )
        junctions, max_children, n_unresolved = materialize_with_metrics(
            _find_junctions(edges), F.max(ROW_COUNT), count("above")
        )
        if not n_unresolved:
            break
        with_grandparents = Groups(
            ["parent"], junctions, n_edges, max_children
        ).join_to(edges)
        edges = with_grandparents.select(
            "node", coalesce("above", "parent").alias("parent")
        )
    return edges


def with_component_minimum(
    nodes: DataFrame,
    edges: DataFrame,
    column: str,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Replace `column` for each distinct `node` with its minimum over the node's component."""
    roots = component_roots(edges, links_per_task)
    members = roots.unionByName(roots.selectExpr("parent as node", "parent").distinct())
    values = members.join(nodes.select("node", column), "node")
    components = Groups.of(values, ["parent"], F.min(column).alias("minimum"))
    minima = components.join_to(roots).select("node", "minimum")
    minima = minima.unionByName(
        components.totals.selectExpr("parent as node", "minimum")
    )
    joined = nodes.join(minima, "node", "left")
    return materialize(
        joined.withColumn(column, coalesce("minimum", column)).drop("minimum")
    )


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Return nodes that have children or multiple parents, with their smallest parent as `above`.

    If `above` is null for all of them, every component is a star centered on its smallest node.
    """
    as_parent = edges.select("parent", lit(None).cast("long").alias("above"))
    as_child = edges.selectExpr("node as parent", "parent as above")
    nodes = as_parent.union(as_child).groupBy("parent")
    nodes = nodes.agg(
        count_if(isnull("above")).alias(ROW_COUNT),
        count("above").alias("parents"),
        F.min("above").alias("above"),
    )
    return nodes.where((col(ROW_COUNT) > 0) | (col("parents") > 1)).drop("parents")


def _flatten_to_stars(batches: Batches) -> Iterator[Columns]:
    if buffered := list(batches):
        endpoints = (
            [numbers(batch[name]) for batch in buffered] for name in ("node", "parent")
        )
        yield build_star_edges(*map(np.concatenate, endpoints))
