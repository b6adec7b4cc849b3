"""Graph analytics on transitions between product pages: PageRank and purchase probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, struct, when, zeroifnull

from tillstream.analytics.sessions import session_sequences
from tillstream.functions.events import is_purchase, is_view
from tillstream.operators.graphs import absorption_probability, page_rank
from tillstream.operators.groups import Groups
from tillstream.operators.sequences import following, running_sum
from tillstream.scratch import materialize


def navigation_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of viewed products, using consecutive views in a session as edges."""
    source, target = col("source"), col("target")
    views = session_sequences(
        events.where(is_view()), col("product_id").alias("source")
    )
    transitions = materialize(
        views.scan(target=following(source)).rows.groupBy(source, target).count()
    )
    is_edge = source != target
    pages = Groups.of(
        transitions, ["source"], F.sum(when(is_edge, col("count"))).alias("move_count")
    )
    edges = transitions.where(is_edge)
    scores = page_rank(
        pages.totals.select(source.alias("node")),
        _transition_probabilities(edges, pages),
        iterations,
    )
    in_weights = edges.groupBy(target.alias("node")).agg(F.sum("count").alias("weight"))
    return scores.join(in_weights, "node", "left").select(
        col("node").alias("product_id"),
        "score",
        zeroifnull("weight").alias("in_weight"),
    )


def purchase_reach(events: DataFrame, steps: int = 15) -> DataFrame:
    """Compute the probability of a purchase within `steps` transitions from each product page.

    Only views before a session's first purchase are used. Each transitions to the next page, a
    purchase or an exit.
    """
    page = when(is_view(), col("product_id")).alias("source")
    clickstream = session_sequences(
        events.where(is_view() | is_purchase()),
        page,
        is_purchase().alias("is_purchase"),
    ).scan(
        purchases=running_sum(col("is_purchase").cast("int")),
        next=following(struct(col("source").alias("target"), "is_purchase")),
    )
    transitions = materialize(
        clickstream.rows.where("purchases = 0")
        .select("source", "next.*")
        .groupBy("source", "target", "is_purchase")
        .count()
    )
    purchase_count = zeroifnull(F.sum(when(col("is_purchase"), col("count"))))
    pages = Groups.of(
        transitions,
        ["source"],
        F.sum("count").alias("move_count"),
        (purchase_count / F.sum("count")).alias("direct_probability"),
    )
    direct_probs = pages.totals.selectExpr(
        "source as node", "direct_probability as chance"
    )
    reach_probs = absorption_probability(
        direct_probs,
        _transition_probabilities(transitions.where(isnotnull("target")), pages),
        steps,
    )
    return pages.totals.join(reach_probs, col("source") == col("node")).select(
        col("source").alias("product_id"),
        "move_count",
        "direct_probability",
        least("chance", lit(1.0)).alias("reach_probability"),
    )


def _transition_probabilities(transitions: DataFrame, pages: Groups) -> DataFrame:
    """Compute each transition's `share`: its count divided by its source's `move_count`."""
    probability = (col("count") / col("move_count")).alias("share")
    return materialize(
        pages.join_to(transitions).select("source", "target", probability)
    )
