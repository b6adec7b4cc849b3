"""Product recommendations based on item-to-item transitions within sessions.

A product's score for a customer is its popularity plus the highest transition probability from any
product the customer has interacted with. No transitions are pruned. Each product has a candidate
list of neighbours ranked by that score, and a global list ranks all products by popularity. A
customer's top products must be among the first unseen entries of their lists, so each scan can stop
early. The result is exact without a cross join between customers and the full catalogue.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, desc, isnull, lit

from tillstream.analytics.sessions import session_sequences
from tillstream.functions.times import as_utc
from tillstream.operators.frames import explode_variants, union_all
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.operators.keyed import top_per_key
from tillstream.operators.sequences import Sequences, previous, running_sum
from tillstream.scratch import materialize, materialize_with_metrics

INTERACTION_TYPES = ("product_view", "add_to_cart", "purchase")

# Edge strength is the edge's share of a product's transitions, shrunk towards 0 by this pseudocount.
_PRIOR_TRANSITIONS = 10
# Scan depth grows by this factor for lists that have not yet yielded enough candidates.
_DEPTH_GROWTH_FACTOR = 16
_ALL_PRODUCTS = "all"


def recommend_products(
    events: DataFrame, train_cutoff: datetime, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` highest-scoring products each customer has not yet interacted with."""
    interactions = events.where(
        col("event_type").isin(*INTERACTION_TYPES)
        & (col("event_time") < as_utc(train_cutoff))
    )
    seen = materialize(interactions.select("customer_id", "product_id").distinct())
    candidates = union_all(
        _generate_candidates(seen, _rank_candidate_lists(interactions, seen), top_n)
    )
    scores = candidates.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    order_by = [desc("score"), "product_id"]
    return top_per_key(scores, ["customer_id"], order_by, top_n, "product_rank").select(
        "customer_id", "product_rank", "product_id", "score"
    )


def _rank_candidate_lists(interactions: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the `score` and 1-based rank (`place`) of each `product_id` in each `list`."""
    customer_counts = Groups.of(seen, ["product_id"])
    neighbour_lists = _build_product_edges(interactions).select(
        _product_list_key(), col("neighbour").alias("product_id"), "strength"
    )
    global_list = customer_counts.totals.withColumns(
        {"list": lit(_ALL_PRODUCTS), "strength": lit(0.0)}
    )
    entries = materialize(union_all([neighbour_lists, global_list]))
    popularity = F.max(ROW_COUNT) / max(customer_counts.all_rows, 1)
    products = Groups.of(entries, ["product_id"], popularity.alias("popularity"))
    negated_score = (-col("strength") - col("popularity")).alias("negated")
    scored = products.join_to(entries.drop(ROW_COUNT)).select(
        "list", "product_id", negated_score
    )
    candidate_lists = Sequences.by_key(
        scored, ["list"], ["negated", "product_id"], is_costly=True
    )
    ranked = candidate_lists.scan(place=running_sum(lit(1))).rows
    return materialize(
        ranked.selectExpr("list", "product_id", "-negated as score", "place")
    )


def _generate_candidates(
    seen: DataFrame, ranked_lists: DataFrame, top_n: int
) -> Iterator[DataFrame]:
    """Scan each customer's lists in growing batches until each yields `top_n` unseen products."""
    global_cursors = seen.select("customer_id", lit(_ALL_PRODUCTS)).distinct()
    cursors = (
        seen.select("customer_id", _product_list_key())
        .union(global_cursors)
        .withColumn("found", lit(0))
    )
    seen_flags = seen.withColumn("is_touched", lit(True))
    min_rank, max_rank = 1, 2 * top_n
    while True:
        cursors, active_count = materialize_with_metrics(cursors, count("*"))
        if min_rank > 1 and not active_count:
            return
        batch = ranked_lists.where(col("place").between(min_rank, max_rank))
        candidates = Groups.of(cursors, ["list"]).join_many(
            cursors, batch, spread_by="customer_id"
        )
        candidates = materialize(
            candidates.join(seen_flags, ["customer_id", "product_id"], "left")
        )
        yield candidates.where(isnull("is_touched"))

        unseen_count = F.max("found") + count_if(isnull("is_touched"))
        cursors = (
            candidates.groupBy("customer_id", "list")
            .agg(unseen_count.alias("found"), F.max("place").alias("reached"))
            .where((col("found") < top_n) & (col("reached") == max_rank))
            .drop("reached")
        )
        min_rank = max_rank + 1
        max_rank = max_rank * _DEPTH_GROWTH_FACTOR


def _product_list_key() -> Column:
    return concat(lit("#"), "product_id").alias("list")


def _build_product_edges(interactions: DataFrame) -> DataFrame:
    """Compute edge `strength` from each product to each `neighbour` adjacent to it in a session."""
    product = col("product_id")
    neighbour = col("neighbour")
    both_directions = [
        {"product_id": product, "neighbour": neighbour},
        {"product_id": neighbour, "neighbour": product},
    ]
    transitions = materialize(
        session_sequences(interactions, product)
        .scan(neighbour=previous(product))
        .rows.where(product != neighbour)
        .select(explode_variants(both_directions))
        .groupBy(product, neighbour)
        .count()
    )
    strength = col("count") / (col("total") + _PRIOR_TRANSITIONS)
    return (
        Groups.of(transitions, ["product_id"], F.sum("count").alias("total"))
        .join_to(transitions)
        .select(product, neighbour, strength.alias("strength"))
    )
