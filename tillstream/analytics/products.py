"""Sales and product reports over the event log. Each purchase event is one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from tillstream.functions import money
from tillstream.functions.events import is_purchase
from tillstream.functions.times import utc_date
from tillstream.operators.keyed import top_per_key
from tillstream.operators.pairs import find_frequent_pairs
from tillstream.operators.sequences import Sequences, following, previous, running_sum
from tillstream.schemas import LOG_ORDER
from tillstream.scratch import materialize

CUBE_DIMENSIONS = ("category", "country", "device", "payment_method")

# Maps a cart line's last event type to its outcome.
CART_OUTCOMES = {
    "purchase": "bought",
    "remove_from_cart": "removed",
    "add_to_cart": "abandoned",
}


def sales_cube(events: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue over a cube of the four dimensions; null means all.

    Orders are pre-aggregated by buyer and dimensions, so the cube expands fewer rows.
    """
    return (
        events.where(is_purchase())
        .groupBy(*CUBE_DIMENSIONS, "customer_id")
        .agg(count("*").alias("orders"), F.sum(money.line_value()).alias("revenue"))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.sum("orders").alias("order_count"),
            count_distinct("customer_id").alias("buyer_count"),
            money.total("revenue").alias("total_revenue"),
        )
        .withColumn(
            "avg_order_value",
            money.mean_in_cents(col("total_revenue"), col("order_count")),
        )
    )


def daily_bestsellers(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue for each day and category."""
    sales = (
        events.where(is_purchase())
        .groupBy(utc_date("event_time").alias("sale_day"), "category", "product_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            money.total(money.line_value()).alias("total_revenue"),
        )
    )
    keys = ["sale_day", "category"]
    order_by = [desc("total_revenue"), "product_id"]
    return top_per_key(sales, keys, order_by, top_n, "product_rank").select(
        *keys, "product_rank", "product_id", "order_count", "units", "total_revenue"
    )


def revenue_pareto(events: DataFrame) -> DataFrame:
    """Rank all products with positive revenue, adding cumulative revenue and cumulative share."""
    revenue = col("total_revenue")
    products = (
        events.where(is_purchase())
        .groupBy("product_id")
        .agg(money.total(money.line_value()).alias("total_revenue"))
        .where(revenue > 0)
    )
    ranking = Sequences.whole(
        products.withColumn("negated", -revenue), ["negated", "product_id"]
    )
    grand_total = ranking.rows.agg(F.sum(revenue).cast("double")).scalar()
    ranked = ranking.scan(
        product_rank=running_sum(lit(1)), running_revenue=running_sum(revenue)
    )
    return ranked.rows.select(
        "product_id",
        "product_rank",
        revenue,
        "running_revenue",
        (col("running_revenue").cast("double") / grand_total).alias("running_share"),
    )


def bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs bought together in at least two sessions, with confidence and lift."""
    basket_items = materialize(
        events.where(is_purchase())
        .select(col("session_id").alias("group"), col("product_id").alias("item"))
        .distinct()
    )
    total_baskets = basket_items.agg(count_distinct("group")).scalar()
    count_ab = col("shared")
    count_a = col("groups_a")
    count_b = col("groups_b")
    return find_frequent_pairs(basket_items).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        count_ab.alias("basket_count"),
        (count_ab / count_a).alias("confidence_a_to_b"),
        (count_ab / count_b).alias("confidence_b_to_a"),
        (
            count_ab.cast("double") * total_baskets / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Count the sessions that added each product to the cart, then bought, removed or abandoned it."""
    event_type = col("event_type")
    cart_lines = (
        events.where(event_type.isin(*CART_OUTCOMES))
        .groupBy("session_id", "product_id")
        .agg(
            bool_or(event_type == "add_to_cart").alias("was_added"),
            F.max(struct(*LOG_ORDER, event_type, "price", "quantity")).alias("last"),
        )
        .where("was_added")
        .select("product_id", "last.*")
    )
    is_abandoned = event_type == "add_to_cart"
    return cart_lines.groupBy("product_id").agg(
        count("*").alias("carted_sessions"),
        *[
            count_if(event_type == last_type).alias(f"{outcome}_sessions")
            for last_type, outcome in CART_OUTCOMES.items()
        ],
        (count_if(is_abandoned) / count("*")).alias("abandonment_rate"),
        money.total(when(is_abandoned, money.line_value())).alias("abandoned_value"),
    )


def price_history(events: DataFrame) -> DataFrame:
    """Derive each product's constant-price periods from its events, with units sold per period."""
    price = col("price")
    units = when(is_purchase(), col("quantity")).otherwise(0).alias("units")
    price_events = events.select("product_id", *LOG_ORDER, price, units)
    starts_period = ~price.eqNullSafe(col("price_before"))
    periods = (
        Sequences.by_key(price_events, ["product_id"], LOG_ORDER)
        .scan(price_before=previous(price), next_time=following(col("event_time")))
        .scan(period_no=running_sum(starts_period.cast("int")))
    )
    has_ended = count("next_time") == count("*")
    return periods.rows.groupBy("product_id", "period_no", price).agg(
        F.min("event_time").alias("valid_from"),
        when(has_ended, F.max("next_time")).alias("valid_to"),
        count("*").alias("event_count"),
        F.sum("units").alias("units_sold"),
    )
