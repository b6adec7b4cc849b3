"""Predicates on event columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_purchase() -> Column:
    """Return whether the event is a purchase. Each purchase event represents one order."""
    return col("event_type") == "purchase"


def is_view() -> Column:
    return col("event_type") == "product_view"


def is_anonymous() -> Column:
    """Return whether the customer ID identifies a browser whose user has not signed in."""
    return col("customer_id").startswith("ANON-")
