"""Routing of event types to broker topics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# The subscribed topics with the event types routed to each. Nothing is sent to inventory yet.
EVENT_TYPES_BY_TOPIC = {
    "user-events": ("login", "logout", "search", "product_view"),
    "orders": ("add_to_cart", "remove_from_cart", "checkout", "purchase"),
    "payments": ("payment",),
    "inventory": (),
    "notifications": ("review",),
}
TOPICS = tuple(EVENT_TYPES_BY_TOPIC)
EVENT_TYPES = tuple(
    name for event_types in EVENT_TYPES_BY_TOPIC.values() for name in event_types
)


def topic_for(event_type: Column) -> Column:
    """Return the topic for an event type, or null if there is no exact match."""
    return coalesce(
        *[
            when(event_type.isin(*event_types), topic)
            for topic, event_types in EVENT_TYPES_BY_TOPIC.items()
            if event_types
        ]
    )
