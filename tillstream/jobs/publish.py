"""Producer job: validate events, route them by type and publish them as JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.functions.payloads import encode_event
from tillstream.functions.routing import topic_for
from tillstream.functions.rules import is_valid, publish_rejection_reasons
from tillstream.sinks.topics import TopicSink


def to_messages(events: DataFrame) -> DataFrame:
    """Convert each event to a message with a `topic` and a JSON `payload`."""
    return events.select(
        topic_for(col("event_type")).alias("topic"), encode_event().alias("payload")
    )


def publish_events(events: DataFrame, sink: TopicSink, rejected_path: str) -> None:
    """Publish valid, routable events and append the rest, with `reasons`, to a Parquet table.

    Rows are not deduplicated, and no shuffle is performed.
    """
    validated_df = events.withColumn("reasons", publish_rejection_reasons())
    validated_df.where(~is_valid()).write.mode("append").parquet(rejected_path)
    sink.send(to_messages(validated_df.where(is_valid())))
