"""Plans that publish the exported outbox, standalone or as the first stage of the full pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import serving
from tillstream.jobs.publish import publish_events
from tillstream.operators.decode import decode, to_typed_events
from tillstream.plans.defaults import OUTBOX_AS_OF, open_store
from tillstream.schemas import EVENT_SCHEMA, SALES_TABLES
from tillstream.sinks.store import Store
from tillstream.sinks.topics import FileTopicSink
from tillstream.sources.dataset import Dataset
from tillstream.sources.records import RecordFiles
from tillstream.streaming import runner
from tillstream.streaming.ingest import Ingest


def publish_events_by_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the outbox to one directory per topic and read the messages back as events."""
    messages_df = _publish_outbox(data_dir, open_store(spark, output)).read(spark)
    events_df = to_typed_events(decode(messages_df))
    return events_df.withColumnRenamed("kafka_topic", "topic").select(
        "topic", *EVENT_SCHEMA
    )


def outbox_to_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = OUTBOX_AS_OF,
) -> DataFrame:
    """Publish the outbox, stream it into the sales tables and return the day's sales summary."""
    store = open_store(spark, output)
    ingest = Ingest(
        _publish_outbox(data_dir, store),
        store,
        runner.BACKLOG_TIMING,
        tables=SALES_TABLES,
    )
    runner.run(ingest.start_windows)
    return serving.sales_summary(store, serving.MAX_MINUTES, as_of)


def _publish_outbox(data_dir: str, store: Store) -> RecordFiles:
    topic_sink = FileTopicSink(f"{store.root}/topics")
    outbox_df = Dataset(store.spark, data_dir).outbox()
    publish_events(outbox_df, topic_sink, f"{store.root}/rejected_events")
    return RecordFiles(topic_sink.path)
