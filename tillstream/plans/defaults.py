"""Default timestamps, sources and output locations for plans."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillstream.scratch import new_scratch_path
from tillstream.sinks.store import Store
from tillstream.sources.dataset import Dataset, TableSource

# Snapshot time of the exported tables.
AS_OF = datetime(2025, 6, 9, tzinfo=timezone.utc)
# End of the hour covered by the exported outbox.
OUTBOX_AS_OF = datetime(2025, 6, 9, 4, tzinfo=timezone.utc)
# Broker timestamp at which the restart simulation stops its stream.
RESTART_AT = datetime(2025, 6, 9, 0, 20, 30, tzinfo=timezone.utc)
# Write-time cutoffs for the load simulations: the end of history and the start of recent rows.
HISTORY_BEFORE = datetime(2025, 6, 8, 23, 38, tzinfo=timezone.utc)
RECENT_SINCE = datetime(2025, 6, 8, 23, tzinfo=timezone.utc)
# IDs of customers who requested erasure from the exported event log.
ERASURE_REQUESTS = ("CUST-70007",)
# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
LEARN_BEFORE = datetime(2025, 6, 2, tzinfo=timezone.utc)
FORECAST_FROM = datetime(2025, 6, 1, tzinfo=timezone.utc)


def open_tables(spark: SparkSession, data_dir: str) -> TableSource:
    """Open the event log and window tables in `data_dir`: a store as of now, or an export at `AS_OF`."""
    if Store.exists(spark, data_dir):
        return Store(spark, data_dir)
    return Dataset(spark, data_dir, AS_OF)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full event log from a store or an export."""
    return open_tables(spark, data_dir).events()


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at `output`, defaulting to a new, empty one in scratch space."""
    return Store(spark, output or new_scratch_path(spark, "store"))
