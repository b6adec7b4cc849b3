"""Base class for streaming jobs that each maintain one table."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.sinks.manifest import Batch
from tillstream.sinks.store import Store
from tillstream.sinks.table import Table, TableSpec
from tillstream.sources.records import RecordSource
from tillstream.streaming import runner
from tillstream.streaming.runner import LIVE_TIMING, StreamTiming


@dataclass(frozen=True)
class StreamJob(ABC):
    """Maintains table `name` in `store`. Resumes from its checkpoint if rerun on the same store."""

    source: RecordSource
    store: Store
    pace: StreamTiming = LIVE_TIMING

    name: ClassVar[str]
    spec: ClassVar[TableSpec]
    # Whether state and batch sizes scale with event volume, not just with the time range covered.
    is_bulky: ClassVar[bool] = True

    @abstractmethod
    def start(self) -> StreamingQuery:
        """Start the streaming query without blocking."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def run(self) -> DataFrame:
        """Run the streaming query until it terminates and return the result."""
        runner.run(self.start)
        return self.read()

    @cached_property
    def table(self) -> Table:
        return self.store.table(self.name, self.spec)

    def records(self) -> DataFrame:
        return self.source.stream(self.store.spark)

    def start_with(
        self, stream: DataFrame, sink: Callable[[DataFrame, Batch], None] | None = None
    ) -> StreamingQuery:
        """Start writing `stream` to `sink`. By default, each micro-batch is upserted unchanged."""
        checkpoint = self.store.checkpoint(self.name)
        sink = sink or self.table.upsert
        settings = runner.LARGE_STATE_SETTINGS if self.is_bulky else None
        return runner.start(
            stream, sink, checkpoint, self.pace, settings, self.is_bulky
        )
