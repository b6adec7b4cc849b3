"""Fault injection for streaming tests."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tillstream.streaming import runner


@contextmanager
def crash_after_writing() -> Iterator[None]:
    """Fail streams after a micro-batch is written but before it is committed, forcing a replay."""

    def write_and_fail(sink, batch_df, batch):
        sink(batch_df, batch)
        raise RuntimeError("planned crash")

    with _patch_sinks(write_and_fail):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            yield


def evict_cached_batches() -> AbstractContextManager:
    """Unpersist each micro-batch before it is written, so that every action recomputes it."""
    return _patch_sinks(
        lambda sink, batch_df, batch: sink(batch_df.unpersist(blocking=True), batch)
    )


def _patch_sinks(wrapper: Callable) -> AbstractContextManager:
    original_start = runner.start

    def patched_start(stream, sink, *args, **kwargs):
        return original_start(stream, partial(wrapper, sink), *args, **kwargs)

    return patch.object(runner, "start", patched_start)
