"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.files import HadoopFileSystem
from tillstream.scratch import new_unscoped_path

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, Sequence]

_SLICE_BYTES = 2 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each partition. It must yield the `carry` columns, then those in `schema`.

    The `carry` columns keep their types from `df`.
    """
    _ship_library(df.sparkSession.sparkContext)
    output_schema = StructType(
        [df.schema[name] for name in carry] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def make_text_udf(
    func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one number of `return_type` for each non-null text."""
    _ship_library(SparkSession.active().sparkContext)

    def apply(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([func(batch["text"]) for batch in batches]))

    # Marked nondeterministic only to stop Catalyst evaluating it for both a filter and the output.
    return arrow_udf(apply, return_type).asNondeterministic()


def sum_arrays(
    df: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Sum the fixed-`shape` arrays from `func` across all partitions, collecting only the total."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(func(batches), np.zeros(shape, dtype)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield {"cell": nonzero_indices, "total": total[nonzero_indices]}

    total_type = "long" if dtype is np.int64 else "double"
    partial_sums = map_batches(df, sum_partition, f"cell long, total {total_type}")
    sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(shape, dtype)
    result.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return result


def rebatch_by_text_size(batches: Batches, column: str = "text") -> Batches:
    """Split batches into slices of about 2 MB of text. A single text is never split."""
    for batch in batches:
        for start, end in chunks(
            numbers(pc.binary_length(batch[column])), _SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch so that no group spans two batches. Rows must be sorted by non-null `keys`."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = np.flatnonzero(change_mask(*pending.select(keys).columns))[
            -1
        ]
        if last_group_start:
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending


def chunks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose total size is at most `limit` plus one item."""
    starts = np.flatnonzero(
        change_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def change_mask(*columns: np.ndarray | pa.Array) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first is always flagged."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        if isinstance(column, np.ndarray):
            changed[1:] |= column[1:] != column[:-1]
        else:
            changed[1:] |= numbers(pc.not_equal(column[1:], column[:-1]))
    return changed


def numbers(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `lengths[i]` consecutive integers starting at `starts[i]`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_string_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of an array of non-null strings."""
    binary = array.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and byte `offsets` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    spark = SparkSession.active()
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_source_files(resources.files(package), package):
            archive.writestr(path, source)
    path = f"{new_unscoped_path(spark, package)}.zip"
    HadoopFileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    context.addPyFile(path)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
