"""Event ID index for the log's large folders, hash-bucketed so that small batches read few IDs.

Folders are immutable, so each index is built once, on first use. It is stored inside its folder,
hidden from readers of the log, and is removed along with the folder.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from tillstream.files import HadoopFileSystem
from tillstream.sinks.manifest import Folder
from tillstream.sinks.table import DATA

INDEX_DIR = "_ids"
# Bytes of folder data per index bucket, roughly 100,000 IDs.
BUCKET_BYTES = 8 * 2**20

_MAX_BUCKETS = 2**16


class IdIndex:
    """Per-folder event ID indexes for the log at `path`."""

    def __init__(self, spark: SparkSession, fs: HadoopFileSystem, path: str):
        self._spark = spark
        self._files = fs
        self._path = path
        self._buckets: dict[Folder, set[str]] = {}

    def ids_near(self, events: DataFrame, folders: Collection[Folder]) -> DataFrame:
        """Return candidate `event_id`s from `folders`: a superset of those also in `events`."""
        indexed_folders = [
            folder for folder in folders if _get_bucket_count(folder) > 1
        ]
        self._buckets = {
            folder: self._buckets.get(folder) or self._open(folder)
            for folder in indexed_folders
        }
        paths = [folder.path for folder in folders if folder not in self._buckets]
        if indexed_folders:
            bucket_ids = [
                row[0]
                for row in events.select(_bucket_id(_MAX_BUCKETS)).distinct().collect()
            ]
            for folder, existing_names in self._buckets.items():
                names = {
                    f"bucket={bucket % _get_bucket_count(folder)}"
                    for bucket in bucket_ids
                }
                paths += [
                    f"{folder.path}/{INDEX_DIR}/{name}"
                    for name in names & existing_names
                ]
        return self._read(paths)

    def _open(self, folder: Folder) -> set[str]:
        """Return a folder's bucket names. A missing index is built and published atomically."""
        index_path = f"{self._path}/{folder.path}/{INDEX_DIR}"
        if not self._files.exists(index_path):
            staging_dir = self._files.new_draft(f"{self._path}/{DATA}")
            ids_df = self._read([folder.path]).withColumn(
                "bucket", _bucket_id(_get_bucket_count(folder))
            )
            ids_df.hint("rebalance", "bucket").write.parquet(
                staging_dir.path, partitionBy="bucket"
            )
            self._files.move(staging_dir.path, index_path)
        return set(self._files.names(index_path))

    def _read(self, paths: Collection[str]) -> DataFrame:
        reader = self._spark.read.schema("event_id string").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*sorted(f"{self._path}/{path}" for path in paths))


def _get_bucket_count(folder: Folder) -> int:
    """Return a power-of-two count, so bucket IDs for `_MAX_BUCKETS` map onto it by modulo."""
    return min(1 << (folder.size // (2 * BUCKET_BYTES)).bit_length(), _MAX_BUCKETS)


def _bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64("event_id"), num_buckets)
