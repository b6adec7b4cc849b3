"""Find a table's stale files. The library only lists them for cleanup and never deletes them."""

import json
import posixpath
import time
from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from tillstream.files import FileInfo, HadoopFileSystem
from tillstream.schemas import to_ddl
from tillstream.sinks.id_index import INDEX_DIR
from tillstream.sinks.table import DATA, MANIFESTS, Table

_LINES_PER_FILE = 100_000


def find_stale_folders(table: Table, grace_period: timedelta) -> Iterator[str]:
    """Yield all table folders, of any age, not referenced or modified within `grace_period`.

    These hold expired or replaced rows, failed or superseded writes, and outdated manifests.
    Manifests are yielded oldest first and must be deleted in that order.
    """
    cutoff = time.time() - grace_period.total_seconds()
    candidates, min_version = find_unreferenced_data(table, cutoff)
    candidates += [
        f"{table.path}/{MANIFESTS}/{name}"
        for name in table.files.names(f"{table.path}/{MANIFESTS}")
        if not name.isdigit() or int(name) < min_version
    ]
    for folder in candidates:
        modified_times = [file.modified_at for file in table.files.walk(folder)]
        if modified_times and max(modified_times) <= cutoff:
            yield folder


def find_unreferenced_data(table: Table, since: float) -> tuple[list[str], int]:
    """Return the data folders that no retained version references, and the oldest such version.

    A version is retained if it was current at or after `since`. The returned folders include
    those of writes still in progress.
    """
    write_dirs = [
        f"{DATA}/{name}" for name in table.files.names(f"{table.path}/{DATA}")
    ]
    referenced, version = set(), 0
    for manifest in table.history():
        referenced |= {folder.path for folder in manifest.folders}
        version = manifest.version
        if manifest.committed_at <= since:
            break
    partitioned_dirs = set(map(posixpath.dirname, referenced))
    folders = [
        write_dir for write_dir in write_dirs if write_dir not in partitioned_dirs
    ]
    for write_dir in partitioned_dirs.intersection(write_dirs):
        names = table.files.names(f"{table.path}/{write_dir}")
        folders += [f"{write_dir}/{name}" for name in names if "=" in name]
    return [
        f"{table.path}/{path}" for path in sorted(folders) if path not in referenced
    ], version


def list_data_files(table: Table, folders: Iterable[str]) -> list[str]:
    """List the Parquet data files under `folders`, including incomplete ones but not indexes."""
    paths = (file.path for folder in folders for file in table.files.walk(folder))
    return [
        path
        for path in paths
        if path.endswith(".parquet") and f"/{INDEX_DIR}/" not in path
    ]


def read_files(table: Table, paths: Iterable[str]) -> DataFrame:
    """Read paths returned by `list_data_files`, skipping corrupt or missing files."""
    reader = table.spark.read.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
    return reader.schema(to_ddl(table.spec.columns)).parquet(*paths)


def file_key(path: Column) -> Column:
    """Return a `file` key of parent folder and file name, unique regardless of the path prefix."""
    return substring_index(path, "/", -2).alias("file")


def write_file_list(
    spark: SparkSession, parent: str, files: Iterable[tuple[str, FileInfo]]
) -> DataFrame:
    """Write (table name, file) pairs as JSON Lines to a new folder in `parent`; read them back."""
    fs = HadoopFileSystem(spark, parent)
    output_dir = fs.new_draft(parent).path
    fs.make_folder(output_dir)
    entries = (
        {"table_name": name, "path": file.path, "bytes": file.size}
        for name, file in files
    )
    for part_number in count():
        lines = "".join(
            f"{json.dumps(entry)}\n" for entry in islice(entries, _LINES_PER_FILE)
        )
        if not lines:
            break
        fs.write_bytes(f"{output_dir}/part-{part_number:05d}.json", lines.encode())
    fs.write_bytes(f"{output_dir}/_SUCCESS", b"")
    return spark.read.schema("table_name string, path string, bytes bigint").json(
        output_dir
    )
