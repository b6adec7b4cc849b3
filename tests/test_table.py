"""Tests for table upserts, compaction and retention, including failed and concurrent jobs."""

import shutil
import time
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.compare import by_key, physical_plan, sorted_tuples
from tests.rows import at, df_from_tuples
from tillstream.functions.times import DAY, MICROSECOND, WEEK
from tillstream.sinks import table as table_module
from tillstream.sinks.leftovers import find_stale_folders
from tillstream.sinks.table import Table, TableSpec

SPEC = TableSpec(
    {"time": "timestamp", "name": "string", "units": "int"},
    keys=("time", "name"),
    time_column="time",
    removed_when="units <= 0",
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SPEC)


@pytest.fixture
def rows(spark):
    return lambda *rows: df_from_tuples(spark, rows, **SPEC.columns)


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, table.spec)


def test_upsert_inserts_updates_deletes_and_preserves_unmatched_rows(table, rows):
    table.upsert(rows((at(), "kept", 1), (at(), "replaced", 9), (at(), "removed", 1)))
    table.upsert(rows((at(), "new", 3), (at(), "replaced", 2), (at(), "removed", 0)))
    expected = [(at(), "kept", 1), (at(), "new", 3), (at(), "replaced", 2)]
    assert sorted_tuples(reopen_table(table).read()) == expected


def test_empty_upsert_is_noop(table, rows):
    assert table.upsert(rows()) is None
    assert table.manifest().version == 0
    assert not list(Path(table.path).rglob("*.parquet"))
    assert (table.read().columns, table.read().count()) == (list(SPEC.columns), 0)


@pytest.mark.parametrize("change", [Table.upsert, Table.replace])
def test_failed_write_leaves_table_unchanged(table, rows, change):
    table.upsert(rows((at(), "a", 1)))
    failing_df = rows((at(), "a", 2), (at(), "b", 0)).withColumn(
        "units", expr("8 div units")
    )
    with pytest.raises(PySparkException):
        change(table, failing_df)
    assert sorted_tuples(reopen_table(table).read()) == [(at(), "a", 1)]


def test_reads_have_snapshot_isolation(table, rows):
    table.upsert(rows((at(), "a", 1)))
    snapshot_df = table.read()
    table.replace(rows((at(), "b", 2)))
    assert sorted_tuples(snapshot_df) == [(at(), "a", 1)]
    assert sorted_tuples(table.read()) == [(at(), "b", 2)]


def test_compaction_preserves_rows_and_eliminates_shuffle_on_read(table, rows):
    year_one_timestamp = datetime(1, 1, 2, tzinfo=timezone.utc)
    table.replace(rows((at(), "a", 1), (at(), "b", 1), (at(days=9), "c", 1)))
    table.upsert(rows((at(), "a", 2), (at(), "b", 0), (year_one_timestamp, "d", 1)))
    rows_before = sorted_tuples(table.read())
    assert "Exchange" in physical_plan(table.read())

    table.compact()
    assert sorted_tuples(table.read()) == rows_before
    assert "Exchange" not in physical_plan(table.read())
    version = table.manifest().version
    table.compact()
    assert table.manifest().version == version


def test_last_commit_wins_for_concurrent_upserts(table, rows):
    commit_staged = table.stage(rows((at(), "a", 1), (at(), "b", 1)))
    reopen_table(table).upsert(rows((at(), "a", 2), (at(), "c", 2)))
    reopen_table(table).compact()
    assert sorted_tuples(table.read()) == [(at(), "a", 2), (at(), "c", 2)]

    commit_staged()
    expected = [(at(), "a", 1), (at(), "b", 1), (at(), "c", 2)]
    assert sorted_tuples(table.read()) == expected
    table.compact()
    assert sorted_tuples(table.read()) == expected


def test_read_after_small_upsert_shuffles_only_upserted_keys(
    spark, table, rows, monkeypatch
):
    table.replace(rows(*[(at(), f"name {i}", 1) for i in range(5000)]))
    monkeypatch.setattr(
        table_module, "SMALL_FOLDER_BYTES", table.manifest().folders[0].size
    )
    table.upsert(rows((at(), "name 1", 7), (at(), "name 2", 0), (at(), "new", 7)))
    assert by_key(table.read().groupBy("units").count(), "units", "count") == {
        1: 4998,
        7: 2,
    }
    assert "LeftAnti" in physical_plan(table.read())


@pytest.mark.parametrize(
    "layout", [{}, {"time_column": None, "buckets": 8}], ids=["day", "hash"]
)
def test_key_lookup_prunes_partitions(spark, tmp_path, rows, layout):
    table = Table(spark, str(tmp_path), replace(SPEC, never_forgets=True, **layout))
    table.upsert(rows(*[(at(days=day), "a", day) for day in range(20)]))
    table.compact()
    matched_df = table.last_writes(rows((at(), "a", 9), (at(days=19), "a", 9)))
    assert sorted_tuples(matched_df) == [(at(), "a", 0), (at(days=19), "a", 19)]
    assert len(matched_df.inputFiles()) <= 2 < len(table.manifest().folders)


def test_all_stale_folders_are_found_and_safe_to_delete(table, rows):
    for units in (1, 2):
        table.upsert(rows((at(), "a", units), (at(days=1), "a", units)))
        table.compact()
    stale_writer = reopen_table(table)
    stale_writer.manifest()
    table.stage(rows((at(), "abandoned", 1)))
    table.drop_before(at(days=1))
    table.upsert(rows((at(days=2), "b", 1)))
    assert not list(find_stale_folders(table, DAY))

    with patch("time.time", return_value=time.time() + 40 * DAY.total_seconds()):
        stale_folders = list(find_stale_folders(table, DAY))
    for folder in stale_folders:
        shutil.rmtree(folder)
    assert not list(find_stale_folders(table, 0 * DAY))
    assert len(list(Path(table.path).rglob("*.parquet"))) == 2
    assert len(list(Path(table.path).rglob("manifest.json"))) == 1

    stale_writer.upsert(rows((at(days=2), "b", 5)))
    assert sorted_tuples(reopen_table(table).read()) == [
        (at(days=1), "a", 2),
        (at(days=2), "b", 5),
    ]


def test_time_range_read_prunes_partitions(table, rows):
    table.replace(rows(*[(at(days=day), "a", 1) for day in range(5)]))
    filtered_df = table.read(since=at(days=3), before=at(days=4))
    assert sorted_tuples(filtered_df) == [(at(days=3), "a", 1)]
    assert len(filtered_df.inputFiles()) == 1


def test_batches_are_compacted_without_rewriting_large_folders(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LOOSE_BATCHES", 3)
    monkeypatch.setattr(table_module, "SMALL_FOLDER_BYTES", 1)
    table.replace(rows((at(), "kept", 1), (at(), "removed", 1)))
    [large_folder] = table.manifest().folders
    for change in [(at(), "a", 1), (at(), "removed", 0), (at(), "a", 2)]:
        table.upsert(rows(change))
    assert [folder == large_folder for folder in table.manifest().folders] == [
        True,
        False,
    ]
    assert sorted_tuples(table.read()) == [(at(), "a", 2), (at(), "kept", 1)]


@pytest.mark.parametrize("period", [DAY, WEEK])
def test_retention_removes_rows_strictly_before_cutoff(spark, tmp_path, rows, period):
    table = Table(spark, str(tmp_path), replace(SPEC, period=period))
    cutoff = at(minutes=30, days=10)
    timestamps = [at(), cutoff - MICROSECOND, cutoff, at(days=20)]
    table.replace(rows(*[(ts, "a", 1) for ts in timestamps]))
    table.upsert(rows((at(), "a", 2), (cutoff, "a", 2)))
    [unaffected_file] = table.read(since=at(days=20)).inputFiles()

    assert table.drop_before(cutoff) == 2
    assert sorted_tuples(table.read()) == [(cutoff, "a", 2), (at(days=20), "a", 1)]
    assert unaffected_file in table.read().inputFiles()
    assert table.drop_before(cutoff) == 0
