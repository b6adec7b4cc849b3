"""Process customer erasure requests against the event log."""

import time
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    octet_length,
    unix_date,
)

from tillstream.functions.text import ascii_lower
from tillstream.functions.times import utc_date
from tillstream.operators.frames import union_all
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.schemas import EVENTS_TABLE
from tillstream.scratch import materialize, materialize_with_metrics
from tillstream.sinks.event_log import EventLog
from tillstream.sinks.leftovers import (
    list_data_files,
    read_files,
    find_unreferenced_data,
)
from tillstream.sinks.manifest import until_committed
from tillstream.sinks.store import RELEASED, Store

MAX_BROADCAST_BYTES = 16 * 2**20

_ANONYMOUS_PREFIX = "anon-"
_ROW_BYTES = 48


class ErasureResult(NamedTuple):
    """The result of an erasure run.

    days: counts of `named_rows` and `linked_rows` deleted from the log per `event_day`.
    files: the `path` and `bytes` of each file that still contains an erased row. The log no longer
        references these files, and the erasure is complete once they are deleted.
    """

    days: DataFrame
    files: DataFrame


def erase_customers(store: Store, requests: DataFrame) -> ErasureResult:
    """Delete the events of each requested `customer_id` and the anonymous events in their sessions.

    Customer ID matching is ASCII case-insensitive. Erasure is not transitive: other customers' rows
    in those sessions are retained, as are the anonymous IDs' other sessions. Only affected days are
    rewritten, in a single atomic commit, so an interrupted run leaves no partial changes. The list
    of files to delete is also written to a new folder under the store's `released` directory.
    """
    customers = _KeySet(requests.select(ascii_lower("customer_id").alias("_customer")))
    daily_counts, stale_df = until_committed(
        lambda: _attempt_erasure(store.log, customers)
    )
    files_df = stale_df.select(
        lit(EVENTS_TABLE).alias("table_name"), "path", "bytes"
    ).distinct()
    output_path = store.log.files.new_draft(f"{store.root}/{RELEASED}").path
    files_df.write.json(output_path)
    return ErasureResult(
        daily_counts, store.spark.read.schema(files_df.schema).json(output_path)
    )


def erasure_report(erasure: ErasureResult, log_df: DataFrame) -> DataFrame:
    """Count erased rows and remaining rows and customers for each day in the pre-erasure log."""
    retained_counts = log_df.groupBy(utc_date("event_time").alias("event_day")).agg(
        count("*").alias("kept_rows"),
        count_distinct("customer_id").alias("kept_customers"),
    )
    return erasure.days.join(retained_counts, "event_day", "left").fillna(0)


class _KeySet:
    """An arbitrarily large set of distinct string keys for membership tests."""

    def __init__(self, keys_df: DataFrame):
        [self.column] = keys_df.columns
        estimated_bytes = F.sum(octet_length(self.column) + _ROW_BYTES)
        self.values, self.size = materialize_with_metrics(
            keys_df.dropna().distinct(), estimated_bytes
        )

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column marking rows whose key is in the set, avoiding skew on hot keys."""
        lookup_df = self.values.withColumn(name, lit(True))
        if (self.size or 0) <= MAX_BROADCAST_BYTES:
            flagged_df = rows.join(broadcast(lookup_df), self.column, "left")
        else:
            groups = Groups.of(rows, [self.column])
            totals = groups.totals.join(lookup_df, self.column, "left")
            flagged_df = replace(groups, totals=totals).join_to(rows).drop(ROW_COUNT)
            flagged_df = union_all([flagged_df, rows.where(isnull(self.column))])
        return flagged_df.fillna({name: False})


def _attempt_erasure(log: EventLog, customers: _KeySet) -> tuple[DataFrame, DataFrame]:
    """Attempt the erasure once. Return daily counts and the erased rows in unreferenced files.

    Unreferenced files are also scanned for session IDs, so a retry finds rows left behind by an
    interrupted run.
    """

    def flag_customers(rows: DataFrame) -> DataFrame:
        return customers.flag(
            rows.withColumn("_customer", ascii_lower("customer_id")), "named"
        )

    def flag_for_erasure(rows: DataFrame) -> DataFrame:
        is_linked = (
            ~col("named")
            & col("linked")
            & col("_customer").startswith(_ANONYMOUS_PREFIX)
        )
        flagged_df = sessions.flag(flag_customers(rows), "linked")
        return flagged_df.withColumn("linked", coalesce(is_linked, lit(False)))

    unreferenced_paths, _ = find_unreferenced_data(log, time.time())
    base_manifest = log.manifest()
    current_df = log.read_version(base_manifest)
    all_events_df = union_all(
        [current_df, read_files(log, list_data_files(log, unreferenced_paths))]
    )
    sessions = _KeySet(
        flag_customers(all_events_df).where("named").select("session_id")
    )

    count_exprs = [count_if(flag).alias(f"{flag}_rows") for flag in ("named", "linked")]
    daily_counts = materialize(
        flag_for_erasure(current_df)
        .groupBy(utc_date("event_time").alias("event_day"))
        .agg(*count_exprs)
    )
    affected_days = daily_counts.where("named_rows + linked_rows > 0").select(
        unix_date("event_day")
    )
    affected_folders = log.folders_of(
        base_manifest, [day for [day] in affected_days.collect()]
    )
    log.rewrite(
        base_manifest,
        affected_folders,
        lambda rows: flag_for_erasure(rows).where("not named and not linked"),
    )

    stale_files = list_data_files(
        log,
        {
            *unreferenced_paths,
            *[f"{log.path}/{folder.path}" for folder in affected_folders],
        },
    )
    stale_df = read_files(log, stale_files).selectExpr(
        "*", "_metadata.file_path as path", "_metadata.file_size as bytes"
    )
    return daily_counts, flag_for_erasure(stale_df).where("named or linked")
