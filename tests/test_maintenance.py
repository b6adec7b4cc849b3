"""Tests that load and maintenance jobs are idempotent and independent of input batching."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.compare import assert_same_table, by_key, sorted_tuples, tuples
from tests.rows import (
    at,
    make_event_log_df,
    logged,
    payload,
    make_records_df,
    make_uuid,
)
from tillstream.analytics.serving import sales_summary
from tillstream.jobs import loading, upkeep
from tillstream.jobs.rollup import roll_up_sales
from tillstream.schemas import DEVICE_STATS, SALES_BY_CATEGORY, SALES_TABLES
from tillstream.sources.dataset import Dataset


def test_negative_retention_period_is_rejected():
    with pytest.raises(ValueError, match="negative"):
        upkeep.retention_cutoff(-1)


def test_merge_records_is_idempotent(spark, store):
    store.log.replace(
        make_event_log_df(
            spark, [logged(1, quantity=7), logged(9, event_id=make_uuid(1))]
        )
    )
    records_df = make_records_df(
        spark, [payload(1), payload(2), payload(2, quantity=9), b"{}"]
    )

    def merge() -> list[tuple]:
        merged_df = loading.merge_records(store, records_df)
        return sorted_tuples(
            merged_df.select("event_id", "outcome", "deliveries", "quantity")
        )

    assert merge() == [
        (make_uuid(1), "already_stored", 1, 7),
        (make_uuid(2), "inserted", 2, 2),
    ]
    log_snapshot = sorted_tuples(store.events())
    assert merge() == [
        (make_uuid(1), "already_stored", 1, 7),
        (make_uuid(2), "already_stored", 2, 2),
    ]
    assert (sorted_tuples(store.events()), store.quarantine.read().count()) == (
        log_snapshot,
        1,
    )


def test_upsert_updates_timestamps_of_affected_rows_only(spark, store):
    existing_df = make_event_log_df(
        spark, [logged(1), logged(2), logged(3, category="Toys")]
    )
    loading.backfill_windows(store, existing_df, [SALES_BY_CATEGORY])
    before = by_key(store.windows(SALES_BY_CATEGORY), "category", "updated_at")
    records_df = make_records_df(spark, [payload(price=1), payload(category="Games")])

    for new_key_outcome in ("inserted", "replaced"):
        result_df = loading.upsert_record_windows(store, records_df, SALES_BY_CATEGORY)
        assert sorted_tuples(
            result_df.select("category", "total_revenue", "outcome")
        ) == [
            ("Books", 2, "replaced"),
            ("Games", 20, new_key_outcome),
            ("Toys", 20, "kept"),
        ]
    after = by_key(result_df, "category", "updated_at")
    assert after["Books"] > before["Books"] and after["Toys"] == before["Toys"]


def test_window_upserts_are_idempotent_and_independent_of_batching(
    spark, store, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    writes_df = dataset.window_writes(DEVICE_STATS)
    is_in_first_batch = xxhash64("updated_at") > 0
    for batch_filter in (is_in_first_batch, ~is_in_first_batch, is_in_first_batch):
        loading.apply_window_upserts(
            store, {DEVICE_STATS: writes_df.where(batch_filter)}
        )
    assert_same_table(store.windows(DEVICE_STATS), dataset.windows(DEVICE_STATS))


def test_backfill_overwrites_previous_output(spark, store):
    for device in ("Tablet", "Mobile"):
        loading.backfill_windows(
            store, make_event_log_df(spark, [logged(device=device)]), [DEVICE_STATS]
        )
    assert tuples(store.windows(DEVICE_STATS).select("device", "event_count")) == [
        ("Mobile", 1)
    ]


def test_repair_recomputes_whole_windows_since_timestamp(spark, store):
    events = [logged(number, event_time=at(number / 2)) for number in range(4)]
    store.log.replace(make_event_log_df(spark, events))
    loading.backfill_windows(
        store, make_event_log_df(spark, events[::2]), [DEVICE_STATS]
    )
    loading.repair_windows(store, since=at(1.25))
    counts = by_key(store.windows(DEVICE_STATS), "window_start", "event_count")
    assert counts == {at(0): 1, at(1): 2}


def test_rollups_are_preserved_after_source_windows_are_purged(spark, store):
    minutes = [10, 70, 100, 3000]
    events_df = make_event_log_df(
        spark, [logged(minute, event_time=at(minute)) for minute in minutes]
    )
    loading.backfill_windows(store, events_df, SALES_TABLES)
    before = sorted_tuples(roll_up_sales(store, store))

    upkeep.purge_expired(spark, store.served_tables(), cutoff=at(90))
    assert store.windows(SALES_BY_CATEGORY).count() == 2
    assert sorted_tuples(roll_up_sales(store, store)) == before


def test_decimal_overflow_yields_null_revenue_in_summary_and_rollup(spark, store):
    payloads = [
        payload(price=9e35, quantity=1, event_time=at(minutes)) for minutes in (0, 60)
    ]
    loading.upsert_record_windows(
        store, make_records_df(spark, payloads), SALES_BY_CATEGORY
    )
    summary_df = sales_summary(store, as_of=at()).select(
        "total_revenue", "total_orders"
    )
    assert tuples(summary_df) == [(None, 2)]
    totals_df = roll_up_sales(store, store).select("grain", "total_revenue")
    assert set(tuples(totals_df)) == {
        ("hour", 9 * 10**35),
        ("day", None),
        ("week", None),
    }
