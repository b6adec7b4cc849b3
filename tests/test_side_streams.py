"""Tests that auxiliary streams produce the same tables however input is split across runs."""

from dataclasses import replace
from itertools import product
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, run_sql, sorted_tuples, tuples
from tests.faults import crash_after_writing
from tests.rows import at, payload
from tillstream.functions.times import MICROSECOND
from tillstream.jobs import upkeep
from tillstream.plans import sql
from tillstream.schemas import ARRIVAL_ORDER
from tillstream.scratch import get_checkpoint_dir
from tillstream.session import temporary_settings
from tillstream.sources.dataset import Dataset
from tillstream.streaming.carts import OpenCarts
from tillstream.streaming.catalog import get_streaming_tables
from tillstream.streaming.payments import CheckoutPayments
from tillstream.streaming.runner import BACKLOG_TIMING, LIVE_TIMING
from tillstream.streaming.sales import DeduplicatedSales, SalesByCustomerStatus
from tillstream.streaming.traffic import EventRates, TrendingProducts
from tillstream.streaming.visits import CustomerVisits

JOBS = {
    "stream_checkout_payment_match": CheckoutPayments,
    "stream_customer_visits": CustomerVisits,
    "stream_dedup_sales": DeduplicatedSales,
    "stream_event_rate_by_topic": EventRates,
    "stream_new_vs_returning_sales": SalesByCustomerStatus,
    "stream_open_carts": OpenCarts,
    "stream_trending_products": TrendingProducts,
}
LIVE_WITHOUT_TRIGGER = replace(LIVE_TIMING, trigger=None)


@pytest.mark.parametrize("name", JOBS)
def test_restart_and_batch_replay_do_not_change_output(
    spark, store, inbox, awkward_dir, name
):
    job = JOBS[name](inbox.source, store, BACKLOG_TIMING)
    if isinstance(job, SalesByCustomerStatus):
        job = replace(job, history=Dataset(spark, awkward_dir).events())
    records = pq.read_table(f"{awkward_dir}/topic_records.parquet").to_pylist()
    records.sort(key=itemgetter(*ARRIVAL_ORDER))

    inbox.deliver_records(records[:700])
    job.run()
    inbox.deliver_records(records[700:])
    with crash_after_writing():
        job.run()
    assert_same_table(job.run(), run_sql(sql.statement(name), awkward_dir))


def test_cart_line_is_deleted_when_empty_and_can_be_reinserted(store, inbox):
    job = OpenCarts(inbox.source, store, LIVE_WITHOUT_TRIGGER)

    def ingest_and_get_units(*payloads: bytes) -> list[tuple]:
        inbox.deliver(*payloads)
        return tuples(job.run().select("units"))

    add_to_cart_payload = payload(1, event_type="add_to_cart", quantity=2)
    assert ingest_and_get_units(add_to_cart_payload, add_to_cart_payload) == [(2,)]
    assert (
        ingest_and_get_units(
            add_to_cart_payload, payload(2, event_type="purchase", quantity=3)
        )
        == []
    )
    tables = get_streaming_tables(store)
    upkeep.compact(store.spark, tables)
    upkeep.purge_expired(store.spark, tables, at(days=90))
    assert ingest_and_get_units(
        add_to_cart_payload, payload(3, event_type="add_to_cart", quantity=5)
    ) == [(4,)]


def test_checkout_matches_only_payments_within_ten_minutes(store, inbox):
    job = CheckoutPayments(inbox.source, store, LIVE_WITHOUT_TRIGGER)

    def ingest_and_get_matches(*events: tuple) -> list[tuple]:
        inbox.deliver(
            *[
                payload(event_type=event_type, event_time=ts)
                for event_type, ts in events
            ]
        )
        return sorted_tuples(job.run().drop("checkout_id", "session_id"))

    after_deadline = at(10) + MICROSECOND
    assert ingest_and_get_matches(("checkout", at(0)), ("payment", after_deadline)) == [
        (at(0), 0, None)
    ]
    assert ingest_and_get_matches(
        ("payment", at(10)), ("checkout", at(9)), ("payment", after_deadline)
    ) == [
        (at(0), 1, at(10)),
        (at(9), 2, at(10)),
    ]


def test_payment_matching_handles_extreme_timestamps(store, inbox):
    job = CheckoutPayments(inbox.source, store, BACKLOG_TIMING)
    for event_times in (
        ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"],
        ["1500-01-01T00:00:00Z"],
    ):
        events = product(["checkout", "payment"], event_times)
        inbox.deliver(
            *[
                payload(event_type=event_type, event_time=ts)
                for event_type, ts in events
            ]
        )
        job.run()
    assert tuples(job.read().select("payment_count")) == [(1,)] * 3


def test_micro_batches_do_not_leak_scratch_data(spark, store, inbox):
    def list_scratch_paths() -> set[Path]:
        return set(Path(get_checkpoint_dir(spark)).glob("tillstream/*/*"))

    for i in range(20):
        inbox.deliver(payload(i, event_type="checkout", event_time=at(days=i)))
    job = CheckoutPayments(
        replace(inbox.source, files_per_batch=1), store, BACKLOG_TIMING
    )
    paths_before = list_scratch_paths()
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert job.run().count() == job.table.manifest().version == 20
    assert list_scratch_paths() == paths_before
