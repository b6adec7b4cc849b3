"""Registry of the streaming jobs that can run alongside the ingest, and their output tables."""

from collections.abc import Collection
from dataclasses import replace

from tillstream.schemas import QUARANTINE_TABLE
from tillstream.sinks.store import Store
from tillstream.sinks.table import Table
from tillstream.streaming import carts, payments, runner
from tillstream.streaming.carts import OpenCarts
from tillstream.streaming.ingest import Ingest
from tillstream.streaming.payments import CheckoutPayments
from tillstream.streaming.sales import DeduplicatedSales, SalesByCustomerStatus
from tillstream.streaming.traffic import EventRates, TrendingProducts
from tillstream.streaming.visits import CustomerVisits

SIDE_STREAMS = {
    job.name: job
    for job in (
        CheckoutPayments,
        CustomerVisits,
        DeduplicatedSales,
        EventRates,
        OpenCarts,
        SalesByCustomerStatus,
        TrendingProducts,
    )
}


def run_with_side_streams(ingest: Ingest, stream_names: Collection[str]) -> None:
    """Run the ingest and the named side streams on the same records. If one fails, all stop."""
    start_fns = []
    for name in set(stream_names):
        job = SIDE_STREAMS[name](ingest.source, ingest.store, ingest.pace)
        if isinstance(job, DeduplicatedSales):
            ingest = replace(ingest, followers=[*ingest.followers, job.follow_log])
        else:
            start_fns.append(job.start)
    runner.run(ingest.start_log, ingest.start_windows, *start_fns)


def get_streaming_tables(store: Store) -> dict[str, Table]:
    """Return every table in `store` that a streaming job may write to, keyed by name."""
    specs = {name: job.spec for name, job in SIDE_STREAMS.items()}
    specs |= {
        payments.STEPS_TABLE: payments.STEPS_SPEC,
        carts.CHANGES_TABLE: carts.CHANGES_SPEC,
    }
    side_tables = {name: store.table(name, spec) for name, spec in specs.items()}
    return {**store.served_tables(), QUARANTINE_TABLE: store.quarantine, **side_tables}
