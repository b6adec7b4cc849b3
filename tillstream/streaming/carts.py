"""Streaming job that tracks the contents of each session's cart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.decode import decode_event_types
from tillstream.scratch import materialize
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import TableSpec
from tillstream.streaming.job import StreamJob
from tillstream.streaming.totals import add_to_totals

_CART_EVENTS = ("add_to_cart", "remove_from_cart", "purchase")
_CHANGE_COLUMNS = {
    "event_id": "string",
    "event_type": "string",
    "session_id": "string",
    "product_id": "string",
    "quantity": "int",
    "event_time": "timestamp",
}
CHANGES_TABLE = "cart_changes"
CHANGES_SPEC = TableSpec(
    _CHANGE_COLUMNS, tuple(_CHANGE_COLUMNS), "event_time", never_forgets=True
)


class OpenCarts(StreamJob):
    """Tracks net units per session and product: units added minus units removed or purchased.

    The stream is stateless. Balances are stored in the table and may go negative, so arrival order
    doesn't matter; reads return only positive balances. Changes are deduplicated however late they
    are redelivered: a duplicate has the same event time, so it is looked up in that day's partition.
    """

    name = "open_carts"
    spec = TableSpec(
        {
            "session_id": "string",
            "product_id": "string",
            "units": "bigint",
            "last_change_at": "timestamp",
        },
        keys=("session_id", "product_id"),
        buckets=256,
        removed_when="units <= 0",
        never_forgets=True,
    )

    def start(self) -> StreamingQuery:
        changes = (
            decode_event_types(self.records(), _CART_EVENTS, _CHANGE_COLUMNS)
            .select(*_CHANGE_COLUMNS)
            .dropna()
        )
        return self.start_with(changes, self._apply)

    def _apply(self, changes: DataFrame, batch: Batch) -> None:
        """Apply new changes to the balances, then record them as processed.

        Order matters: balance updates are idempotent per batch, and a retried batch must still
        see its unapplied changes as new.
        """
        changes_table = self.store.table(CHANGES_TABLE, CHANGES_SPEC)
        new_changes = materialize(changes.subtract(changes_table.last_writes(changes)))
        quantity = col("quantity").cast("bigint")
        units = when(col("event_type") == "add_to_cart", quantity).otherwise(-quantity)
        deltas = new_changes.withColumns(
            {"units": units, "last_change_at": col("event_time")}
        )
        add_to_totals(self.table, deltas, batch)
        changes_table.upsert(new_changes)
