"""Streaming job that matches checkouts to subsequent payments."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import (
    MINUTE,
    from_micros,
    duration_micros,
    shift_timestamp,
)
from tillstream.operators.decode import decode_event_types
from tillstream.operators.frames import explode_variants
from tillstream.operators.keyed import prefilter_by_keys
from tillstream.operators.sequences import Sequences, remaining_min, running_sum
from tillstream.scratch import materialize_with_metrics
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import TableSpec
from tillstream.streaming.job import StreamJob
from tillstream.streaming.runner import apply_watermark

_STEP_COLUMNS = {
    "event_id": "string",
    "event_type": "string",
    "session_id": "string",
    "event_time": "timestamp",
}
STEPS_TABLE = "checkout_steps"
STEPS_SPEC = TableSpec(
    _STEP_COLUMNS, keys=tuple(_STEP_COLUMNS), time_column="event_time"
)

# Sort order for equal timestamps, which makes both bounds of the wait window inclusive.
_WAIT_OPENS, _PAYMENT, _WAIT_CLOSES = range(3)


@dataclass(frozen=True)
class CheckoutPayments(StreamJob):
    """Maintain one row per checkout, summarizing its session's payments up to `wait` later.

    A checkout is emitted immediately, even if unpaid, and matched to payments regardless of
    arrival order. A stream-stream join would pair every checkout with every payment in a busy
    session and delay unpaid checkouts. Instead, each micro-batch upserts its checkout and payment
    events and recomputes the matches for the affected sessions.
    """

    wait: timedelta = 10 * MINUTE

    name = "checkout_payments"
    spec = TableSpec(
        {
            "checkout_id": "string",
            "session_id": "string",
            "checkout_at": "timestamp",
            "payment_count": "bigint",
            "first_payment_at": "timestamp",
        },
        keys=("checkout_id", "session_id", "checkout_at"),
        time_column="checkout_at",
    )

    def start(self) -> StreamingQuery:
        steps = (
            decode_event_types(self.records(), ["checkout", "payment"], _STEP_COLUMNS)
            .select(*_STEP_COLUMNS)
            .dropna()
        )
        distinct_steps = (
            apply_watermark(steps, self.pace).dropDuplicates().select(*_STEP_COLUMNS)
        )
        return self.start_with(distinct_steps, self._update)

    def _update(self, new_steps: DataFrame, batch: Batch) -> None:
        steps_table = self.store.table(STEPS_TABLE, STEPS_SPEC)
        steps_table.upsert(new_steps)
        event_micros = unix_micros("event_time")
        wait_micros = duration_micros(self.wait)
        min_micros, max_micros = new_steps.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        steps_in_range = steps_table.read(
            since=_to_time_bound(min_micros - wait_micros),
            before=_to_time_bound(max_micros + wait_micros + 1),
        )
        affected_steps = prefilter_by_keys(steps_in_range, new_steps, ["session_id"])
        matches = match_payments(
            *materialize_with_metrics(affected_steps, count("*")), self.wait
        )
        self.table.upsert(
            matches.where(unix_micros("checkout_at") <= max_micros), batch
        )


def match_payments(steps: DataFrame, step_count: int, wait: timedelta) -> DataFrame:
    """Return the payment count and first payment time within `wait` after each checkout.

    `steps` must contain `step_count` distinct rows. The payment count is the session's running
    count at the end of the wait window minus that at its start, which avoids a many-to-many join.
    """
    event_time = col("event_time")
    kind = col("kind")
    is_payment = kind == _PAYMENT
    markers = [
        {"at": event_time, "kind": _WAIT_OPENS},
        {"at": event_time, "kind": _PAYMENT},
        {"at": shift_timestamp(event_time, wait), "kind": _WAIT_CLOSES},
    ]
    timeline = steps.select("*", explode_variants(markers)).where(
        is_payment == (col("event_type") == "payment")
    )
    sort_columns = ["at", "kind", "event_id"]
    scanned = Sequences.by_key(
        timeline, ["session_id"], sort_columns, most_rows=2 * step_count
    ).scan(
        paid=running_sum(is_payment.cast("int")),
        next_payment_at=remaining_min(when(is_payment, event_time)),
    )
    payment_count = F.max("paid") - F.min("paid")
    return (
        scanned.rows.where(~is_payment)
        .withColumnsRenamed({"event_id": "checkout_id", "event_time": "checkout_at"})
        .groupBy("checkout_id", "session_id", "checkout_at")
        .agg(
            payment_count.alias("payment_count"),
            when(payment_count > 0, F.min("next_payment_at")).alias("first_payment_at"),
        )
    )


def _to_time_bound(epoch_micros: int) -> datetime | None:
    """Convert to a datetime, or None (unbounded) on overflow, e.g. from an unset producer clock."""
    try:
        return from_micros(epoch_micros)
    except OverflowError:
        return None
