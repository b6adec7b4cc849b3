"""Recover quarantined events whose producers renamed a field or sent a number as a string."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillstream.functions.payloads import parse_json_fields
from tillstream.functions.rules import is_valid
from tillstream.operators.decode import validate_decoded, decode, select_valid_records
from tillstream.operators.frames import with_pushdown_barrier
from tillstream.operators.keyed import first_per_key, lookup_join
from tillstream.schemas import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    LOGGED_EVENT_SCHEMA,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
)
from tillstream.scratch import materialize
from tillstream.sinks.store import Store

# Maps an event column to the alternative field name that some producers use.
RENAMED_FIELDS = {"session_id": "sessionId"}

_NUMBER_PATTERNS = {"price": r"\A-?[0-9]+(\.[0-9]+)?\z", "quantity": r"\A-?[0-9]+\z"}


def replay_quarantined(
    store: Store, aliases: Mapping[str, str] = RENAMED_FIELDS
) -> DataFrame:
    """Repair quarantined payloads and move those that are now valid to the event log.

    Returns each record's broker position, its repaired event if valid, and its `outcome`:
    inserted, duplicate (of a logged id or an earlier record) or still_refused. Records that are
    still invalid stay in quarantine unchanged. The log is written first, so an interrupted replay
    loses no data, and a rerun inserts no duplicates.
    """
    if unknown := set(aliases) - set(EVENT_SCHEMA):
        raise ValueError(f"events have no fields {sorted(unknown)}")
    records = materialize(
        validate_decoded(
            _repair_records(store.quarantine.read().select(*RECORD_SCHEMA), aliases)
        )
    )
    deduplicated = materialize(
        first_per_key(select_valid_records(records), ["event_id"], ARRIVAL_ORDER)
    )
    new_events = materialize(
        lookup_join(
            deduplicated, store.events().select("event_id"), "event_id", "left_anti"
        )
    )
    store.log.insert(new_events.select(*LOGGED_EVENT_SCHEMA))
    store.quarantine.upsert(records.where(is_valid()).select(*QUARANTINE_SCHEMA))

    position_keys = list(ARRIVAL_ORDER)
    inserted = new_events.select(*position_keys, lit("inserted").alias("outcome"))
    recovered = (
        select_valid_records(records)
        .join(inserted, position_keys, "left")
        .fillna({"outcome": "duplicate"})
    )
    rejected = records.where(~is_valid()).select(
        *position_keys, lit("still_refused").alias("outcome")
    )
    return recovered.unionByName(rejected, allowMissingColumns=True)


def _repair_records(records: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Decode records, filling null fields from their aliases or from quoted numbers."""
    events = decode(records)
    for field, alias in aliases.items():
        column = "price_text" if field == "price" else field
        with_alias = decode(
            events.withColumnRenamed(column, "_own"), [field], {field: alias}
        )
        events = with_alias.withColumn(column, coalesce("_own", column)).drop("_own")

    raw_values = parse_json_fields(
        col("payload"), dict.fromkeys(_NUMBER_PATTERNS, "string")
    )
    price, quantity = (
        when(col("_texts")[name].rlike(pattern), col("_texts")[name])
        for name, pattern in _NUMBER_PATTERNS.items()
    )
    unquoted = {
        "price_text": coalesce("price_text", price),
        "quantity": coalesce("quantity", quantity.try_cast("int")),
    }
    return (
        with_pushdown_barrier(events, {"_texts": raw_values})
        .withColumns(unquoted)
        .drop("_texts")
    )
