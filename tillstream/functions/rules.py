"""Validation expressions that tag invalid rows with rejection reasons without failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, length, when

from tillstream.functions.money import is_finite
from tillstream.functions.routing import topic_for
from tillstream.schemas import WIRE_NAMES

# Maximum string length, in code points, for each event log column.
MAX_LENGTHS = {
    "event_type": 32,
    "customer_id": 32,
    "session_id": 32,
    "product_id": 32,
    "category": 64,
    "country": 64,
    "device": 32,
    "payment_method": 32,
    "topic": 64,
}

_UUID_PATTERN = (
    r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
)


def _format_violations(violations: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of violated rules, or an empty string if none."""
    return concat_ws(
        ",", *[when(violations[name], name) for name in sorted(violations)]
    )


def _missing_field_checks() -> dict[str, Column]:
    return {
        f"missing:{wire_name}": isnull(name) for name, wire_name in WIRE_NAMES.items()
    }


def storage_rejection_reasons() -> Column:
    """Return the reasons a decoded record cannot be written to the event log.

    Expects `price` to hold `price_text` rounded to cents.
    """
    return _format_violations(
        {
            **_missing_field_checks(),
            "missing:price": isnull("price_text"),
            "price_range": isnotnull("price_text") & isnull("price"),
            "bad_uuid": ~col("event_id").rlike(_UUID_PATTERN),
            **{
                f"too_long:{name}": length(name) > limit
                for name, limit in MAX_LENGTHS.items()
            },
        }
    )


def publish_rejection_reasons() -> Column:
    """Return the reasons an event cannot be published."""
    event_type = col("event_type")
    return _format_violations(
        {
            **_missing_field_checks(),
            "price_not_finite": ~is_finite(col("price")),
            "unroutable": event_type.isNotNull() & topic_for(event_type).isNull(),
        }
    )


def is_valid() -> Column:
    """Return whether a row's `reasons` column is empty."""
    return col("reasons") == ""
