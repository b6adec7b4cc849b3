"""Parsing and serialization of the JSON payloads in broker records."""

import re
import secrets
from collections.abc import Callable, Iterable
from datetime import timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    floor,
    from_json,
    get,
    isnotnull,
    lit,
    make_date,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    timestamp_micros,
    to_json,
    transform,
    try_validate_utf8,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
    zeroifnull,
)

from tillstream.functions.times import DAY, HOUR, MINUTE, SECOND, duration_micros
from tillstream.schemas import WIRE_NAMES, Columns, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel key is random so that producers cannot forge it.
_END_SENTINEL = f"~{secrets.token_hex(8)}"
# Spark's default format only has millisecond precision.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Must be set while `parse_json_members` executes. Otherwise, a duplicate key in a nested object
# makes the whole payload fail to parse.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_COMMON_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
# A calendar, week or ordinal date with an optional time (of any precision) and UTC offset, in basic
# or extended format.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!\d{7}\z)(\d{4})-?(?:(\d\d)-?(\d\d)|W(\d\d)-?([1-7])|(\d{3}))"
    r"(?:[T ](\d\d)(?::?([0-5]\d)(?::?([0-5]\d))?)?(?:[.,](\d{1,18})\d*)?"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
)
_TIME_PARTS = (
    "year month day week weekday ordinal hour minute second fraction sign zone_hour zone_minute"
).split()


def parse_json_fields(payload: Column, fields: Columns) -> Column:
    """Parse `fields` into a struct; null unless the payload is exactly one UTF-8 JSON object.

    Spark's parser treats a syntax error inside a requested value as just a null field. The few
    payloads with a null field are therefore parsed again with no fields to validate their syntax.
    """

    def parse(schema: Columns) -> Column:
        return _parse_single_object(
            payload, f"struct<{to_ddl({**schema, _END_SENTINEL: 'int'})}>"
        )

    def validate_syntax(parsed: Column) -> Column:
        is_complete = reduce(and_, [isnotnull(parsed[name]) for name in fields])
        return when(is_complete | parse({}).isNotNull(), parsed)

    return _evaluate_once(parse(fields), validate_syntax)


def parse_json_members(payload: Column) -> Column:
    """Parse a payload into a map of VARIANT values; null unless it is one UTF-8 JSON object."""
    return _parse_single_object(payload, "map<string,variant>")


def number_text(value: Column) -> Column:
    """Return a numeric VARIANT as a string, or null for other values, including quoted numbers.

    Numbers outside the double range have overflowed to infinity and are returned as +/-1E999.
    """
    text = to_json(value)
    is_finite = F.ascii(text).between(ord("-"), ord("9"))
    infinity_text = when(text.contains("-"), "-1E999").otherwise("1E999")
    return when(is_finite, text).when(
        schema_of_variant(value) == "DOUBLE", infinity_text
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no time zone. Return null if invalid.

    A plain cast handles the common format. Applied to other formats, it would accept "2025" or
    "12:30", reject "20250609T00Z", and use the session time zone.
    """
    groups = " ".join(f"${index}" for index in range(1, len(_TIME_PARTS) + 1))
    parts = split(regexp_replace(text, _ISO_TIMESTAMP_PATTERN, groups), " ")
    return coalesce(
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text.try_cast("timestamp")),
        when(
            text.rlike(_ISO_TIMESTAMP_PATTERN),
            _evaluate_once(parts, _timestamp_from_parts),
        ),
    )


def may_contain_any(payload: Column, terms: Iterable[str]) -> Column:
    """Build a cheap raw-byte prefilter that is false only if no JSON string can be in `terms`.

    JSON encodes letters, digits and underscores either literally or as Unicode escapes.
    """
    terms = list(terms)
    if not all(re.fullmatch(r"\w+", term, re.ASCII) for term in terms):
        return lit(True)
    text = payload.cast("string")
    return reduce(or_, [text.contains(substring) for substring in (*terms, "\\u")])


def encode_event() -> Column:
    """Serialize the twelve event columns as a UTF-8 JSON object."""
    fields = [col(name).alias(wire_name) for name, wire_name in WIRE_NAMES.items()]
    return to_json(struct(*fields), _JSON_TIMESTAMP_OPTIONS).cast("binary")


def _timestamp_from_parts(parts: Column) -> Column:
    """Build a timestamp from `_TIME_PARTS` values. A fraction applies to the last unit present."""
    text = {name: parts[index] for index, name in enumerate(_TIME_PARTS)}
    values = {name: part.try_cast("int") for name, part in text.items()}

    def sum_micros(**units: timedelta) -> Column:
        return sum(
            zeroifnull(values[name]).cast("long") * duration_micros(units[name])
            for name in units
        )

    jan_fourth = make_date(values["year"], lit(1), lit(4))
    days = 7 * values["week"] + values["weekday"] - 8 - weekday(jan_fourth)
    week_date = date_add(jan_fourth, days)
    ordinal_date = date_add(jan_fourth, values["ordinal"] - 4)
    date = coalesce(
        concat_ws("-", text["year"], text["month"], text["day"]).try_cast("date"),
        when(weekofyear(week_date) == values["week"], week_date),
        when(year(ordinal_date) == values["year"], ordinal_date),
    )
    units = {"second": SECOND, "minute": MINUTE, "hour": HOUR}
    last_unit = coalesce(
        *[when(text[name] != "", duration_micros(units[name])) for name in units]
    )
    fraction = concat(lit("0."), text["fraction"]).cast("decimal(18,18)")
    time_of_day = sum_micros(**units) + zeroifnull(
        floor(fraction * last_unit).cast("long")
    )
    utc_offset = when(text["sign"] == "-", -1).otherwise(1) * sum_micros(
        zone_hour=HOUR, zone_minute=MINUTE
    )
    timestamp = timestamp_micros(
        unix_date(date) * duration_micros(DAY) + time_of_day - utc_offset
    )
    return when(time_of_day <= duration_micros(DAY), timestamp)


def _parse_single_object(payload: Column, schema: str) -> Column:
    """Parse exactly one JSON object, returning null if there is trailing content.

    Spark's parser ignores anything after the first value. The payload is therefore parsed as the
    first element of an array whose next element must be the end sentinel.
    """
    text = try_validate_utf8(payload.cast("string"))
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":1}}]'))

    def extract_object(parsed: Column) -> Column:
        is_single_object = (size(parsed) == 2) & get(parsed, 1)[
            _END_SENTINEL
        ].isNotNull()
        return when(is_single_object, get(parsed, 0))

    return _evaluate_once(
        from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS), extract_object
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return get(transform(array(value), func), 0)
