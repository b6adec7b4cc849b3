"""Exact monetary arithmetic. Amounts are decimals, so totals do not depend on aggregation order."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    contains,
    count_if,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    repeat,
    replace,
    rpad,
    startswith,
    substr,
    substring,
    substring_index,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
)

from tillstream.functions.events import is_purchase

AMOUNT_TYPE = "decimal(38,2)"
# Summing unrounded prices needs more precision than one decimal provides, so the sum is split into
# an integer part and a non-negative fraction. At scale 27, Spark multiplies by a quantity without
# rounding.
WHOLE_PART = "decimal(38,0)"
FRACTION_PART = "decimal(38,27)"
_FRACTION_SCALE = 27


def line_value() -> Column:
    """Return price times quantity for an event log row."""
    return col("price") * col("quantity")


def purchase_value() -> Column:
    """Return the revenue of an event log row, or null if it is not a purchase."""
    return when(is_purchase(), line_value())


def with_revenue_parts(events: DataFrame) -> DataFrame:
    """Add each purchase's price times quantity, split into `whole` and `fraction` columns.

    Uses `price_text` for decoded records and `price` for event log rows. Both parts are null unless
    the row is a purchase with a price. On decimal overflow (10^38 or more), only `whole` is null.
    """
    quantity = col("quantity")
    if "price_text" in events.columns:
        price = when(quantity == 0, lit("0")).otherwise(col("price_text"))
        events = _with_price_parts(
            events, when(is_purchase() & isnotnull("price_text"), price)
        )
        revenue_parts = try_multiply("whole", quantity), col("fraction") * quantity
    else:
        revenue_parts = lit(0).cast(WHOLE_PART), purchase_value()
    return events.withColumns(
        dict(zip(("whole", "fraction"), revenue_parts))
    ).withColumns(
        {"whole": try_add("whole", floor("fraction")), "fraction": pmod("fraction", 1)}
    )


def sum_parts() -> tuple[Column, Column]:
    """Return sum aggregates for `whole` and `fraction`. The first is null if a part overflowed."""
    num_priced = F.count("fraction")
    whole = when(num_priced == 0, lit(0)).when(
        F.count("whole") == num_priced, try_sum("whole")
    )
    return whole, zeroifnull(F.sum("fraction"))


def round_parts_to_cents(whole: Column, fraction: Column) -> Column:
    """Add both parts and round to cents, half away from zero; null on `AMOUNT_TYPE` overflow."""
    half_down = ceil(ceil(fraction, 3) - Decimal("0.005"), 2)
    cents = when(_is_negative(whole, fraction), half_down).otherwise(
        F.round(fraction, 2)
    )
    return try_add(whole.try_cast(AMOUNT_TYPE), cents)


def mean_of_parts(
    whole: Column, fraction: Column, count: Column, precision: int
) -> Column:
    """Apply `mean_in_cents` to the sum of both parts. Only three decimal places are needed."""
    rounded_up = ceil(fraction, 3)
    rounded_down = floor(fraction, 3)
    rounded_fraction = when(_is_negative(whole, fraction), rounded_up).otherwise(
        rounded_down
    )
    return mean_in_cents(
        whole.try_cast("decimal(32,3)") + rounded_fraction, count, precision
    )


def round_to_cents(amount: Column, precision: int = 38) -> Column:
    """Round to cents, half away from zero. Return null if the result exceeds `precision` digits."""
    return amount.try_cast(f"decimal({precision},2)")


def total(amount: Column | str) -> Column:
    """Sum amounts exactly. Return 0 if there are no values, or null on `AMOUNT_TYPE` overflow."""
    return when(F.count(amount) > 0, try_sum(amount)).otherwise(0).cast(AMOUNT_TYPE)


def sum_subtotals(amount: Column, condition: Column | bool = True) -> Column:
    """Return the `total` of rows matching `condition`, or null if any had already overflowed."""
    is_complete = count_if(lit(condition) & amount.isNull()) == 0
    return when(is_complete, total(when(lit(condition), amount)))


def mean_in_cents(amount: Column, count: Column, precision: int = 38) -> Column:
    """Return `amount / count` rounded to cents, half away from zero, or 0 if `count` is 0.

    Spark's division rounds to six decimal places, so 0.0049996 would become 0.005 and then 0.01.
    Subtracting the remainder first makes the quotient exact at three decimal places.
    """
    dividend = try_subtract(amount, amount % (count * lit(Decimal("0.001"))))
    return round_to_cents(
        when(count == 0, lit(0)).otherwise(try_divide(dividend, count)), precision
    )


def is_finite(number: Column) -> Column:
    """Return false for NaN and positive or negative infinity."""
    return F.abs(number) < float("inf")


def _is_negative(whole: Column, fraction: Column) -> Column:
    return whole < -floor(fraction)


def _with_price_parts(df: DataFrame, price_text: Column) -> DataFrame:
    """Split a numeric string into `whole` and `fraction` columns, handling scientific notation."""
    digits = col("_digits")
    point = col("_point")
    zero = lit("0")
    mantissa = replace(substring_index("_text", "E", 1), lit("-"))
    exponent_text = when(contains("_text", lit("E")), substring_index("_text", "E", -1))
    exponent = zeroifnull(exponent_text.cast("int"))
    temp_columns = {
        "_digits": replace(mantissa, lit(".")),
        "_point": length(substring_index(mantissa, ".", 1)) + exponent,
    }
    sign = when(startswith("_text", lit("-")), "-0").otherwise("0")
    whole_digits = rpad(digits, greatest(point, lit(0)), zero)
    fraction_digits = concat(
        repeat(zero, -point), substr(digits, greatest(point, lit(0)) + 1)
    )
    fraction_text = concat(
        sign, lit("."), substring(fraction_digits, 1, _FRACTION_SCALE)
    )
    parts = {
        "whole": concat(sign, whole_digits).try_cast(WHOLE_PART),
        "fraction": fraction_text.cast(f"decimal({_FRACTION_SCALE},{_FRACTION_SCALE})"),
    }
    split_df = (
        df.withColumn("_text", price_text).withColumns(temp_columns).withColumns(parts)
    )
    return split_df.drop("_text", *temp_columns)
