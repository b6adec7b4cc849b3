"""Tests for the aggregate metrics in the four window tables."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

from pyspark.sql.functions import col

from tests.compare import (
    count_json_parses_per_step,
    physical_plan,
    sorted_tuples,
    tuples,
)
from tests.rows import START, at, payload, make_records_df
from tillstream.functions.money import mean_in_cents
from tillstream.functions.times import HOUR, MICROSECOND, MINUTE
from tillstream.operators.windows import (
    cast_to_table_schema,
    decode_for_tables,
    select_table_rows,
    aggregate_window_metrics,
)
from tillstream.schemas import (
    DEVICE_STATS,
    EVENT_TYPE_COUNTS,
    SALES_BY_CATEGORY,
    SALES_BY_COUNTRY,
    WINDOW_TABLES,
)
from tillstream.sources.dataset import Dataset


def windows(spark, table, *payloads, length=MINUTE):
    events = decode_for_tables(make_records_df(spark, payloads), [table])
    return cast_to_table_schema(
        select_table_rows(aggregate_window_metrics(events, [table], length), table),
        table,
    )


def figures(spark, table, *payloads) -> list[tuple]:
    return sorted_tuples(
        windows(spark, table, *payloads).drop("window_start", "window_end")
    )


def test_sales_count_purchases_only(spark):
    non_purchases = [
        payload(event_type=event_type)
        for event_type in ("login", "PURCHASE", "purchase ", None)
    ]
    assert figures(spark, SALES_BY_CATEGORY, payload(), *non_purchases) == [
        ("Books", 20, 1, 20)
    ]


def test_sales_are_aggregated_by_country(spark):
    extra_purchases = [
        payload(price=5, quantity=1),
        payload(country="Spain", price=100, quantity=1),
    ]
    rows = figures(spark, SALES_BY_COUNTRY, payload(), *extra_purchases)
    assert rows == [("France", 25, 2, Decimal("12.50")), ("Spain", 100, 1, 100)]


def test_device_stats_count_all_deliveries_and_distinct_sessions(spark):
    events = [
        payload(),
        payload(),
        payload(event_type="login"),
        payload(session_id=None),
    ]
    rows = figures(
        spark, DEVICE_STATS, *events, payload(device="Tablet", session_id=None)
    )
    assert rows == [("Desktop", 4, 1), ("Tablet", 1, 0)]


def test_excludes_events_with_null_timestamp_or_grouping_key(spark):
    events = [
        payload(event_type=event_type)
        for event_type in ("login", "login", "purchase", "", None)
    ]
    rows = figures(spark, EVENT_TYPE_COUNTS, *events, payload(event_time=None))
    assert rows == [("", 1), ("login", 2), ("purchase", 1)]


def test_purchase_with_null_amount_counts_as_order_without_revenue(spark):
    events = [payload(), payload(price=None), payload(category="Toys", quantity=None)]
    rows = figures(spark, SALES_BY_CATEGORY, *events)
    assert rows == [("Books", 20, 2, 20), ("Toys", 0, 1, 0)]


def test_amounts_are_rounded_after_aggregation_and_null_on_overflow(spark):
    prices = {
        "a": [1.005],
        "b": [0.004, 0.004],
        "c": [-0.125],
        "d": [6e11, 6e11],
        "e": [1e40, 1],
    }
    events = [
        payload(category=category, price=price, quantity=1)
        for category in prices
        for price in prices[category]
    ]
    assert figures(spark, SALES_BY_CATEGORY, *events) == [
        ("a", Decimal("1.01"), 1, Decimal("1.01")),
        ("b", Decimal("0.01"), 2, 0),
        ("c", Decimal("-0.13"), 1, Decimal("-0.13")),
        ("d", None, 2, 600_000_000_000),
        ("e", None, 2, None),
    ]


def test_rounding_uses_full_price_precision(spark):
    category_by_price = {
        b"19.989999999999998": "a",
        b"1.005": "a",
        b"0.014999999999999998": "b",
        b"1000000000.0049999": "c",
    }
    events = [
        payload(category=category, quantity=1).replace(b"10.0", price)
        for price, category in category_by_price.items()
    ]
    totals = [row[1] for row in figures(spark, SALES_BY_CATEGORY, *events)]
    assert totals == [Decimal("20.99"), Decimal("0.01"), 10**9]


def test_totals_match_exact_arithmetic_for_extreme_prices(spark):
    rng = random.Random(1)
    sales = [[("1e21", 1), ("-1e21", 1), ("7", 1)], [("0.0049999999999999999999", 1)]]
    sales += [[("-0.005", 1), ("1e-25", sign)] for sign in (-1, 0, 1)] + [
        [("1e300", 0), ("2", 1)]
    ]
    sales += [
        [("123456789012.0049999999999999999", 1)],
        [("0.999999999999999999", 2**31 - 1)] * 99,
    ]
    prices = [
        "0.005",
        "-0.015",
        "2.5e-3",
        "19.99",
        "1.5E+9",
        "-0.0049999999999999999999999",
        "-0",
    ]
    for _ in range(200):
        large_order = rng.choice(
            ["1e25", "98765432109876543210.123456789"]
        ), rng.randrange(2**31)
        other_orders = [
            (rng.choice(prices), rng.randint(-3, 3)) for _ in range(rng.randrange(4))
        ]
        sales.append([large_order, *other_orders, (large_order[0], -large_order[1])])

    events, expected = [], []
    for i, orders in enumerate(sales):
        category = f"{i:03d}"
        events += [
            payload(category=category, quantity=quantity).replace(
                b"10.0", price.encode()
            )
            for price, quantity in orders
        ]
        with localcontext(prec=400, rounding=ROUND_HALF_UP):
            total = sum(Decimal(price) * quantity for price, quantity in orders)
            expected.append(
                (category, round(total, 2), len(orders), round(total / len(orders), 2))
            )
    assert figures(spark, SALES_BY_CATEGORY, *events) == expected


def test_windows_of_any_length_are_epoch_aligned(spark):
    windows_df = windows(spark, EVENT_TYPE_COUNTS, payload(), length=13 * MINUTE)
    [(window_start,)] = tuples(windows_df.selectExpr("unix_seconds(window_start)"))
    assert window_start == START.timestamp() // 780 * 780


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events = [payload(event_time=ts) for ts in (START, at(60) - MICROSECOND, at(60))]
    windows_df = windows(spark, EVENT_TYPE_COUNTS, *events, length=HOUR).drop(
        "event_type"
    )
    assert sorted_tuples(windows_df) == [(START, at(60), 2), (at(60), at(120), 1)]


def test_means_match_exact_arithmetic_near_rounding_ties(spark):
    rng = random.Random(3)
    decimal_context = Context(prec=60)
    cases = []
    for _ in range(500):
        count = rng.choice([1, 3, 7, 10**6 + 3, 2**31 - 1])
        total_at_tie = Decimal(rng.randrange(-(10**6), 10**6) * 10 + 5) / 1000 * count
        cases.append(
            (
                decimal_context.add(
                    total_at_tie, rng.choice([-1, 0, 1]) * Decimal("1e-18")
                ),
                count,
            )
        )
    input_df = spark.createDataFrame(cases, "amount decimal(38,18), count bigint")
    means_df = input_df.withColumn("mean", mean_in_cents(col("amount"), col("count")))
    for amount, count, mean in tuples(means_df):
        assert mean == decimal_context.divide(amount, count).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_all_window_tables_share_one_json_parse_and_one_shuffle(spark, export_dir):
    events = decode_for_tables(Dataset(spark, export_dir).records(), WINDOW_TABLES)
    metrics_df = aggregate_window_metrics(events, WINDOW_TABLES)
    assert count_json_parses_per_step(metrics_df) == count_json_parses_per_step(events)
    assert (
        len(count_json_parses_per_step(metrics_df)),
        physical_plan(metrics_df).count("Exchange "),
    ) == (1, 1)
