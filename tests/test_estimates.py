"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.compare import assert_close_counts, read_rows, run_sql, sorted_tuples, tuples
from tillstream.analytics.sketches import HEAVY_HITTER_FIELDS
from tillstream.plans import estimates, ingest, sql


@pytest.fixture(scope="module", params=["large_export_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def log(data_dir) -> list[dict]:
    return read_rows(data_dir, "event_log")


def assert_matches_with_approx_counts(
    actual: list[tuple], expected: list[tuple]
) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert_close_counts(
        (approx[-1], exact[-1]) for approx, exact in zip(actual, expected)
    )


def test_streamed_device_stats(spark, data_dir):
    exact_sql = f"""
        SELECT date_trunc('minute', event_time) AS start, device,
               count(*), count(DISTINCT session_id)
        FROM ({sql.statement("decoded")})
        WHERE event_time IS NOT NULL AND device IS NOT NULL GROUP BY ALL"""
    stats_df = ingest.stream_device_stats(spark, data_dir).drop("window_end")
    assert_matches_with_approx_counts(
        sorted_tuples(stats_df), sorted_tuples(run_sql(exact_sql, data_dir))
    )


def test_unique_sessions_by_hour_day_and_overall(spark, data_dir, log):
    hours = [
        row["event_time"].replace(minute=0, second=0, microsecond=0) for row in log
    ]
    first_hour = min(hours, default=None)
    sessions = defaultdict(list)
    for row, hour in zip(log, hours):
        starts = {
            "hour": hour,
            "day": hour.replace(hour=0),
            "all": first_hour.replace(hour=0),
        }
        for grain, start in starts.items():
            sessions[grain, start, row["device"]].append(row["session_id"])
    assert_matches_with_approx_counts(
        sorted_tuples(estimates.approx_unique_sessions_rollup(spark, data_dir)),
        sorted((*key, len(ids), len(set(ids))) for key, ids in sessions.items()),
    )


def test_order_value_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, log
):
    order_values = defaultdict(list)
    for row in log:
        if row["event_type"] == "purchase":
            order_values[row["category"]].append(row["price"] * row["quantity"])
    actual = sorted_tuples(estimates.approx_order_value_quantiles(spark, data_dir))
    expected_keys = [
        (category, percent)
        for category in sorted(order_values)
        for percent in (50, 90, 99)
    ]
    assert [row[:2] for row in actual] == expected_keys
    for category, percent, count, value in actual:
        sorted_values = sorted(order_values[category])
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(
    spark, data_dir, log
):
    total = len(log)
    counts = Counter(
        (field, row[field]) for row in log for field in HEAVY_HITTER_FIELDS
    )
    rows = tuples(estimates.approx_heavy_hitters(spark, data_dir))
    assert {row[:2] for row in rows} >= {
        key for key in counts if counts[key] >= 0.005 * total
    }
    for field, value, estimate, total_rows in rows:
        assert total_rows == total and counts[field, value] >= 0.004 * total
        assert abs(estimate - counts[field, value]) <= 0.001 * total


def test_audience_overlap_of_every_pair_of_known_categories(spark, data_dir, log):
    known_values = {tuple(row.values()) for row in read_rows(data_dir, "known_values")}
    audiences = defaultdict(set)
    for row in log:
        if ("category", row["category"]) in known_values:
            audiences[row["category"]].add(row["customer_id"])
    rows = sorted_tuples(estimates.approx_category_audience_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for category_a, category_b, size_a, size_b, overlap in rows:
        a = audiences[category_a]
        b = audiences[category_b]
        assert (size_a, size_b) == pytest.approx((len(a), len(b)), rel=0.05)
        assert overlap == pytest.approx(len(a & b), abs=0.05 * len(a | b))
