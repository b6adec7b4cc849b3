"""Tests that every exact plan matches its reference SQL on typical, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.compare import assert_same_table, physical_plan, run_sql
from tillstream.operators.groups import HOT_KEY_ROWS_SETTING
from tillstream.plans import sql
from tillstream.plans.catalog import all_plans
from tillstream.session import temporary_settings

PLANS = all_plans()
ORDERED_PLANS = {
    "recent_events",
    "sales_by_category_since",
    "sales_by_country_since",
    "device_stats_since",
    "event_funnel",
    "revenue_by_category",
    "revenue_by_country",
    "revenue_over_time",
    "events_per_minute",
}
# Read the edge-case data in a time zone far from UTC, with hot keys split into many slices.
SETTINGS = {
    "export_dir": {},
    "awkward_dir": {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        HOT_KEY_ROWS_SETTING: "16",
    },
    "empty_dir": {},
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\((\w+#\d+L? (A|DE)SC|spec)"
)


class Outcome(NamedTuple):
    actual: pa.Table
    expected: pa.Table
    plan: str
    may_be_empty: bool


@pytest.fixture(scope="module", params=list(SETTINGS))
def outcomes(request, spark):
    """Run the selected plans concurrently, since no single plan saturates the machine."""
    data_dir = request.getfixturevalue(request.param)

    def run_plan(name: str) -> Outcome:
        df = PLANS[name](spark, data_dir)
        expected = run_sql(sql.statement(name), data_dir)
        return Outcome(
            df.toArrow(), expected, physical_plan(df), request.param == "empty_dir"
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    plan_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with temporary_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        yield {name: pool.submit(run_plan, name) for name in plan_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_reference_sql_and_stays_distributed(outcomes, name):
    outcome = outcomes[name].result()
    assert_same_table(outcome.actual, outcome.expected, ordered=name in ORDERED_PLANS)
    assert outcome.expected.num_rows > 0 or outcome.may_be_empty
    assert not UNSCALABLE_PLAN_PATTERN.search(outcome.plan)


def test_pattern_detects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(3)
    window_dfs = [
        df.selectExpr(f"sum(id) over ({order})") for order in ("", "order by id")
    ]
    for unscalable_df in (df.join(df.toDF("other")), *window_dfs):
        assert UNSCALABLE_PLAN_PATTERN.search(physical_plan(unscalable_df))
