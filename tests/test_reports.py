"""Tests for report parameters and query plans against exports and a live store."""

from datetime import datetime, timezone

import pytest

from tests import awkward
from tests.compare import assert_same_table, physical_plan, sorted_tuples, tuples
from tests.rows import at, make_event_log_df, logged, make_uuid
from tillstream.functions.times import MICROSECOND
from tillstream.jobs.loading import backfill_windows, import_tables
from tillstream.plans import monitoring, reports
from tillstream.plans.defaults import AS_OF
from tillstream.sources.dataset import Dataset

LOOKBACK_REPORTS = [
    reports.sales_by_category_since,
    reports.sales_by_country_since,
    reports.device_stats_since,
    reports.event_funnel,
    reports.sales_summary,
]


@pytest.mark.parametrize("report", LOOKBACK_REPORTS)
def test_lookback_must_be_between_one_minute_and_one_day(spark, empty_dir, report):
    for minutes in (1, 1440):
        report(spark, empty_dir, minutes)
    for minutes in (0, 1441, 1.5):
        with pytest.raises(ValueError, match="minutes"):
            report(spark, empty_dir, minutes)


def test_recent_events_limit_must_be_between_1_and_500(spark, export_dir):
    assert [reports.recent_events(spark, export_dir, n).count() for n in (1, 500)] == [
        1,
        500,
    ]
    for limit in (0, 501):
        with pytest.raises(ValueError, match="limit"):
            reports.recent_events(spark, export_dir, limit)


def test_lookback_has_inclusive_lower_bound_and_no_upper_bound(spark, store):
    events = [
        logged(1, event_time=at(0)),
        logged(2, event_time=at(999), category="Toys", price=50),
    ]
    backfill_windows(store, make_event_log_df(spark, events))

    def get_summary(as_of: datetime) -> list[tuple]:
        return tuples(reports.sales_summary(spark, store.root, 5, as_of))

    assert get_summary(at(5)) == [(5, 120, 2, "Toys", 100, "France", 120)]
    assert get_summary(at(5) + MICROSECOND) == [(5, 100, 1, "Toys", 100, "France", 100)]
    assert get_summary(at(days=2)) == [(5, 0, 0, None, None, None, None)]


def test_reports_match_between_store_and_source_export(spark, store, awkward_dir):
    import_tables(store, Dataset(spark, awkward_dir))
    for report in (reports.dashboard_refresh, reports.device_stats_since):
        assert_same_table(
            report(spark, store.root, as_of=AS_OF), report(spark, awkward_dir)
        )
    recent_df = reports.recent_events(spark, store.root)
    assert_same_table(
        recent_df, reports.recent_events(spark, awkward_dir), ordered=True
    )


def test_as_of_defaults_to_current_time_for_store(spark, store):
    event_times = {1: datetime.now(timezone.utc), 2: AS_OF}
    store.log.replace(
        make_event_log_df(
            spark, [logged(n, event_time=ts) for n, ts in event_times.items()]
        )
    )
    alert = monitoring.no_new_events_alert(spark, store.root)
    assert tuples(alert.select("event_count", "alerting")) == [(1.0, False)]
    assert tuples(reports.recent_events(spark, store.root, 1).select("event_id")) == [
        (make_uuid(1),)
    ]


def test_alerts_fire_only_after_pending_period(spark, tmp_path):
    up_values_by_instance = {
        "steady": [1, 1, 1, 1],
        "failing": [1, 0, 0, 0],
        "retired": [1, 0, None],
    }
    scrapes = [
        {
            "instance_name": name,
            "job_name": "api",
            "scraped_at": at(minute),
            "up_value": value,
        }
        for name, values in up_values_by_instance.items()
        for minute, value in enumerate(values)
    ]
    export_path = awkward.write_export(
        tmp_path, {"event_log": [logged()], "scrape_results": scrapes}
    )

    def get_active_alerts(minute: int) -> list[tuple]:
        status_df = monitoring.alert_status(spark, export_path, at(minute))
        return sorted_tuples(status_df.where("alert_state != 'normal'"))

    assert get_active_alerts(0) == []
    assert get_active_alerts(2) == [("api_down", "failing", "pending")]
    assert get_active_alerts(5) == [("api_down", "failing", "firing")]
    assert get_active_alerts(9) == [
        ("api_down", None, "pending"),
        ("no_new_events", None, "pending"),
    ]
    assert get_active_alerts(11) == [
        ("api_down", None, "firing"),
        ("no_new_events", None, "firing"),
    ]


def test_recent_events_pushes_down_time_filter_on_high_volume_log(spark, export_dir):
    plan = physical_plan(reports.recent_events(spark, export_dir))
    assert "GreaterThanOrEqual(event_time" in plan


def test_missing_or_unreadable_event_log_triggers_alert(spark, tmp_path):
    assert tuples(monitoring.no_new_events_alert(spark, str(tmp_path))) == [
        (AS_OF, None, True)
    ]
    assert tuples(monitoring.no_new_events_alert(spark, "gone://x", at())) == [
        (at(), None, True)
    ]
    (tmp_path / "event_log.parquet").write_text("made up for the test: no Parquet file")
    assert tuples(monitoring.no_new_events_alert(spark, str(tmp_path))) == [
        (AS_OF, None, True)
    ]


@pytest.mark.parametrize(
    "report", [*LOOKBACK_REPORTS, reports.dashboard_refresh, reports.events_per_minute]
)
def test_every_scan_uses_predicate_pushdown_and_column_pruning(
    spark, export_dir, report
):
    scans = physical_plan(report(spark, export_dir)).split("FileScan")[1:]
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(" in scan and "customer_id" not in scan
