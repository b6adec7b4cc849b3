"""End-to-end CLI tests, from event generation to reporting and retention."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tests.compare import by_key
from tests.rows import at, make_event, logged
from tillstream import commands
from tillstream.cli import build_parser, main
from tillstream.functions.times import HOUR, MINUTE, SECOND


@pytest.fixture
def result(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads back its saved output."""

    def run_command(*args: str):
        path = str(tmp_path_factory.mktemp("command") / "result")
        main([*args, "--save", path])
        return spark.read.parquet(path)

    return run_command


def test_ingest_option_defaults_and_overrides():
    options = build_parser().parse_args(
        ["ingest", "shop", "--broker", "broker.invalid:9092"]
    )
    assert (options.window, options.lateness, options.trigger) == (
        MINUTE,
        2 * MINUTE,
        10 * SECOND,
    )
    options = build_parser().parse_args(
        ["ingest", "shop", "--window", "1h", "--topics", "a,b"]
    )
    assert (options.window, options.topics) == (HOUR, ["a", "b"])


@pytest.mark.parametrize(
    "arguments",
    [[], ["run", "no_such_plan", "data"], ["ingest", "shop", "--window", "soon"]],
)
def test_invalid_arguments_exit_with_usage(capsys, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: tillstream" in capsys.readouterr().err


@pytest.mark.parametrize(
    "options",
    [{}, {"broker": "a", "folder": "b"}, {"folder": "b", "also": ["no_such_stream"]}],
)
def test_ingest_rejects_invalid_options_before_starting(spark, tmp_path, options):
    with pytest.raises(ValueError):
        commands.ingest(spark, str(tmp_path), **options)
    assert not list(tmp_path.iterdir())


def test_generate_ingest_report_and_purge(result, tmp_path, capsys):
    topics_dir = str(tmp_path / "topics")
    shop_dir = str(tmp_path / "shop")
    main(["generate", "--folder", topics_dir, "--count", "400"])
    extra_streams = "deduplicated_sales,event_rates"
    table_sizes_df = result(
        "ingest", shop_dir, "--folder", topics_dir, "--once", "--also", extra_streams
    )
    counts = by_key(table_sizes_df, "table_name", "record_count")
    assert (counts["events"], counts["device_stats"], counts["quarantine"]) == (
        400,
        400,
        0,
    )
    assert (
        result("run", "sales_summary", shop_dir).first().total_orders
        == counts["sales_by_country"]
    )
    assert by_key(result("merge", shop_dir, topics_dir), "outcome", "count") == {
        "already_stored": 400
    }

    main(["compact", shop_dir])
    deleted = by_key(
        result("purge", shop_dir, "--as-of", "2999-01-01"), "table_name", "deleted_rows"
    )
    assert deleted["events"] == 400 and deleted["event_rates"] > 0
    assert deleted["deduplicated_sales"] == deleted["sales_by_category"] > 0

    main(["retired", shop_dir, "--min-age", "0s"])
    assert f"{shop_dir}/events/data/" in capsys.readouterr().out
    main(["run", "no_new_events_alert", shop_dir])
    assert "true" in capsys.readouterr().out


def test_import_backfill_and_rollup(result, tmp_path):
    events = [logged(1), logged(2, event_time=at(days=1))]
    export_path = awkward.write_export(tmp_path, {"event_log": events})
    shop_dir = str(tmp_path / "shop")

    def run_and_count_sales_windows(*args: str) -> int:
        return by_key(result(*args), "table_name", "row_count")["sales_by_country"]

    assert run_and_count_sales_windows("import-tables", shop_dir, export_path) == 0
    assert (
        run_and_count_sales_windows(
            "backfill", shop_dir, "--since", at(days=1).isoformat()
        )
        == 1
    )
    assert run_and_count_sales_windows("backfill", shop_dir) == 2
    weekly_df = result("rollup", shop_dir).where("grain = 'week'")
    assert by_key(weekly_df, "group_value", "total_revenue") == {
        "Books": 40,
        "France": 40,
    }


def test_publishes_valid_outbox_events_and_rejects_invalid_ones(spark, tmp_path):
    export_path = awkward.write_export(
        tmp_path, {"outbox_events": [make_event(1), make_event(2, price=None)]}
    )
    topics_dir = str(tmp_path / "topics")
    rejected_dir = str(tmp_path / "rejected")
    main(
        [
            "publish",
            f"{export_path}/outbox_events.parquet",
            rejected_dir,
            "--folder",
            topics_dir,
        ]
    )
    assert (
        spark.read.parquet(topics_dir).count(),
        spark.read.parquet(rejected_dir).count(),
    ) == (1, 1)


def test_generator_runs_until_stopped(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(commands.generate, spark, folder=str(tmp_path))
        while not (future.done() or (tmp_path / "_SUCCESS").exists()):
            time.sleep(0.1)
        assert not future.done()
        [query] = spark.streams.active
        query.stop()
    assert spark.read.parquet(str(tmp_path)).count() > 0
