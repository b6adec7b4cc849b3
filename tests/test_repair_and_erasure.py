"""Tests for quarantine replay, customer erasure and storage reclamation. All data is synthetic."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, by_key, sorted_tuples, tuples
from tests.rows import (
    at,
    make_event_log_df,
    logged,
    payload,
    make_records_df,
    df_from_tuples,
    make_uuid,
)
from tillstream import commands
from tillstream.functions.times import DAY
from tillstream.jobs import erasure
from tillstream.jobs.loading import load_records
from tillstream.jobs.repair import replay_quarantined
from tillstream.plans import sql


def test_replay_applies_only_supported_repairs_and_leaves_invalid_records_quarantined(
    spark, store
):
    expected_outcomes = {
        payload(2, price="1.005", quantity="-03"): (
            "inserted",
            "visit-1",
            Decimal("1.01"),
            -3,
        ),
        payload(3, session_id=None, sessionId=7): ("inserted", "7", 10, 2),
        payload(3, quantity="9", event_id=make_uuid(3).upper()): (
            "duplicate",
            "visit-1",
            10,
            9,
        ),
        payload(1, price="5", sessionId="other"): ("duplicate", "visit-1", 5, 2),
    }
    unrepairable = [
        payload(4, price=text)
        for text in (" 1", "1.", "1e2", "+1", "1\n", "99999999.995")
    ]
    unrepairable += [
        payload(4, quantity=text) for text in ("2.0", "2147483648", "٢")
    ] + [b"{"]
    expected_outcomes |= dict.fromkeys(
        unrepairable, ("still_refused", None, None, None)
    )
    load_records(store, make_records_df(spark, [*expected_outcomes, payload(1)]))
    quarantined_rows = sorted_tuples(store.quarantine.read())

    replayed_df = replay_quarantined(store).orderBy("record_offset")
    actual_outcomes = tuples(
        replayed_df.select("outcome", "session_id", "price", "quantity")
    )
    assert actual_outcomes == list(expected_outcomes.values())
    assert by_key(store.events(), "event_id", "quantity") == {
        make_uuid(1): 2,
        make_uuid(2): -3,
        make_uuid(3): 2,
    }
    assert sorted_tuples(store.quarantine.read()) == quarantined_rows[4:]


def test_partially_failed_replay_completes_on_retry(spark, store):
    load_records(store, make_records_df(spark, [payload(1, price=None, cost=3)]))
    with patch.object(store.quarantine, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        replay_quarantined(store, {"price": "cost"})
    assert tuples(commands.repair(spark, store.root, ["price=cost"])) == [
        ("duplicate", 1)
    ]
    assert (
        tuples(store.events().select("price")),
        store.quarantine.read().count(),
    ) == ([(3,)], 0)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["long list", "short list"])
def test_erasure_deletes_requested_and_linked_rows_and_lists_all_affected_files(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(erasure, "MAX_BROADCAST_BYTES", broadcast_bytes)
    erased = [("Cust-1", "a", 0), ("anon-1", "a", 1)]
    retained = [
        ("CUST-2", "a", 1),
        ("anon-1", "b", 1),
        ("CUST-1 ", "c", 1),
        ("ANON-2", "c", 2),
    ]
    rows = [
        logged(
            i, customer_id=customer_id, session_id=session_id, event_time=at(days=day)
        )
        for i, (customer_id, session_id, day) in enumerate(erased + retained)
    ]
    store.log.replace(make_event_log_df(spark, rows))
    store.log.stage(make_event_log_df(spark, rows[1:2]))
    unaffected_files = store.events(at(days=2)).inputFiles()
    requests_df = df_from_tuples(
        spark, zip(["CUST-1", "cust-1", "CUST-9", None]), customer_id="string"
    )

    result = erasure.erase_customers(store, requests_df)
    report = sorted_tuples(erasure.erasure_report(result, store.events()))
    assert [row[1:] for row in report] == [(1, 0, 0, 0), (0, 1, 3, 3), (0, 0, 1, 1)]
    assert_same_table(store.events(), make_event_log_df(spark, rows[2:]))
    assert store.events(at(days=2)).inputFiles() == unaffected_files

    files = Path(store.log.path).rglob("*.parquet")
    affected_files = {
        str(file)
        for file in files
        if min(pq.read_table(file)["log_id"].to_pylist()) < 2
    }
    rerun_result = erasure.erase_customers(store, requests_df)
    assert (
        rerun_result.days.where("named_rows + linked_rows > 0").isEmpty()
        and len(affected_files) == 3
    )
    for files_df in (result.files, rerun_result.files):
        assert {
            urlparse(path).path for [path] in tuples(files_df.select("path"))
        } == affected_files


def test_erase_and_reclaim_commands_remove_customer_and_stale_files(
    spark, store, tmp_path
):
    store.log.replace(
        make_event_log_df(spark, [logged(1), logged(2, customer_id="CUST-2")])
    )
    (tmp_path / "requests.txt").write_text("CUST-2\n\n")
    assert (
        commands.erase(spark, store.root, str(tmp_path / "requests.txt")).count() == 1
    )
    assert commands.reclaim(spark, store.root).isEmpty()
    reclaimed_df = commands.reclaim(spark, store.root, 0 * DAY)
    assert tuples(reclaimed_df.select("table_name")) == [("events",)]
    assert tuples(store.events().select("log_id")) == [(1,)]
