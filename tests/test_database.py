"""Tests for the serving database sink, using an embedded in-process database."""

from dataclasses import replace
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tests.compare import by_key, tuples
from tests.rows import at, logged, payload, df_from_tuples, make_uuid
from tillstream.plans import sql
from tillstream.schemas import EVENT_TYPE_COUNTS
from tillstream.session import temporary_settings
from tillstream.sinks.database import (
    DIALECTS,
    TargetTable,
    get_configured_database,
    embedded_database,
    build_merge_statements,
)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


def counts(spark, *rows: tuple):
    """Build an event type counts batch from (start minute, type, count, update minute) tuples."""
    windows = [
        (at(start), at(start + 1), event_type, n, at(updated))
        for start, event_type, n, updated in rows
    ]
    return {
        EVENT_TYPE_COUNTS: df_from_tuples(spark, windows, **EVENT_TYPE_COUNTS.columns)
    }


def test_failed_batch_is_fully_rolled_back(spark, database):
    columns = {"name": "string", "amount": "decimal(14,2)", "stamp": "int"}
    target = TargetTable("amounts", columns, ["name"], replaces=True, version="stamp")
    database.ensure_table(
        replace(target, columns={**columns, "amount": "decimal(3,2)"})
    )

    def upsert(*rows: tuple) -> None:
        database.deliver(df_from_tuples(spark, rows, **columns), target)

    upsert(("a", Decimal(1), 1))
    with pytest.raises(Py4JJavaError):
        upsert(("a", Decimal(2), 2), ("too large", Decimal(100), 2))
    assert tuples(database.read("amounts")) == [("a", 1, 1)]


def test_database_is_configured_from_session_settings(spark):
    assert get_configured_database(spark) is None
    # The URL and credentials are dummy values.
    settings = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "user": "tester",
        "password": "none",
    }
    with temporary_settings(
        spark, {f"spark.tillstream.jdbc.{k}": v for k, v in settings.items()}
    ):
        database = get_configured_database(spark)
    assert {"url": database.url, **database.properties} == settings
    assert database.dialect is DIALECTS["postgresql"]


def test_postgresql_upsert_uses_single_on_conflict_statement():
    def build_statements(**options) -> list[str]:
        target = TargetTable("t1", {"id": "int", "stamp": "int"}, ["id"], **options)
        return build_merge_statements(target, "s1", DIALECTS["postgresql"])

    insert = (
        'INSERT INTO t1 AS t ("id", "stamp") SELECT DISTINCT "id", "stamp" FROM s1 ORDER BY "id" '
        'ON CONFLICT ("id") DO'
    )
    upsert = f'{insert} UPDATE SET "stamp" = excluded."stamp"'
    assert build_statements() == [f"{insert} NOTHING"]
    assert build_statements(replaces=True) == [upsert]
    versioned_upsert = f'{upsert} WHERE excluded."stamp" > t."stamp"'
    assert build_statements(replaces=True, version="stamp") == [versioned_upsert]
