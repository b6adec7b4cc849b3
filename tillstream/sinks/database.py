"""JDBC sink that writes to a SQL database with one transaction per batch.

Executors write a batch to a staging table in parallel. The database then merges it into the target
table in a single transaction, so readers see all of a batch or none, and no row passes through
the Spark driver. Writes are idempotent.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
)

from tillstream.functions.times import as_utc
from tillstream.operators.keyed import first_per_key
from tillstream.schemas import Columns
from tillstream.scratch import is_local

SETTINGS_PREFIX = "spark.tillstream.jdbc."

_DIGEST_COLUMN = "key_digest"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """Database-specific types, limits and features. `pads_text` means "a" equals "a "."""

    type_names: Mapping[str, str]
    max_text_bytes: int
    max_indexed_bytes: int
    holds_nul: bool = False
    pads_text: bool = False
    resolves_conflicts: bool = False


# Keyed by JDBC subprotocol, the name that follows "jdbc:" in the URL.
DIALECTS = {
    "postgresql": Dialect(
        {"string": "TEXT", "timestamp": "TIMESTAMPTZ"},
        10**9,
        2_000,
        resolves_conflicts=True,
    ),
    "derby": Dialect(
        {"string": "VARCHAR(32672)"}, 32_672, 8_000, holds_nul=True, pads_text=True
    ),
}


@dataclass(frozen=True)
class TargetTable:
    """A database table definition. Columns are NOT NULL unless listed in `optional`.

    Rows are inserted only if their key is absent, or upserted if `replaces` is set. With a
    `version` column, only a higher version overwrites a row. Columns in `searched_by` are indexed.
    With `has_long_keys`, string keys are stored in full but a digest column enforces uniqueness.
    """

    name: str
    columns: Columns
    keys: Sequence[str]
    replaces: bool = False
    version: str | None = None
    optional: Sequence[str] = ()
    searched_by: Sequence[str] = ()
    has_long_keys: bool = False


class WriteResult(NamedTuple):
    """Row counts for a batch: those inserted or updated, and those rejected as unstorable."""

    changed_rows: int
    refused_rows: int


@dataclass(frozen=True)
class Database:
    """A database reachable from every executor. Its JDBC driver must be on the classpath."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> Dialect:
        name = self.url.removeprefix("jdbc:").split(":")[0]
        if name not in DIALECTS:
            raise ValueError(
                f"unsupported database {name!r}; use one of {sorted(DIALECTS)}"
            )
        return DIALECTS[name]

    def read(self, table: str) -> DataFrame:
        """Read a table, or a parenthesised subquery with an alias."""
        return self.spark.read.jdbc(
            self.url, table, properties=dict(self.properties)
        ).drop(_DIGEST_COLUMN)

    def ensure_table(self, target: TargetTable) -> None:
        """Create the table and its indexes if the table does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                target.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else target.name
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as tables:
                if tables.next():
                    return
        self._transact(build_create_statements(target, self.dialect))

    def greatest(self, target: TargetTable, column: str) -> int:
        """Return the maximum value of an integer column, or 0 if the table is empty."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(
                f'SELECT MAX("{column}") FROM {target.name}'
            )
            result_set.next()
            return result_set.getLong(1)

    def delete_before(self, target: TargetTable, column: str, cutoff: datetime) -> int:
        """Delete rows where `column` is earlier than `cutoff` and return the number deleted."""
        java = self.spark._jvm.java
        instant = java.time.Instant.parse(as_utc(cutoff).isoformat())
        sql = f'DELETE FROM {target.name} WHERE "{column}" < ?'
        with self._connection() as connection, closing(
            connection.prepareStatement(sql)
        ) as delete:
            delete.setTimestamp(1, getattr(java.sql.Timestamp, "from")(instant))
            return delete.executeLargeUpdate()

    def deliver(self, df: DataFrame, target: TargetTable) -> WriteResult:
        """Write a batch, deduplicated by key, in a single transaction."""
        with self.staged(df, target) as commit:
            return commit()

    @contextmanager
    def staged(
        self, df: DataFrame, target: TargetTable
    ) -> Iterator[Callable[[], WriteResult]]:
        """Write a batch to a staging table and yield a commit function to call within the block.

        A row that the database can't store would fail its batch on every retry, so such rows are
        counted and skipped, never modified. Use `refused` to inspect them.
        """
        staging = f"staging_{uuid.uuid4().hex}"
        physical = _get_physical_target(target, self.dialect)
        self._transact([_build_create_table_sql(staging, physical, self.dialect)])
        try:
            if rejected_count := self.refused(df, target).count():
                _log.warning(
                    "%s can't hold %d rows of a batch", target.name, rejected_count
                )
            valid_df = df.where(self._fits(target)).withColumn(
                _DIGEST_COLUMN, _key_digest(target)
            )
            # Repartition, since coalescing would limit the whole upstream stage to this many tasks.
            repartitioned_df = valid_df.select(*physical.columns).repartition(
                self.max_connections, *physical.keys
            )
            deduplicated_df = first_per_key(
                repartitioned_df, physical.keys, list(target.columns)
            )
            deduplicated_df.write.jdbc(
                self.url, staging, "append", dict(self.properties)
            )
            merge_statements = build_merge_statements(target, staging, self.dialect)
            yield lambda: WriteResult(self._transact(merge_statements), rejected_count)
        finally:
            self._transact([f"DROP TABLE {staging}"])

    def refused(self, df: DataFrame, target: TargetTable) -> DataFrame:
        """Return rows with a null in a required column or a string this database can't store."""
        return df.where(~self._fits(target))

    def _fits(self, target: TargetTable) -> Column:
        dialect = self.dialect
        indexed = {
            *_get_physical_target(target, self.dialect).keys,
            *target.searched_by,
        }
        checks = [
            isnotnull(name) for name in target.columns if name not in target.optional
        ]
        for name in (
            name for name, data_type in target.columns.items() if data_type == "string"
        ):
            max_bytes = (
                dialect.max_indexed_bytes if name in indexed else dialect.max_text_bytes
            )
            has_valid_chars = ~col(name).contains("\0") | lit(dialect.holds_nul)
            checks.append(
                isnull(name) | ((octet_length(name) <= max_bytes) & has_valid_chars)
            )
        return reduce(and_, checks)

    def _transact(self, statements: Sequence[str]) -> int:
        """Run statements in one transaction and return the last statement's affected row count."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    row_counts = [
                        statement.executeLargeUpdate(sql) for sql in statements
                    ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            return row_counts[-1]

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def build_create_statements(target: TargetTable, dialect: Dialect) -> list[str]:
    """Build the DDL for the table, its unique key index and its secondary indexes."""
    physical = _get_physical_target(target, dialect)
    return [
        _build_create_table_sql(target.name, physical, dialect),
        f"CREATE UNIQUE INDEX {target.name}_key ON {target.name} ({_format_column_list(physical.keys)})",
        *[
            f'CREATE INDEX {target.name}_{column} ON {target.name} ("{column}")'
            for column in target.searched_by
        ],
    ]


def build_merge_statements(
    target: TargetTable, staging: str, dialect: Dialect
) -> list[str]:
    """Build the SQL that merges the staging table into the target.

    DISTINCT removes duplicates staged by task retries. With ON CONFLICT, concurrent writes wait on
    conflicting keys instead of failing, and locking the keys in sorted order prevents deadlocks.
    """
    physical = _get_physical_target(target, dialect)
    columns = _format_column_list(physical.columns)
    keys = _format_column_list(physical.keys)
    version = target.version
    source_query = f"SELECT DISTINCT {columns} FROM {staging}"
    if dialect.resolves_conflicts:
        value_columns = [name for name in physical.columns if name not in physical.keys]
        update = "UPDATE SET " + ", ".join(
            f'"{name}" = excluded."{name}"' for name in value_columns
        )
        update += f' WHERE excluded."{version}" > t."{version}"' if version else ""
        return [
            f"INSERT INTO {target.name} AS t ({columns}) {source_query} ORDER BY {keys} "
            f"ON CONFLICT ({keys}) DO {update if target.replaces else 'NOTHING'}"
        ]
    join_condition = " AND ".join(f't."{key}" = s."{key}"' for key in physical.keys)
    insert = (
        f"INSERT INTO {target.name} ({columns}) SELECT {columns} FROM ({source_query}) s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target.name} t WHERE {join_condition})"
    )
    replace_condition = join_condition + (
        f' AND s."{version}" > t."{version}"' if version else ""
    )
    is_replaced = f"EXISTS (SELECT 1 FROM {staging} s WHERE {replace_condition})"
    delete = f"DELETE FROM {target.name} t WHERE {is_replaced}"
    return [delete, insert] if target.replaces else [insert]


def _get_physical_target(target: TargetTable, dialect: Dialect) -> TargetTable:
    """Return the physical table, keyed by a digest if an index can't distinguish string keys."""
    if not (target.has_long_keys or dialect.pads_text):
        return target
    keys = [key for key in target.keys if target.columns[key] != "string"]
    return replace(
        target,
        columns={**target.columns, _DIGEST_COLUMN: "CHAR(64)"},
        keys=[*keys, _DIGEST_COLUMN],
    )


def _key_digest(target: TargetTable) -> Column:
    hex_keys = [F.hex(key) for key in target.keys if target.columns[key] == "string"]
    return sha2(concat_ws(" ", *hex_keys), 256)


def _build_create_table_sql(name: str, target: TargetTable, dialect: Dialect) -> str:
    column_defs = [
        f'"{column}" {dialect.type_names.get(data_type, data_type)}'
        + ("" if column in target.optional else " NOT NULL")
        for column, data_type in target.columns.items()
    ]
    return f"CREATE TABLE {name} ({', '.join(column_defs)})"


def _format_column_list(columns: Iterable[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the serving database, or None if no `url` is configured. Credentials are optional."""
    url = spark.conf.get(f"{SETTINGS_PREFIX}url", None)
    credentials = {
        key: spark.conf.get(SETTINGS_PREFIX + key, None) for key in ("user", "password")
    }
    properties = {key: value for key, value in credentials.items() if value is not None}
    return Database(spark, url, properties) if url else None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-process Derby database for testing. It opens no port.

    Requires local mode, because executors in other processes can't connect to it.
    """
    if not is_local(spark):
        raise ValueError(
            f"an embedded database needs a local session; set {SETTINGS_PREFIX}url"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    java.lang.System.setProperty("derby.system.durability", "test")
    java.lang.System.setProperty("derby.storage.pageCacheSize", "16384")
    with tempfile.TemporaryDirectory(prefix="tillstream-database-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/trial"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            yield Database(spark, url)
        finally:
            # Derby reports even a successful shutdown as an error.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")
