import os
from pathlib import Path

import pytest

from tests import awkward
from tests.rows import RecordSourceDir
from tillstream.operators.groups import HOT_KEY_ROWS_SETTING
from tillstream.session import build_session, temporary_settings
from tillstream.sinks.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs, for which the JVM's optimizing compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
            "spark.checkpoint.dir": str(session_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_export_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small export of edge cases: ties, hot keys, extreme amounts and malformed records."""
    return awkward.write_export(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def inbox(tmp_path) -> RecordSourceDir:
    return RecordSourceDir(tmp_path / "inbox")


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that a few dozen rows per key trigger skew handling."""
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "16"}):
        yield
