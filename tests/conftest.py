"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from stormledger.session import start_session
from stormledger.sources.files import FileSystem
from stormledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # The queries are tiny, so the optimising JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -XX:+UseParallelGC -XX:+UseTransparentHugePages",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return an input directory containing the tables from ``generate_edge_case_tables``."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def inputs(tmp_path) -> str:
    """Return an input directory path for a test to populate with ``write_input_tables``."""
    return str(tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path, inputs) -> Warehouse:
    """Return an empty warehouse that reads from ``inputs``."""
    return Warehouse(spark, str(tmp_path / "warehouse"), inputs)


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that makes the named table's next write fail just before commit."""
    original_create_text = FileSystem.create_text
    tables_to_fail = set()

    def create_or_fail(filesystem, path, text):
        table_name = Path(path).parent.parent.name
        if table_name in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise OSError(f"made-up failure of {table_name}")
        original_create_text(filesystem, path, text)

    monkeypatch.setattr(FileSystem, "create_text", create_or_fail)
    return tables_to_fail.add


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session config for the duration of the test."""
    overridden_keys = []

    def set_config(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_config
    for key in overridden_keys:
        spark.conf.unset(key)
