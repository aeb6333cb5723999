import os
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from spendloom.operators import joins
from spendloom.session import build_session
from spendloom.storage.table import Table
from spendloom.storage.warehouse import Warehouse
from tests.inputs import write_fuzzed_inputs, write_inputs


class Crash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_fuzzed_inputs(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), channel_mapping=[])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes input tables to a new temporary directory."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the broadcast and skew thresholds so small inputs take the large-data code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Inject one ``Crash`` after a table's files are written but before they are published."""
    return partial(_inject_crash, monkeypatch, published=False)


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Inject one ``Crash`` right after a table is published, before any later step runs."""
    return partial(_inject_crash, monkeypatch, published=True)


def _inject_crash(monkeypatch, table: str, after_versions: int = 0, *, published: bool):
    original_publish = Table.publish
    attempts = count()

    def publish_or_crash(self, *args, **kwargs):
        should_crash = (
            self.path.endswith(table.replace(".", "/"))
            and next(attempts) == after_versions
        )
        if published or not should_crash:
            original_publish(self, *args, **kwargs)
        if should_crash:
            raise Crash(table)

    monkeypatch.setattr(Table, "publish", publish_or_crash)
    return Crash
