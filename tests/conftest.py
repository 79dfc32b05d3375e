"""Shared fixtures: a local Spark session that retries failed tasks once, and the test data directories."""

import os
from itertools import count
from pathlib import Path

import pytest

from tests.support import SimulatedCrash, plan_text, write_tables
from wickline.session import build_session
from wickline.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour offset with daylight saving to verify that no job depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a factory that writes a data directory from per-table rows. Unspecified tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plans(spark, monkeypatch, setting) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    setting("spark.sql.maxMetadataStringLength", "5000")
    df_class = type(spark.range(0))
    captured_plans = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_plans.append(plan_text(df)) or checkpoint(df),
    )
    return captured_plans


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate a crash on the ``nth`` write to a table, after the data is written but before it is committed."""

    def inject_crash(table: str, nth: int = 1) -> None:
        write_text = files.write_text
        call_counter = count(1)

        def write_or_crash(spark, location, text=""):
            if f"/{table}/write=" in location and next(call_counter) == nth:
                raise SimulatedCrash("stopped by the test")
            write_text(spark, location, text)

        monkeypatch.setattr(files, "write_text", write_or_crash)

    return inject_crash
