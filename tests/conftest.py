"""Shared fixtures for the Spark session and sample exports."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with daylight saving, to catch results that depend on the time zone."""
    from tillcast.session import build_session

    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcasts and shuffle partition coalescing so that small tables are planned like large ones."""
    configure("spark.tillcast.broadcastBytes", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that injects a one-time failure just before or after the next commit to the given table."""
    from tests.support import Stopped
    from tillcast.sources import files

    write_text = files.write_text

    def inject_failure(table: str, committed: bool) -> None:
        def failing_write_text(spark, path, text):
            if f"/{table}/changes-" not in path:
                return write_text(spark, path, text)
            monkeypatch.setattr(files, "write_text", write_text)
            if committed:
                write_text(spark, path, text)
            raise Stopped

        monkeypatch.setattr(files, "write_text", failing_write_text)

    return inject_failure


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest set of sample exports."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory of sample exports with many edge-case rows added."""
    from tests.odd_rows import write_with_edge_cases

    export_dir = tmp_path_factory.mktemp("exports")
    write_with_edge_cases(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", export_dir)
    return str(export_dir)
