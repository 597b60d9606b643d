"""Fixtures for the shared Spark session and for accessing the sample tables from Spark and DuckDB."""

from __future__ import annotations

import functools
import os
import time
from pathlib import Path

import duckdb
import pytest

from kerbline.plans import inputs
from kerbline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the local time zone of this process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _get_sample_dir(scale_factor):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sql():
    """Return a function that runs DuckDB SQL against the Parquet tables in a folder."""

    def run_query(query, folder):
        with duckdb.connect() as connection:
            for table_path in Path(folder).glob("*.parquet"):
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
            return connection.sql(query).to_arrow_table()

    return run_query


@pytest.fixture(scope="session", autouse=True)
def zones_read_once():
    """Cache zone loading and indexing. Dozens of jobs index the same boundaries, so this halves the test run time."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "zoning", functools.cache(inputs.zoning))
        patch.setattr(inputs, "zone_index", functools.cache(inputs.zone_index))
        yield
