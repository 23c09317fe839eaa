"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from stationload.plans.common_sql import with_view_definitions
from stationload.session import build_session
from tests import builders, compare, odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow one retry per task, since tasks can also be retried on a cluster.
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # A half-hour offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Retain every executed plan, because the query plan checks inspect all of them.
        "spark.sql.ui.retainedExecutions": "1000000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("stationload tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def daytime_bar(sample_dir):
    """Return the midpoint between the MAEs of the last-year forecast and the all-station mean."""
    sql = """
        SELECT (avg(abs_residual) + avg(abs(actual - mean))) / 2 FROM v_residual
        JOIN (SELECT day_type, hour, avg(passengers) AS mean FROM v_demand
              WHERE survey_year = 2023 AND hour >= 5 GROUP BY ALL) USING (day_type, hour)"""
    return compare.run_sql(with_view_definitions(sql), sample_dir)[0][0].as_py()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))
