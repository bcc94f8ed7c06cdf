import os
from pathlib import Path

import pytest

from marginbook.session import build_session
from marginbook.settings import ABSENT_MEASURES, BROADCAST_BYTES, ROWS_PER_SALT
from tests import builders

pytest.register_assert_rewrite("tests.agreement")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough(samples, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample with edge-case values injected."""
    return builders.write_dirty_sample(
        samples / "sf0.001", tmp_path_factory.mktemp("rough")
    )


@pytest.fixture
def tables(samples, tmp_path_factory, settings):
    """Return a factory that writes rows as input tables, with the sample's chart of accounts, and returns their path.

    The tables contain only the measures used in their rows, so all other measures are declared absent.
    """
    settings({ABSENT_MEASURES: "*"})
    return lambda **rows_by_table: builders.write_tables(
        tmp_path_factory.mktemp("tables"), samples / "sf0.001", **rows_by_table
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Force the large-data code paths: disable broadcast joins and partition coalescing, and trigger key salting."""
    settings(
        {
            BROADCAST_BYTES: "0",
            ROWS_PER_SALT: "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def report(spark, tables):
    """Return a function that runs a job with default arguments on the given rows.

    The function asserts that the output has no duplicate rows and returns it as a set of tuples.
    """

    def run_job(job, **rows_by_table):
        result_rows = [
            tuple(row) for row in job(spark, tables(**rows_by_table)).collect()
        ]
        assert len(result_rows) == len(set(result_rows))
        return set(result_rows)

    return run_job
