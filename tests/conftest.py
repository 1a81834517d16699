import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from rotorwatch.session import create_local_session
from tests.support.odd_fleet import build_small_forests, write_edge_case_fleet
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(
        cores=8,
        settings={
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Path to the sample fleet's tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Path to small tables that cover edge cases."""
    return write_edge_case_fleet(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tables_of(tmp_path_factory):
    """Factory that writes the given rows as input tables, leaves the other tables empty, and returns the path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Path to tables that are all empty except for the saved forests."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), saved_forests=build_small_forests()
    )


@pytest.fixture(scope="session")
def run_on_each(spark):
    """Run a job on several folders concurrently, as query planning dominates its runtime; return Arrow tables."""

    def run(job, *folders):
        with ThreadPoolExecutor(len(folders)) as pool:
            return list(pool.map(lambda folder: job(spark, folder).toArrow(), folders))

    return run
