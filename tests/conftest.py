"""Shared fixtures for the Spark session, the query tests' input tables, and query execution."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from blockreach.session import build_session
from tests.support.odd_rows import write_with_edge_cases
from tests.support.world import ReferenceDataset

MAX_CONCURRENT_QUERIES = 5


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of tables instead of the sample with odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.crossJoin.enabled": "false",
        # Use a non-UTC time zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and broadcast joins so that small inputs are executed like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.blockreach.broadcastBytes": "0",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return the ``--tables`` directory if given, otherwise the sample tables with edge-case rows added to each."""
    tables_dir = request.config.getoption("--tables", None)
    return tables_dir or write_with_edge_cases(
        f"{os.environ['TEST_DATA_DIR']}/sf0.01", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def world(data_dir):
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="session")
def query_results(request, spark, data_dir):
    """Run the queries of all selected tests concurrently, since one query on small tables leaves most cores idle."""

    def run_query(query):
        return query(spark, data_dir).toArrow().to_pylist()

    queries = {
        mark.kwargs["query"]: None
        for item in request.session.items
        for mark in item.iter_markers("checks")
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture
def rows(request, query_results):
    """Return the result of the query in the test's ``checks`` marker as a list of dicts."""
    return query_results[
        request.node.get_closest_marker("checks").kwargs["query"]
    ].result()
