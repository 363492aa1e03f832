"""Fixtures for the local Spark session, the input table sets, and each job's result on each set."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from platewise.cli import JOBS
from platewise.operators.skew import SPLIT_ROWS_SETTING
from platewise.session import get_session
from platewise.sources.folders import Folder
from tests.support import InputTables, collect_rows
from tests.unruly import generate_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=(
            "sf0.01,unruly,empty" if "TEST_DATA_DIR" in os.environ else "unruly,empty"
        ),
        help="the sets of tables on which all jobs run: folders of TEST_DATA_DIR, empty, and unruly or unruly<seed>",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set", metafunc.config.getoption("--tables").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """A session with a very low threshold for splitting skewed keys, in a time zone with daylight saving time."""
    session = spark.newSession()
    session.conf.set(SPLIT_ROWS_SETTING, "5")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, tmp_path / "out")


@pytest.fixture(scope="session")
def table_sets(request, spark, tmp_path_factory):
    def load_table_set(name):
        if name == "empty":
            return InputTables.create(tmp_path_factory.mktemp(name))
        if name.startswith("unruly"):
            seed = int(name.removeprefix("unruly") or 0)
            return InputTables.create(
                tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables(seed)
            )
        return InputTables(Path(os.environ["TEST_DATA_DIR"]) / name)

    return {
        name: load_table_set(name)
        for name in request.config.getoption("--tables").split(",")
    }


@pytest.fixture
def tables(table_sets, table_set):
    return table_sets[table_set]


@pytest.fixture(scope="session")
def job_runs(request, spark, splitting_spark, table_sets):
    """Run the jobs of all selected tests in a thread pool, since one job on small tables leaves most cores idle."""

    def run_job(job, table_set):
        session = splitting_spark if table_set.startswith("unruly") else spark
        return collect_rows(JOBS[job](session, str(table_sets[table_set].path)))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(4)
    run_keys = dict.fromkeys(
        (params["job"], params["table_set"]) for params in selected_params
    )
    yield {key: pool.submit(run_job, *key) for key in run_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, table_set):
    """The rows that the test's `job` returns for its `tables`."""
    return job_runs[job, table_set].result()
