import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from pricelake.operators.groups import MAX_GROUP_ROWS_SETTING
from pricelake.queries import all_queries
from pricelake.runtime import build_session
from pricelake.sources.lake import Lake
from tests import odd_dataset
from tests.support import collect_dicts, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST transition on 10 March 2024, which must not affect any result.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_dataset.tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(finished_queries, name, data_dir) -> list[dict]:
    """Return the result rows of the query ``name`` on the dataset in ``data_dir``."""
    return finished_queries[name, data_dir].result()


@pytest.fixture(scope="module")
def finished_queries(request, spark) -> dict[tuple[str, str], Future]:
    """Run the queries for a module's selected tests concurrently, as they spend most of their time waiting."""
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    query_args = [
        (case["name"], request.getfixturevalue(case["data_dir"])) for case in cases
    ]

    def run_query(name, data_dir):
        return collect_dicts(all_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {args: pool.submit(run_query, *args) for args in query_args}


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"), slices=3)


@pytest.fixture
def max_group_rows(spark):
    """Yield a function that lowers the row threshold for skewed groups for one test."""
    # AQE would otherwise coalesce the small slices back into a single partition.
    coalesce_setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_setting, "false")
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_SETTING, str(max_rows))
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
    spark.conf.unset(coalesce_setting)
