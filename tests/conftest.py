from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from shelfmate.learning import retrieval
from shelfmate.operators import gathering, joins, ordering, similar_items
from shelfmate.plans.core_sql import RATINGS_FROM_ORDERS
from shelfmate.session import build_session, configured
from tests import awkward_shop
from tests.comparing import connect_duckdb

THREADS = 8

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.memory": "4g",
    # Query planning dominates test time, and it runs fastest with only the C1 JIT tier enabled.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_shop():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def wide_shop(tmp_path_factory, medium_shop):
    """Ratings derived from orders. Items have hundreds of neighbours; users have no close ones."""
    data_dir = tmp_path_factory.mktemp("wide")
    ratings_sql = (
        f"SELECT * FROM ({RATINGS_FROM_ORDERS}) WHERE user_id < 500 AND item_id < 1200"
    )
    connect_duckdb(medium_shop).sql(ratings_sql).write_parquet(
        str(data_dir / "ratings.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"), awkward_shop.tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("empty"), {})


@contextmanager
def limits_of_a_large_run(spark):
    """Force large-scale code paths: shuffle joins, salting, tiling and range partitioning."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, settings):
        patch.setattr(joins, "MAX_SALTED_KEYS", 4)
        patch.setattr(joins, "CROWDED_KEY", 5)
        patch.setattr(joins, "ROWS_PER_SALT", 5)
        patch.setattr(joins, "TILE_SIDE", 4)
        patch.setattr(joins, "LEAST_ROWS_PER_TASK", 1)
        patch.setattr(ordering, "MAX_WINDOW_ROWS", 3)
        patch.setattr(gathering, "ROWS_PER_PACKET", 3)
        patch.setattr(gathering, "LARGE_OWNER", 10)
        patch.setattr(similar_items, "CROWDED_CATEGORY", 20)
        patch.setattr(similar_items, "MAX_SUBSET_TAGS", 3)
        patch.setattr(retrieval, "PACKET_ROWS", 8)
        patch.setattr(retrieval, "THRESHOLD_ITEMS", 30)
        yield


@pytest.fixture
def as_if_large(spark):
    with limits_of_a_large_run(spark):
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run `check(spark, shop)` for the module's selected tests, using their parameters.

    On tiny tables, query planning keeps only one core busy, so the checks run concurrently. Each
    outcome is a future whose `result()` re-raises any exception from its check. The `awkward`
    dataset runs with the large-scale code paths forced on.
    """
    cases = [
        (item.callspec.params["check"], item.callspec.params["shop"])
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    ]

    def run_checks(batch):
        data_dirs = {shop: request.getfixturevalue(shop) for _, shop in batch}
        with ThreadPoolExecutor(THREADS) as pool:
            return {
                case: pool.submit(case[0], spark, data_dirs[case[1]]) for case in batch
            }

    futures = run_checks([case for case in cases if case[1] != "awkward"])
    with limits_of_a_large_run(spark):
        return futures | run_checks([case for case in cases if case[1] == "awkward"])
