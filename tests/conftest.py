import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from seamark.operators.sizing import MIN_SLICE_SETTING
from seamark.session import build_session
from tests.support.rough_tables import write_empty_tables, write_fuzzed_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The tables are tiny, so the JVM's optimizing compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-table code paths on small tables and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_SLICE_SETTING, "4")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark, data_root):
    return Tables(spark, data_root / "sf0.001")


@pytest.fixture(scope="session")
def ordinary(spark, data_root):
    return Tables(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough(strained, data_root, tmp_path_factory):
    return Tables(
        strained,
        write_fuzzed_tables(data_root / "sf0.001", tmp_path_factory.mktemp("rough")),
    )


@pytest.fixture(scope="session")
def empty(spark, data_root, tmp_path_factory):
    return Tables(
        spark,
        write_empty_tables(data_root / "sf0.001", tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["ordinary", "rough", "empty"])
def tables(request):
    """Parametrize over three datasets: regular, fuzzed and skewed (using large-table code paths), and empty."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def assert_matches_everywhere(ordinary, rough, empty):
    """Compare a query with its reference SQL on all three datasets, concurrently since planning dominates runtime."""

    def compare(query, sql):
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda tables: tables.assert_matches(query, sql),
                    [ordinary, rough, empty],
                )
            )

    return compare
