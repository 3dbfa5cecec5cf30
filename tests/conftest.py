import os
from pathlib import Path

import pytest

from tests.support.odd_tables import write_edge_case_tables
from tests.support.rows import write_tables
from tillhouse.plans.rebuild import Rebuild
from tillhouse.session import start_session
from tillhouse.sources.tables import read_positioned
from tillhouse.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support.comparing")

# Tests run thousands of tiny tasks, too short for the optimising JIT compiler to pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, so joins shuffle as they do at full scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_warehouse(shuffling_spark, odd_dir):
    """Build a full warehouse from the edge-case tables. Tests must treat it as read-only."""
    warehouse = Warehouse(shuffling_spark)
    Rebuild(warehouse).run(read_positioned(shuffling_spark, odd_dir))
    return warehouse


@pytest.fixture
def tables_of(tmp_path_factory):
    """Return a factory that writes rows as input tables in a new temporary directory."""
    return lambda *rows, **kwargs: write_tables(
        tmp_path_factory.mktemp("input"), *rows, **kwargs
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
