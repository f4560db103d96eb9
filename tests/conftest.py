"""Shared fixtures for the local Spark session and the test data directories."""

import os

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.shop import SHOP_TABLES
from tillhouse.session import build_session, override_sql_conf
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    return SourceTables(
        spark, write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)
    )


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds source tables from rows keyed by table name."""
    return lambda **tables: SourceTables(
        spark, write_tables(tmp_path_factory.mktemp("source"), tables)
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate query plans for large data."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_sql_conf(spark, conf):
        yield
