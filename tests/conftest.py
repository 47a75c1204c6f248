import os
from pathlib import Path

import pytest

from tests.builders import StreamJobHarness
from tests.odd_tables import write_edge_case_tables
from tillstream.plans.scratch import scratch_scope
from tillstream.session import local_session


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark_conf = {
        # A time zone with DST and a half-hour offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Let the many short streaming queries share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    spark = local_session(8, spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_dir, tmp_path_factory):
    """Return a directory of the sf0.001 tables, each extended with dense and malformed edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamJobHarness(spark, tmp_path)
