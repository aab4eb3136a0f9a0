import os
from pathlib import Path

import pytest

from profilemill.operators.scoring import Scorer
from profilemill.runtime import build_session
from profilemill.sources.locations import Location
from profilemill.sources.tables import Tables
from tests.support import odd_tables
from tests.support.truth import GroundTruth


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # The tables are tiny, so task startup and code generation dominate the run time.
        "spark.default.parallelism": "3",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    odd_tables.write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def truth(odd_dir):
    return GroundTruth(odd_dir)


@pytest.fixture(scope="session")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture(scope="session")
def scorer(tables):
    return Scorer(tables.model(), tables.picture_host())


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture
def set_conf(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_setting(key, value):
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf):
    """Disable automatic broadcast joins and partition coalescing to get the query plans of large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
