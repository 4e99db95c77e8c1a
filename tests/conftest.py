"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import hot_keys, joins
from tallyhouse.plans.packed import codes
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage import loads
from tallyhouse.storage.warehouse import Warehouse
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config(
            "spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("spark-warehouse"))
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_option(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-table code paths on small tables: split hot keys and disable broadcasts."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(hot_keys, "MIN_PORTION_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(loads, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(loads, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(loads, "MAX_SMALL_APPENDS", 2)
    monkeypatch.setattr(codes, "MAX_LISTED_CODES", 0)


@pytest.fixture
def large_loads(configure, monkeypatch) -> None:
    """Treat stored tables as large, without making a few loads enough to trigger compaction."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(loads, "SMALL_TABLE_BYTES", 0)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Parametrize over the sample and edge-case tables.

    The edge-case run uses the large-table code paths and a time zone with DST.
    """
    return _folder(request)


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request) -> str:
    """Parametrize over the same tables as ``data_dir``, plus empty tables."""
    return _folder(request)


def _folder(request) -> str:
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("configure")(
            "spark.sql.session.timeZone", "America/New_York"
        )
    return request.getfixturevalue(f"{request.param}_dir")
