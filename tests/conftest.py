"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tillwatch.operators.slicing import SLICE_ROWS_SETTING
from tillwatch.session import build_session
from tillwatch.sources import stored
from tillwatch.sources.schemas import TABLES
from tillwatch.workspace import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tillwatch tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Thousands of small queries run in this session; their history is not needed.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
        },
    )
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole keys", "cut keys"])
def either_slicing(request, configure) -> None:
    """Run a test with the default slice size, then with one that splits even small key groups."""
    if request.param == "cut keys":
        configure(SLICE_ROWS_SETTING, 2)


@pytest.fixture
def buckets_read(monkeypatch) -> list[tuple[str, set[int]]]:
    """Record the table name and bucket ids of every stored-table scan, in order."""
    scans = []
    original_scan = stored._VersionedFolder._scan

    def record_scan(table, bucket_dirs, *args):
        scans.append((os.path.basename(table.path), set(bucket_dirs)))
        return original_scan(table, bucket_dirs, *args)

    monkeypatch.setattr(stored._VersionedFolder, "_scan", record_scan)
    return scans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with about 20,000 bank transactions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.generate_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, duplicates, ties and boundary values."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, [])
    )
