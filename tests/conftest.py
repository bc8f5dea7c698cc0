import os
import uuid
from pathlib import Path

import pytest

from mirrorhouse.operators import grouping, lines
from mirrorhouse.session import build_session
from mirrorhouse.sources import files
from mirrorhouse.sources.tables import Warehouse
from tests import awkward_campus
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session that retries failed tasks once and uses a DST time zone to expose time zone dependencies."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "3g",
            # Skip checksum files and success markers, which only slow down the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables get the same query plans as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def large_batches(spark, monkeypatch):
    """Treat every change batch as too large to broadcast but small relative to its target table."""
    monkeypatch.setattr(grouping, "LEAST_SIZE_RATIO", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture(params=["small files", "large files"])
def either_reader(request, monkeypatch):
    """Run a test once with the whole-file reader and once with the block reader, using a few lines per block."""
    if request.param == "large files":
        monkeypatch.setattr(files, "WHOLE_PIECE_BYTES", 0)
        monkeypatch.setattr(lines, "LINES_PER_BLOCK", 8)
        monkeypatch.setattr(lines, "LONGEST_RECORD_BYTES", 1500)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_campus.write(
        tmp_path_factory.mktemp("awkward"), awkward_campus.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write a dataset with a populated source catalog and otherwise empty tables."""
    tables = awkward_campus.tables(seed=1)
    catalog = {
        name: tables[name]
        for name in ("src_columns", "src_indexes", "src_index_columns")
    }
    return awkward_campus.write(tmp_path_factory.mktemp("empty"), catalog)
