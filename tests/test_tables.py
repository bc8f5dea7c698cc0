from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mirrorhouse.session import work_folder
from mirrorhouse.sources.tables import ConcurrentWriteError, Table
from tests.support import to_multiset


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, warehouse):
    table = warehouse.table("T").publish(spark.range(3), source="first")
    original_df = table.read()
    table.publish(original_df.selectExpr("id + 10 AS id")).append(spark.range(1))
    assert (
        ids(original_df) == ids(Table(spark, table.root, version=1).read()) == [0, 1, 2]
    )
    assert ids(warehouse.table("T").read()) == [0, 10, 11, 12]
    assert warehouse.table("T").notes == {"source": "first"}


def test_failed_write_publishes_nothing(spark, warehouse):
    table = warehouse.table("T").publish(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        table.publish(failing_df, done=True)
    assert (ids(warehouse.table("T").read()), warehouse.table("T").notes) == (
        [0, 1, 2],
        {},
    )


def test_rejects_conflicting_concurrent_write(spark, warehouse):
    first_writer = warehouse.table("T")
    second_writer = warehouse.table("T")
    first_writer.publish(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish(spark.range(2))
    assert ids(warehouse.table("T").read()) == [0]


def test_registered_external_files_are_never_modified(spark, warehouse, tmp_path):
    path = str(tmp_path / "given")
    spark.range(2).write.parquet(path)
    warehouse.table("T").adopt(path, spark.range(0).schema).append(
        spark.range(5, 6)
    ).publish(spark.range(0))
    assert to_multiset(spark.read.parquet(path)) == to_multiset([(0,), (1,)])


@pytest.mark.parametrize("name", ["../a b/$#*", "..", "."])
def test_table_names_cannot_cause_path_traversal(spark, warehouse, name):
    table = warehouse.table(name).publish(spark.range(1))
    assert Path(table.root).resolve().parent == Path(warehouse.root, "tables")
    assert (warehouse.table_names(), ids(table.read())) == ([name], [0])


def test_raises_on_empty_table_name_or_reading_nonexistent_table(warehouse):
    with pytest.raises(ValueError):
        warehouse.table("")
    with pytest.raises(FileNotFoundError):
        warehouse.table("NEVER").read()


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_folder_is_unique_path_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(session, "job").startswith("hdfs:///shared/job-")
    assert work_folder(session, "job") != work_folder(session, "job")


def test_work_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(mock_cluster_session({}), "job")
