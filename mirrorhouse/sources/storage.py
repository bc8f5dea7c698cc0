"""File and folder operations on any file system Spark supports. These helpers only delete their own temp files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mirrorhouse.session import create_local_dataframe, work_folder

REPLACED_FOLDER = "_replaced"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as it appears in Spark's file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def empty_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each non-hidden, zero-byte file or part-file folder in ``folder`` to its modification time in ms."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)

    def is_empty(status: JavaObject) -> bool:
        if status.isFile():
            return status.getLen() == 0
        summary = fs.getContentSummary(status.getPath())
        return summary.getFileCount() > 0 and summary.getLength() == 0

    entries = {
        status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
    }
    visible = {
        name: status
        for name, status in entries.items()
        if not name.startswith((".", "_"))
    }
    return {
        name: status.getModificationTime()
        for name, status in visible.items()
        if is_empty(status)
    }


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(
    spark: SparkSession, path: str, content: str | bytes
) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
    temp_path = _temp_sibling_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if _try_hard_link(spark, temp_path, path):
        fs.delete(hadoop_path, False)
    else:
        rename(spark, temp_path, path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder. Raises ``FileExistsError`` if ``dst`` already exists."""
    fs, dst_path = _get_fs_and_path(spark, dst)
    if fs.exists(dst_path) or not fs.rename(_path(spark, src), dst_path):
        raise (
            FileExistsError(dst)
            if fs.exists(dst_path)
            else OSError(f"could not rename {src} to {dst}")
        )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temp folder to write to, which replaces ``path`` when the block succeeds.

    The previous output stays intact if the write fails, and the write can safely read from it. Once replaced,
    the previous output is backed up in the hidden sibling folder ``_replaced``, from which it can be restored.
    """
    path = path.rstrip("/")
    temp_path = _temp_sibling_path(path)
    yield temp_path
    if exists(spark, path):
        parent, slash, name = path.rpartition("/")
        backup_folder = f"{parent}{slash}{REPLACED_FOLDER}"
        fs, hadoop_path = _get_fs_and_path(spark, backup_folder)
        fs.mkdirs(hadoop_path)
        rename(spark, path, f"{backup_folder}/{name}-{uuid.uuid4().hex}")
    rename(spark, temp_path, path)


def read_parquet_folders(
    spark: SparkSession, folders: Collection[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_local_dataframe(spark, [], schema)
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new work folder and read it back, so that executor loss does not trigger recomputation."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return read_parquet_folders(df.sparkSession, [path], df.schema)


def _temp_sibling_path(path: str) -> str:
    parent, slash, _ = path.rpartition("/")
    return f"{parent}{slash}_draft-{uuid.uuid4().hex}"


def _try_hard_link(spark: SparkSession, src: str, dst: str) -> bool:
    """Hard-link a local file and return whether it succeeded. Unlike a local rename, linking never overwrites."""
    fs, dst_path = _get_fs_and_path(spark, dst)
    if fs.getUri().getScheme() != "file":
        return False
    try:
        os.link(
            *(
                fs.makeQualified(path).toUri().getPath()
                for path in (_path(spark, src), dst_path)
            )
        )
    except FileExistsError:
        raise
    except OSError:
        return False
    return True


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
