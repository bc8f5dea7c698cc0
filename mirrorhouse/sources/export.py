"""Write tables as delimited files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mirrorhouse.functions.delimited import (
    EXPORT_FILE,
    EXTRACT_FILE,
    Dialect,
    format_record,
)
from mirrorhouse.functions.rows import columns_except
from mirrorhouse.operators.change_files import DELETE, UPDATE, change_file_name
from mirrorhouse.session import WriteMetrics, run_in_parallel, create_local_dataframe
from mirrorhouse.sources import storage
from mirrorhouse.sources.files import read_records

# Records can span lines, so each part file is read by a single task. This limit keeps part files to about 30 MB.
FIELDS_PER_PART_FILE = 3_000_000


class FileSize(NamedTuple):
    """Record count (not line count) and byte count of a written file, summed over its part files."""

    row_count: int
    byte_count: int


def write_delimited(rows: DataFrame, path: str, dialect: Dialect) -> FileSize:
    """Overwrite ``path`` with a directory of headerless UTF-8 part files."""
    metrics = WriteMetrics(
        row_count=F.count("*"), byte_count=F.sum(F.octet_length("value") + 1)
    )
    records_df = metrics.watch(
        rows.select(format_record(rows.schema, dialect).alias("value"))
    )
    with storage.replacing(rows.sparkSession, path) as temp_path:
        records_df.write.option(
            "maxRecordsPerFile", FIELDS_PER_PART_FILE // len(rows.columns)
        ).text(temp_path, compression="none")
    return FileSize(**metrics.counts())


def export_csv(rows: DataFrame, table_name: str, folder: str) -> FileSize:
    """Export a table to ``folder/TABLE.csv`` with non-numeric fields quoted and no header."""
    return write_delimited(rows, f"{folder}/{table_name}.csv", EXPORT_FILE)


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Export several tables in parallel and return ``(table_name, row_count, byte_count)`` for each."""
    sizes = run_in_parallel(
        spark, [partial(export_csv, df, name, folder) for name, df in tables.items()]
    )
    report_rows = [(name, *size) for name, size in zip(tables, sizes, strict=True)]
    return create_local_dataframe(
        spark, report_rows, "table_name string, row_count bigint, byte_count bigint"
    )


def read_export(spark: SparkSession, table_name: str, folder: str) -> DataFrame:
    """Read a table's exported records as ``(file_name, record_id, text)``."""
    return read_records(
        spark, folder, EXPORT_FILE, [f"{table_name}.csv"]
    ).withColumnRenamed("raw_text", "text")


def read_export_fields(
    spark: SparkSession, table_name: str, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read an export as string ``columns``. Its quoting is known to be valid, so Spark's faster CSV reader is safe."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    # The default options would alter backslashes, NUL characters next to a quote, and carriage returns.
    options = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}
    return spark.read.csv(
        f"{folder}/{table_name}.csv", schema, multiLine=True, mode="FAILFAST", **options
    )


def write_change_files(
    changes_df: DataFrame, table_name: str, keys: Sequence[str], folder: str
) -> None:
    """Split changes by ``file_kind`` into a table's update and delete files, with key columns first.

    Both files are overwritten even if one has no rows, so stale deletes are never applied alongside new updates.
    """
    columns_by_kind = {
        UPDATE: [*keys, *columns_except(changes_df.columns, [*keys, "file_kind"])],
        DELETE: keys,
    }

    def write_change_file(file_kind: str) -> None:
        df = changes_df.filter(F.col("file_kind") == file_kind).select(
            *columns_by_kind[file_kind]
        )
        write_delimited(
            df, f"{folder}/{change_file_name(table_name, file_kind)}", EXTRACT_FILE
        )

    run_in_parallel(
        changes_df.sparkSession,
        [partial(write_change_file, file_kind) for file_kind in columns_by_kind],
    )
