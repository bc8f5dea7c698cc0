"""Discover and parse each table's update and delete files.

``TABLE_Update.csv`` contains full rows with the key columns first. ``TABLE_Delete.csv`` contains keys, and any
trailing fields are ignored. Neither file has a header, so the field layout comes from the source catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.delimited import CHANGE_FILE, Dialect
from mirrorhouse.operators.catalog import TableLayout
from mirrorhouse.operators.parsing import parse_records

UPDATE, DELETE = "Update", "Delete"


def change_file_name(table_name: str, kind: str) -> str:
    """Return the name of a table's update or delete file."""
    return f"{table_name}_{kind}.csv"


def filter_change_files(files_df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` has a change file suffix, and add ``table_name`` and ``file_kind``."""
    file_name = F.col("file_name")
    is_update, is_delete = (
        file_name.endswith(change_file_name("", kind)) for kind in (UPDATE, DELETE)
    )
    return files_df.filter(is_update | is_delete).withColumns(
        {
            "table_name": F.left(
                file_name, F.length(file_name) - len(change_file_name("", UPDATE))
            ),
            "file_kind": F.when(is_update, UPDATE).otherwise(DELETE),
        }
    )


def discover_tables(files_df: DataFrame, *within: str) -> DataFrame:
    """Return the tables with change files in a ``(file_name, landed_at)`` listing, and which kinds each has."""
    latest_files_df = files_df.groupBy(*within, "file_name").agg(
        F.max("landed_at").alias("landed_at")
    )
    kind = F.col("file_kind")
    tables_df = (
        filter_change_files(latest_files_df)
        .groupBy(*within, "table_name")
        .agg(
            F.bool_or(kind == UPDATE).alias("has_update"),
            F.bool_or(kind == DELETE).alias("has_delete"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return tables_df.filter("table_name <> ''")


def read_updates(
    records: DataFrame,
    table_name: str,
    layout: TableLayout,
    dialect: Dialect = CHANGE_FILE,
) -> DataFrame:
    """Parse a table's update file from decoded records."""
    updates_df = records.filter(
        F.col("file_name") == change_file_name(table_name, UPDATE)
    )
    return parse_records(updates_df, layout.fields, dialect)


def read_deletes(
    records: DataFrame,
    table_name: str,
    layout: TableLayout,
    dialect: Dialect = CHANGE_FILE,
) -> DataFrame:
    """Parse the keys in a table's delete file from decoded records."""
    deletes_df = records.filter(
        F.col("file_name") == change_file_name(table_name, DELETE)
    )
    return parse_records(
        deletes_df, layout.key_fields, dialect, ignore_further_fields=True
    )
