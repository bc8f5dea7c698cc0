"""Queries over the source and warehouse catalogs for keys, column types and warehouse status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.operators import catalog, catalog_checks
from mirrorhouse.operators.change_files import discover_tables
from mirrorhouse.queries.campus import FOLDER_OWNERS, Campus

MIRRORED_OWNERS = ("APP", "DWH")


def catalog_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ordered merge key of every source table from its unique indexes."""
    return catalog.key_columns(Campus(spark, data_dir).catalog())


def catalog_value_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source table's non-key columns, which a merge compares and overwrites."""
    return catalog.value_columns(Campus(spark, data_dir).catalog())


def change_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position in its table's update file: key columns first, then value columns."""
    return catalog.change_layout(Campus(spark, data_dir).catalog()).drop(
        "field_type", "traits"
    )


def map_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every source column to a warehouse type and a Spark type, overriding BLOB to BINARY."""
    mapped_df = catalog.map_types(
        Campus(spark, data_dir).read("src_columns"), overrides={"BLOB": "BINARY"}
    )
    return mapped_df.select(*catalog.COLUMN_KEYS, "warehouse_type", "spark_type")


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a Spark schema for every source table whose column types all have a Spark equivalent."""
    return catalog.table_schemas(Campus(spark, data_dir).read("src_columns"))


def derive_table_ddl(
    spark: SparkSession, data_dir: str, folder: str = "dw"
) -> DataFrame:
    """Return the generated CREATE statement and current definition of each table in a drop folder. No DDL is run."""
    campus = Campus(spark, data_dir)
    owner = F.lit(FOLDER_OWNERS[folder]).alias("table_owner")
    tables_df = discover_tables(campus.drop(folder).files()).select(owner, "table_name")
    ddl_df = catalog.build_create_statements(
        tables_df, campus.read("src_columns"), campus.warehouse_catalog()
    )
    return ddl_df.drop("table_owner")


def sync_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source table can be synced safely, and report any blockers."""
    campus = Campus(spark, data_dir)
    return catalog_checks.check_sync_readiness(
        campus.catalog(), campus.warehouse_catalog()
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that were added, dropped, retyped or reordered in only the source or only the warehouse."""
    campus = Campus(spark, data_dir)
    return catalog_checks.detect_schema_drift(
        campus.read("src_columns"), campus.warehouse_catalog()
    )


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the DWH tables that the latest sync missed, based on the sync timestamps in their comments."""
    return catalog_checks.find_stale_tables(
        Campus(spark, data_dir).warehouse_catalog("DWH")
    ).drop("table_owner")


def reconcile_table_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that exist only in the source or only in the warehouse, which a row count comparison misses."""
    campus = Campus(spark, data_dir)
    columns_df = campus.read("src_columns").filter(
        F.col("table_owner").isin(*MIRRORED_OWNERS)
    )
    return catalog_checks.find_unmatched_tables(
        columns_df, campus.warehouse_catalog(*MIRRORED_OWNERS)
    )


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all source tables into dependency levels, so that parent tables are synced before their children."""
    return catalog_checks.compute_load_order(Campus(spark, data_dir).catalog())
