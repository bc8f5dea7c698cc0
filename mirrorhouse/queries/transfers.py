"""Bulk table and file transfers: export, extract, stage, read and load."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorhouse.functions.delimited import CHANGE_FILE, LOAD_FILE
from mirrorhouse.functions.times import timestamp_ntz_literal
from mirrorhouse.operators import change_files
from mirrorhouse.operators.catalog import table_layouts, table_schema
from mirrorhouse.operators.parsing import check_load_files
from mirrorhouse.operators.validation import validate_records
from mirrorhouse.plans import extract, load
from mirrorhouse.queries.campus import (
    ADDRESS,
    ENROLLMENT,
    FOLDER_OWNERS,
    HOUSEKEEPING,
    LOAD_FOLDER,
    PERSON,
    TABLES,
    Campus,
    CampusTable,
    copy_schema,
)
from mirrorhouse.session import run_in_parallel, create_local_dataframe, work_folder
from mirrorhouse.sources import export, stage

FIRST_LOAD_AT = datetime(2024, 10, 14, 12)


def export_table_csv(
    spark: SparkSession,
    data_dir: str,
    table_name: str = ADDRESS.name,
    folder: str | None = None,
) -> DataFrame:
    """Export a table as headerless CSV with non-numeric fields quoted, and return the written records."""
    folder = folder or work_folder(spark, "exports")
    export.export_csv(
        Campus(spark, data_dir).source(TABLES[table_name]), table_name, folder
    )
    return export.read_export(spark, table_name, folder).select(
        F.col("text").alias("csv_record")
    )


def export_table_list(
    spark: SparkSession,
    data_dir: str,
    table_names: Collection[str] = tuple(TABLES),
    folder: str | None = None,
) -> DataFrame:
    """Export several source tables in one run, and report the row and byte counts of each."""
    campus = Campus(spark, data_dir)
    tables = {name: campus.source(TABLES[name]) for name in table_names}
    return export.export_tables(spark, tables, folder or work_folder(spark, "exports"))


def bootstrap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of ENROLLMENT: create it from the catalog, export, load and verify the row count."""
    campus = Campus(spark, data_dir)
    schema = table_schema(campus.read("src_columns"), ENROLLMENT.owner, ENROLLMENT.name)
    table = campus.warehouse.table(ENROLLMENT.name)
    export_dir = work_folder(spark, "exports")
    return load.bootstrap(
        campus.source(ENROLLMENT), ENROLLMENT.name, schema, table, export_dir
    ).read()


def snapshot_diff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write change files for ADDRESS, which has no change tracking, by diffing the source against the target."""
    campus = Campus(spark, data_dir)
    source_df = campus.source(ADDRESS)
    target_df = campus.copy(ADDRESS)
    return extract.extract_by_comparison(
        source_df, target_df, ADDRESS.name, ADDRESS.keys, work_folder(spark, "drop")
    )


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write change files for the ENROLLMENT rows updated after the target's high watermark."""
    campus = Campus(spark, data_dir)
    return extract.extract_since_watermark(
        campus.source(ENROLLMENT),
        campus.copy(ENROLLMENT),
        ENROLLMENT.name,
        ENROLLMENT.keys,
        work_folder(spark, "drop"),
        campus.warehouse.log("enrollment_mark"),
        HOUSEKEEPING,
    )


def discover_drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables with a pending update or delete file in each drop folder."""
    return change_files.discover_tables(_read_drop_records(spark, data_dir), "folder")


def stage_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the change files of all drop folders as gzipped UTF-8, and report the size of each."""
    records_df = change_files.filter_change_files(_read_drop_records(spark, data_dir))
    staging_dir = work_folder(spark, "stage")
    stage.stage_files(records_df, staging_dir, CHANGE_FILE, within=["folder"])
    return stage.get_staged_file_stats(
        spark, staging_dir, CHANGE_FILE, within=["folder"]
    )


def validate_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every malformed record in the drop folders, with the reason, before a sync rejects its table."""
    campus = Campus(spark, data_dir)
    owner_by_folder = F.map_from_arrays(
        F.lit(list(FOLDER_OWNERS)), F.lit(list(FOLDER_OWNERS.values()))
    )
    records_df = campus.read("landed_records").filter(
        F.col("folder").isin(*FOLDER_OWNERS)
    )
    invalid_df = validate_records(
        records_df.withColumn("table_owner", owner_by_folder[F.col("folder")]),
        campus.catalog(),
        copy_schema,
    )
    return invalid_df.select(
        "record_id", "folder", "file_name", "reason", "column_name"
    )


def read_update_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse PERSON's update file into typed rows in table column order. Reject the file if any record is malformed."""
    return _read_change_file(
        Campus(spark, data_dir), PERSON, change_files.UPDATE, PERSON.schema
    )


def read_delete_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ENROLLMENT's delete file into typed keys. Reject the file if any record is malformed."""
    key_schema = StructType(
        [field for field in ENROLLMENT.schema if field.name in ENROLLMENT.keys]
    )
    return _read_change_file(
        Campus(spark, data_dir), ENROLLMENT, change_files.DELETE, key_schema
    )


def load_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ADDRESS load files pass validation, and the first malformed record in each file that fails."""
    records_df = Campus(spark, data_dir).drop(LOAD_FOLDER).records(LOAD_FILE)
    return check_load_files(
        records_df.withColumnRenamed("raw_text", "text"), ADDRESS.schema, LOAD_FILE
    )


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the load files to ADDRESS, skipping headers and any file with a malformed record."""
    campus = Campus(spark, data_dir)
    table = campus.stored(ADDRESS)
    load.load_csv(
        campus.drop(LOAD_FOLDER),
        table,
        campus.warehouse.stage(LOAD_FOLDER, ADDRESS.name),
    )
    return table.read()


def load_restart_once(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Load the files that landed before ``first_run_at``, then rerun on all files to show the load is idempotent."""
    campus = Campus(spark, data_dir)
    drop = campus.drop(LOAD_FOLDER)
    staging_dir = campus.warehouse.stage(LOAD_FOLDER, ADDRESS.name)
    campus.warehouse.table(ADDRESS.name).create(
        ADDRESS.schema.add("file_name", "string")
    )

    def run_load(files_df: DataFrame, status_column: str) -> DataFrame:
        table = campus.warehouse.table(ADDRESS.name)
        results_df = load.load_csv(
            drop, table, staging_dir, files=files_df, file_column="file_name"
        )
        return results_df.select(
            "file_name",
            F.when(F.col("accepted"), "loaded")
            .otherwise("rejected")
            .alias(status_column),
        )

    first_run_df = run_load(
        drop.files().filter(F.col("landed_at") < timestamp_ntz_literal(first_run_at)),
        "first_run",
    )
    second_run_df = run_load(drop.files(), "second_run")
    row_counts_df = (
        campus.warehouse.table(ADDRESS.name)
        .read()
        .groupBy("file_name")
        .agg(F.count("*").alias("rows_in_table"))
    )
    report_df = first_run_df.join(second_run_df, "file_name", "full").join(
        row_counts_df, "file_name", "left"
    )
    return report_df.fillna(
        {"first_run": "absent", "second_run": "skipped", "rows_in_table": 0}
    )


def _read_drop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Campus(spark, data_dir)
        .read("landed_records")
        .filter(F.col("folder") != LOAD_FOLDER)
    )


def _read_change_file(
    campus: Campus, table: CampusTable, file_kind: str, schema: StructType
) -> DataFrame:
    """Stage and read one campus system change file. Return no rows if the table has no key in the catalog."""
    staging_dir = campus.warehouse.stage("cs", table.name)
    file_name = change_files.change_file_name(table.name, file_kind)
    records_df = campus.drop("cs").records(CHANGE_FILE, [file_name])
    layouts, _ = run_in_parallel(
        campus.spark,
        [
            lambda: table_layouts(campus.catalog(), table.owner, [table.name]),
            lambda: stage.stage_files(records_df, staging_dir, CHANGE_FILE),
        ],
    )
    if not layouts:
        return create_local_dataframe(campus.spark, [], schema)
    read_changes = (
        change_files.read_updates
        if file_kind == change_files.UPDATE
        else change_files.read_deletes
    )
    staged_df = stage.read_stage(campus.spark, staging_dir, CHANGE_FILE)
    return load.accept_all_or_none(
        read_changes(staged_df, table.name, layouts[table.name])
    ).to(schema)
