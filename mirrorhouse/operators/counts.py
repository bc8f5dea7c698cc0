"""Reconcile row counts between source tables and their warehouse targets.

Counts are rows of ``(table_name, row_count)``. Each table is counted separately, which reads no Parquet
columns and reports empty tables as 0. Grouping the rows of all tables would omit the empty ones.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import is_true, quoted
from mirrorhouse.operators.catalog import TABLE_KEYS
from mirrorhouse.operators.catalog_checks import filter_base_tables
from mirrorhouse.session import create_local_dataframe

COUNTS_SCHEMA = "table_name string, row_count bigint"


@dataclass(frozen=True)
class AuditColumns:
    """Source audit columns that record a row's originating system, last operation and modification time."""

    system: str = "CS"
    system_column: str = "src_sys_id"
    action_column: str = "data_origin"
    deleted_flag: str = "D"
    edited_column: str = "updated_at"

    def is_live(self) -> Column:
        """Return a predicate for rows that belong in the warehouse: from ``system`` and not soft-deleted.

        Rows with a null system or action are not live.
        """
        return (F.col(self.system_column) == self.system) & (
            F.col(self.action_column) != self.deleted_flag
        )

    def is_live_in_source(self) -> str:
        """Return the ``is_live`` predicate as standard SQL, for pushdown to the source database."""
        system, flag = (
            value.replace("'", "''") for value in (self.system, self.deleted_flag)
        )
        return f"{self.system_column} = '{system}' AND {self.action_column} <> '{flag}'"


def count_source_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count all rows of one or more tables in parallel, in a single job."""
    if not tables:
        raise ValueError("there is no table to count")
    count_dfs = [
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def count_live_source_rows(
    tables: Mapping[str, DataFrame], audit_columns: AuditColumns
) -> DataFrame:
    """Count the live rows of one or more tables."""
    return count_source_rows(
        {name: df.filter(audit_columns.is_live()) for name, df in tables.items()}
    )


def count_table_rows(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count of each table in a Spark catalog database, largest first. Views are excluded."""
    tables = spark.catalog.listTables(database)
    table_names = [
        table.name
        for table in tables
        if not table.isTemporary and table.tableType != "VIEW"
    ]
    if not table_names:
        return create_local_dataframe(spark, [], COUNTS_SCHEMA)
    counts_df = count_source_rows(
        {name: spark.table(f"{database}.{quoted(name)}") for name in table_names}
    )
    return counts_df.orderBy(F.desc("row_count"), "table_name")


def filter_empty_tables(counts_df: DataFrame) -> DataFrame:
    """Return tables with zero rows. A null count is not treated as empty."""
    return counts_df.filter("row_count = 0")


def filter_watched_tables(
    counts_df: DataFrame, table_names: Collection[str]
) -> DataFrame:
    """Return the counts for tables on the ``table_names`` watch list."""
    return counts_df.filter(F.col("table_name").isin(list(table_names)))


def reconcile_counts(
    source_df: DataFrame, target_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return each table's source and target row counts and their ``difference``.

    Use ``how="full"`` to include tables that exist on only one side.
    """
    return (
        source_df.selectExpr("table_name", "row_count AS source_rows")
        .join(
            target_df.selectExpr("table_name", "row_count AS target_rows"),
            "table_name",
            how,
        )
        .withColumn("difference", F.col("source_rows") - F.col("target_rows"))
    )


def count_report(
    source_df: DataFrame, target_df: DataFrame, all_counts_df: DataFrame
) -> DataFrame:
    """Build a report with a ``counts`` section for watched tables and an ``empty`` section from ``all_counts_df``."""
    counts_df = reconcile_counts(source_df, target_df, "left").selectExpr(
        "'counts' AS section", "*"
    )
    empty_tables_df = filter_empty_tables(all_counts_df).selectExpr(
        "'empty' AS section", "table_name", "row_count AS target_rows"
    )
    return counts_df.unionByName(empty_tables_df, allowMissingColumns=True)


def rank_tables_by_row_count(
    warehouse_catalog: DataFrame, watched_counts_df: DataFrame
) -> DataFrame:
    """Rank each owner's tables by row count. Fresh counts in ``watched_counts_df`` override the catalog's."""
    fresh_counts_df = watched_counts_df.select(
        *TABLE_KEYS, F.col("row_count").alias("counted")
    )
    rank_window = Window.partitionBy("table_owner").orderBy(
        F.desc_nulls_last("row_count"), "table_name"
    )
    return (
        filter_base_tables(warehouse_catalog)
        .join(fresh_counts_df, TABLE_KEYS, "left")
        .withColumn("row_count", F.coalesce("counted", "row_count"))
        .select(
            *TABLE_KEYS,
            "row_count",
            F.row_number().over(rank_window).cast("bigint").alias("size_rank"),
            is_true(F.col("row_count") == 0).alias("is_empty"),
            F.isnotnull("counted").alias("is_watched"),
        )
    )


def count_missing_by_group(
    source_df: DataFrame, before_df: DataFrame, after_df: DataFrame, group_column: str
) -> DataFrame:
    """Return source minus warehouse row counts before and after a sync, grouped by ``group_column``."""
    inputs = {
        "source_rows": source_df,
        "rows_before": before_df,
        "rows_after": after_df,
    }
    tagged_dfs = [
        df.select(group_column, F.lit(index).alias("_side"))
        for index, df in enumerate(inputs.values())
    ]
    counts = [
        F.count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(inputs)
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(group_column)
        .agg(*counts)
        .withColumn("difference_before", F.col("source_rows") - F.col("rows_before"))
        .withColumn("difference_after", F.col("source_rows") - F.col("rows_after"))
    )
