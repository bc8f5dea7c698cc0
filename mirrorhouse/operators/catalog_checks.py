"""Compare the source and warehouse catalogs to detect problems before a sync.

The size of both catalogs depends on the number of tables, not on their row counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.times import (
    interval_literal,
    parse_sync_timestamp,
    seconds_between,
)
from mirrorhouse.functions.types import warehouse_type_family
from mirrorhouse.operators.catalog import (
    COLUMN_KEYS,
    TABLE_KEYS,
    SourceCatalog,
    unique_index_columns,
)

# One row per table or view. table_owner is the owner of the mirrored source table.
WAREHOUSE_CATALOG_SCHEMA = (
    "table_owner string, table_name string, table_type string, row_count bigint, table_comment string, "
    "column_defs array<struct<column_name: string, data_type: string>>"
)


def filter_base_tables(warehouse_catalog: DataFrame) -> DataFrame:
    """Return only base tables. Views of any kind are never treated as sync targets."""
    return warehouse_catalog.filter("table_type = 'BASE TABLE'")


def check_sync_readiness(
    catalog: SourceCatalog, warehouse_catalog: DataFrame
) -> DataFrame:
    """Return the first issue that blocks a safe sync of each source table, or ``ready`` if there is none."""
    table_columns_df = catalog.columns.select(
        *TABLE_KEYS, F.col("column_name").alias("described")
    )
    index_columns_df = unique_index_columns(catalog).select(*COLUMN_KEYS, "index_name")
    tables_df = (
        table_columns_df.unionByName(index_columns_df, allowMissingColumns=True)
        .groupBy(*TABLE_KEYS)
        .agg(
            F.collect_set("described").alias("columns"),
            F.collect_set("column_name").alias("key"),
            F.collect_set("index_name").alias("indexes"),
        )
        .filter("size(columns) > 0")
    )
    verdict_sql = """CASE
        WHEN key_columns = 0 THEN 'no_key'
        WHEN size(array_except(key, columns)) > 0 THEN 'hidden_key_column'
        WHEN table_type IS NULL THEN 'no_target'
        WHEN unique_indexes > 1 THEN 'merged_key'
        WHEN value_columns = 0 THEN 'key_only'
        ELSE 'ready'
    END"""
    arrays_to_count = {
        "unique_indexes": "indexes",
        "key_columns": "key",
        "value_columns": F.array_except("columns", "key"),
    }
    return (
        tables_df.join(filter_base_tables(warehouse_catalog), TABLE_KEYS, "left")
        .withColumns(
            {
                name: F.size(array_col).cast("bigint")
                for name, array_col in arrays_to_count.items()
            }
        )
        .select(*TABLE_KEYS, *arrays_to_count, F.expr(verdict_sql).alias("verdict"))
    )


def detect_schema_drift(
    columns_df: DataFrame, warehouse_catalog: DataFrame
) -> DataFrame:
    """Return columns that are missing on one side or differ in type or position.

    Position matters because file fields are mapped to columns by position.
    """
    tables_df = filter_base_tables(warehouse_catalog).filter("column_defs IS NOT NULL")
    source_df = columns_df.join(tables_df, TABLE_KEYS, "left_semi").select(
        *COLUMN_KEYS,
        F.col("column_id").alias("source_position"),
        F.col("data_type").alias("source_type"),
        warehouse_type_family().alias("expected_type"),
    )
    warehouse_df = (
        tables_df.join(
            columns_df.select(*TABLE_KEYS).distinct(), TABLE_KEYS, "left_semi"
        )
        .select(*TABLE_KEYS, F.posexplode("column_defs").alias("place", "entry"))
        .select(*TABLE_KEYS, "place", "entry.*")
        .filter("column_name IS NOT NULL")
        .groupBy(*COLUMN_KEYS)
        .agg(
            (F.min("place") + 1).alias("warehouse_position"),
            F.min_by("data_type", "place").alias("warehouse_type"),
        )
    )
    drift_sql = """CASE
        WHEN warehouse_position IS NULL THEN 'missing_in_warehouse'
        WHEN source_position IS NULL THEN 'missing_in_source'
        WHEN expected_type IS NOT NULL AND expected_type IS DISTINCT FROM warehouse_type THEN 'type_differs'
        WHEN source_position <> warehouse_position THEN 'position_differs'
    END"""
    detail_columns = [
        "source_position",
        "warehouse_position",
        "source_type",
        "warehouse_type",
    ]
    compared_df = source_df.join(warehouse_df, COLUMN_KEYS, "full").select(
        *COLUMN_KEYS, F.expr(drift_sql).alias("drift"), *detail_columns
    )
    return compared_df.filter("drift IS NOT NULL")


def find_stale_tables(
    warehouse_catalog: DataFrame, max_lag: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return tables whose sync timestamp is missing or more than ``max_lag`` behind the latest one."""
    synced_at = F.col("synced_at")
    sync_times_df = filter_base_tables(warehouse_catalog).select(
        *TABLE_KEYS, parse_sync_timestamp(F.col("table_comment")).alias("synced_at")
    )
    latest_sync = F.col("newest")
    return (
        sync_times_df.withColumn("newest", sync_times_df.agg(F.max(synced_at)).scalar())
        .filter(
            synced_at.isNull() | (latest_sync - synced_at > interval_literal(max_lag))
        )
        .select(
            *TABLE_KEYS,
            synced_at,
            F.floor(seconds_between(synced_at, latest_sync) / 3600).alias(
                "hours_behind"
            ),
        )
    )


def find_unmatched_tables(
    columns_df: DataFrame, warehouse_catalog: DataFrame
) -> DataFrame:
    """Return tables that exist only in the source or only in the warehouse."""
    source_df = columns_df.groupBy(*TABLE_KEYS).agg(
        F.count("*").alias("source_columns")
    )
    side_sql = "CASE WHEN table_type IS NULL THEN 'source_only' WHEN source_columns IS NULL THEN 'warehouse_only' END"
    return (
        source_df.join(filter_base_tables(warehouse_catalog), TABLE_KEYS, "full")
        .selectExpr(
            *TABLE_KEYS,
            f"{side_sql} AS side",
            "source_columns",
            "row_count AS warehouse_rows",
        )
        .filter("side IS NOT NULL")
    )


def compute_load_order(catalog: SourceCatalog) -> DataFrame:
    """Topologically sort tables into load waves, so that each loads after all its ``ancestors``.

    An ancestor is a table with the same owner whose key columns are a proper subset of this table's key columns.
    Tables with identical keys are processed together. Each key is compared only with keys that contain its least
    frequent column, which avoids a join explosion on columns that most keys share.
    """
    key = F.sort_array(F.collect_set("column_name")).alias("key")
    tables_df = unique_index_columns(catalog).groupBy(*TABLE_KEYS).agg(key)
    keys_df = tables_df.groupBy("table_owner", "key").agg(F.count("*").alias("tables"))
    key_columns_df = keys_df.withColumn("column_name", F.explode("key"))

    join_keys = ["table_owner", "column_name"]
    column_counts_df = (
        unique_index_columns(catalog)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("uses"))
    )
    parents_df = (
        key_columns_df.join(column_counts_df, join_keys)
        .groupBy("table_owner", "key", "tables")
        .agg(F.min(F.struct("uses", "column_name")).column_name.alias("column_name"))
        .select(
            *join_keys,
            F.struct(F.size("key").alias("width"), "key", "tables").alias("parent"),
        )
    )
    ancestors_df = (
        key_columns_df.join(parents_df, join_keys)
        .filter(_is_proper_subset(F.col("parent.key"), F.col("key")))
        .groupBy("table_owner", "key")
        .agg(
            F.sum("parent.tables").alias("ancestors"),
            _longest_subset_chain(F.sort_array(F.collect_list("parent")).key).alias(
                "depth"
            ),
        )
    )
    joined_df = tables_df.join(ancestors_df, ["table_owner", "key"], "left")
    return joined_df.selectExpr(
        *TABLE_KEYS,
        "coalesce(ancestors, 0) AS ancestors",
        "coalesce(depth, 0) + 1 AS wave",
    )


def _is_proper_subset(subset: Column, superset: Column) -> Column:
    return (F.size(subset) < F.size(superset)) & (
        F.size(F.array_except(subset, superset)) == 0
    )


def _longest_subset_chain(keys: Column) -> Column:
    """Return the length of the longest chain of proper subsets in ``keys``, which must be sorted by ascending size.

    Ancestry is transitive, so a table's wave depends only on the distinct subsets of its key, whose number is
    bounded by the key's size. This avoids an iterative join per level.
    """

    def append_key_depth(acc: Column, key: Column) -> Column:
        subset_depths = F.transform(
            acc, lambda entry: F.when(_is_proper_subset(entry.key, key), entry.depth)
        )
        return F.array_append(
            acc,
            F.struct(key.alias("key"), (F.array_max(subset_depths) + 1).alias("depth")),
        )

    initial = F.expr(
        "CAST(array(struct(array(), 0)) AS array<struct<key: array<string>, depth: int>>)"
    )
    return F.array_max(F.aggregate(keys, initial, append_key_depth).depth)
