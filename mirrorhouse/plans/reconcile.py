"""Reconciliation jobs that publish a row count report or a key Bloom filter."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.types import spark_type_family
from mirrorhouse.operators import bloom
from mirrorhouse.operators.catalog_checks import (
    WAREHOUSE_CATALOG_SCHEMA,
    filter_base_tables,
)
from mirrorhouse.operators.counts import (
    AuditColumns,
    count_report,
    count_live_source_rows,
    count_source_rows,
    filter_watched_tables,
)
from mirrorhouse.session import run_in_parallel, create_local_dataframe
from mirrorhouse.sources.jdbc import Connection, count_at_source
from mirrorhouse.sources.tables import Table, Warehouse


def reconcile_watched(
    watch_list: Collection[str],
    read_source: Callable[[str], DataFrame],
    read_target: Callable[[str], DataFrame],
    warehouse_catalog: DataFrame,
    report_table: Table,
    audit_columns: AuditColumns | None = None,
) -> Table:
    """Publish a report of source and target row counts for the watched tables, plus the catalog's empty tables.

    If ``audit_columns`` is given, only live source rows are counted. Any failed count fails the job and leaves the
    previous report in place, so a report never silently omits a table.
    """
    source_dfs = {name: read_source(name) for name in watch_list}
    source_counts = (
        count_live_source_rows(source_dfs, audit_columns)
        if audit_columns
        else count_source_rows(source_dfs)
    )
    target_counts = count_source_rows({name: read_target(name) for name in watch_list})
    return report_table.publish(
        count_report(
            source_counts, target_counts, filter_base_tables(warehouse_catalog)
        )
    )


def reconcile_with_database(
    watch_list: Collection[str],
    connection: Connection,
    owner: str,
    warehouse: Warehouse,
    audit_columns: AuditColumns | None = None,
) -> Table:
    """Like ``reconcile_watched``, but push the counts down to the source database so only totals are transferred."""
    predicate = audit_columns.is_live_in_source() if audit_columns else None
    source_counts = [
        count_at_source(
            warehouse.spark, connection, f"{owner}.{name}", predicate
        ).withColumn("table_name", F.lit(name))
        for name in watch_list
    ]
    catalog_df = describe_warehouse(warehouse, owner)
    report_df = count_report(
        reduce(DataFrame.union, source_counts),
        filter_watched_tables(catalog_df, watch_list),
        catalog_df,
    )
    return warehouse.log("count_report").publish(report_df)


def describe_warehouse(warehouse: Warehouse, owner: str) -> DataFrame:
    """Build a catalog of the warehouse tables with current row counts, for ``operators.catalog_checks``."""

    def describe_table(name: str) -> tuple:
        table = warehouse.table(name)
        columns = [
            (field.name.upper(), spark_type_family(field.dataType))
            for field in table.schema
        ]
        return (
            owner,
            name,
            "BASE TABLE",
            table.row_count(),
            table.notes.get("comment"),
            columns,
        )

    catalog_rows = run_in_parallel(
        warehouse.spark,
        [partial(describe_table, name) for name in warehouse.table_names()],
    )
    return create_local_dataframe(
        warehouse.spark, catalog_rows, WAREHOUSE_CATALOG_SCHEMA
    )


def publish_key_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_table: Table
) -> Table:
    """Publish a Bloom filter of a table's keys (two bytes per row) to send to the system it is compared against."""
    num_blocks = bloom.blocks_for(df.count())
    return bloom_table.publish(
        bloom.build(df, keys, num_blocks), keys=list(keys), blocks=num_blocks
    )


def find_missing_keys(df: DataFrame, bloom_table: Table) -> DataFrame:
    """Return the keys in ``df`` that are definitely absent from the table the Bloom filter was built on.

    False positives may hide a few missing keys. Key types must match on both sides.
    """
    keys = bloom_table.notes["keys"]
    probed_df = bloom.check(
        df.select(*keys), keys, bloom_table.read(), bloom_table.notes["blocks"]
    )
    return probed_df.filter(~F.col(bloom.MAY_MATCH)).select(*keys)
