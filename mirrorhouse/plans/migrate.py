"""Migrate a warehouse table to the current source schema so it is compatible with incoming change files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from mirrorhouse.functions.delimited import EXPORT_FILE, parse_field, format_value
from mirrorhouse.functions.rows import any_of, columns_except
from mirrorhouse.functions.types import spark_type_family
from mirrorhouse.operators.catalog import table_schema
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.session import WriteMetrics, run_in_parallel
from mirrorhouse.sources.tables import Table

# Table metadata key for the columns that each migration added, converted and kept.
MIGRATIONS = "migrations"

_LOSSY_CAST = "_lost"


class MigrationError(RuntimeError):
    """A migration would lose a value or change the number of rows. The table is unchanged."""


def migrate_table(
    table: Table,
    owner: str,
    table_name: str,
    keys: Sequence[str],
    source: DataFrame,
    catalog_columns: DataFrame,
) -> Table:
    """Migrate ``table`` to the ``catalog_columns`` in catalog order, followed by any columns only the table has.

    A column is converted only if its type category (text, number, date or binary) differs. New columns are backfilled
    from ``source`` by key, or null if no row matches. All other values are preserved, even where the source
    differs. Reordering columns rewrites no data, and an unchanged schema commits no new version.
    """
    expected = table_schema(catalog_columns, owner, table_name)
    current = table.schema
    added = columns_except(expected.names, current.names)
    shared = columns_except(expected.names, added)
    converted = [
        name
        for name in shared
        if _type_category(current[name].dataType)
        != _type_category(expected[name].dataType)
    ]
    extra = columns_except(current.names, expected.names)
    schema = StructType(
        [
            (expected if name in added + converted else current)[name]
            for name in expected.names + extra
        ]
    )
    if schema == current:
        return table
    if missing_keys := columns_except(keys, current.names):
        raise MigrationError(
            f"{table_name} cannot be matched with its source without {', '.join(missing_keys)}"
        )
    folders = (
        _rewrite_with_schema(table, schema, keys, source, added, converted)
        if added or converted
        else table.folders
    )
    migration = {
        "version": table.version + 1,
        "added": added,
        "converted": converted,
        "kept": extra,
    }
    return table.commit(
        folders, schema, **{MIGRATIONS: [*table.notes.get(MIGRATIONS, []), migration]}
    )


def _rewrite_with_schema(
    table: Table,
    schema: StructType,
    keys: Sequence[str],
    source: DataFrame,
    added: list[str],
    converted: list[str],
) -> dict[str, str]:
    """Rewrite the table with ``schema`` in one pass, checking for lost values and row count changes."""
    conversions = {
        name: _convert_column(table.schema[name], schema[name].dataType)
        for name in converted
    }
    is_lossy = any_of(
        [F.isnotnull(name) & value.isNull() for name, value in conversions.items()]
    )
    df = table.read().withColumns({**conversions, _LOSSY_CAST: is_lossy})
    if added:
        df = skew_join(df, source.select(*keys, *added), keys)
    metrics = WriteMetrics(rows=F.count("*"), lost=F.count_if(_LOSSY_CAST))
    folders, before = run_in_parallel(
        table.spark,
        [lambda: table.write(metrics.watch(df).to(schema)), table.row_count],
    )
    after = metrics.counts()
    if after["lost"]:
        raise MigrationError(
            f"converting {', '.join(converted)} would lose a value in {after['lost']} rows"
        )
    if after["rows"] != before:
        raise MigrationError(
            f"{before} rows would become {after['rows']}, as the source repeats a key"
        )
    return folders


def _convert_column(field: StructField, data_type: DataType) -> Column:
    """Convert a column by round-tripping through the export text format, to avoid rounding or implicit coercion."""
    return parse_field(
        format_value(F.col(field.name), field.dataType), data_type, EXPORT_FILE
    )


def _type_category(data_type: DataType) -> str:
    family = spark_type_family(data_type)
    return "NUMBER" if family == "FLOAT" else family
