"""Derive the merge keys, file layouts and schemas of all source tables at once from the source catalog."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mirrorhouse.functions.rows import columns_except, quoted
from mirrorhouse.functions.types import (
    IS_HIDDEN,
    column_metadata_flags,
    field_type,
    spark_type,
    warehouse_type,
)

TABLE_KEYS = ["table_owner", "table_name"]
COLUMN_KEYS = [*TABLE_KEYS, "column_name"]


@dataclass(frozen=True)
class SourceCatalog:
    """The source database's metadata tables. Names are not unique across owners, so every join includes the owner.

    * ``columns``: table_owner, table_name, column_name, data_type, column_id, data_precision, data_scale
    * ``indexes``: index_owner, index_name, uniqueness
    * ``index_columns``: index_owner, index_name, table_name, column_name, column_position
    """

    columns: DataFrame
    indexes: DataFrame
    index_columns: DataFrame

    def of_tables(self, tables: DataFrame) -> SourceCatalog:
        """Filter the catalog to the ``(table_owner, table_name)`` pairs in ``tables``."""
        index_tables = tables.withColumnRenamed("table_owner", "index_owner")
        return SourceCatalog(
            self.columns.join(tables, TABLE_KEYS, "left_semi"),
            self.indexes,
            self.index_columns.join(
                index_tables, ["index_owner", "table_name"], "left_semi"
            ),
        )


@dataclass(frozen=True)
class TableLayout:
    """The column layout of one table's change files, with lowercase names.

    ``fields`` is in file order with the ``keys`` first, and ``catalog_names`` holds their names in the source's casing.
    ``columns`` is in table order. It ends with any hidden key columns, which the source tables do not expose but which
    a replica needs to match its rows.
    """

    keys: list[str]
    fields: StructType
    columns: list[str]
    catalog_names: list[str]

    @property
    def key_fields(self) -> StructType:
        """The key fields, which are the only ones used from a delete file."""
        return StructType(self.fields.fields[: len(self.keys)])

    @property
    def schema(self) -> StructType:
        """The schema for a new replica of the table."""
        return StructType([self.fields[name] for name in self.columns])

    def with_hidden(self, schema: StructType) -> StructType:
        """Return an existing replica's schema with any missing hidden key columns appended."""
        missing = [
            field
            for field in self.fields
            if field.metadata.get(IS_HIDDEN) and field.name not in schema.names
        ]
        return StructType([*schema, *missing])

    def missing_from(self, schema: StructType) -> list[str]:
        """Return the names of the fields that are missing from ``schema``."""
        return columns_except(self.fields.names, schema.names)

    def typed_like(self, schema: StructType) -> TableLayout:
        """Return the layout with an existing replica's types, so that values fit and compare like its columns."""
        types = {column.name: column.dataType for column in schema}
        fields = [
            StructField(f.name, types.get(f.name, f.dataType), metadata=f.metadata)
            for f in self.fields
        ]
        return replace(self, fields=StructType(fields))


def unique_index_columns(catalog: SourceCatalog) -> DataFrame:
    """Return the rows of ``index_columns`` that belong to a unique index, with the owner as ``table_owner``."""
    unique_indexes = catalog.indexes.filter("uniqueness = 'UNIQUE'")
    indexed_columns = catalog.index_columns.join(
        unique_indexes, ["index_owner", "index_name"], "left_semi"
    )
    return indexed_columns.withColumnRenamed("index_owner", "table_owner")


def key_columns(catalog: SourceCatalog) -> DataFrame:
    """Return each table's merge key: the distinct columns of all its unique indexes, by index name and position."""
    position = _position_by("first_use").alias("key_position")
    return _first_index_usage(catalog).select(
        *COLUMN_KEYS, position, "first_use.index_name"
    )


def value_columns(catalog: SourceCatalog) -> DataFrame:
    """Return the non-key columns, which a merge compares and overwrites, numbered in table order."""
    non_keys = catalog.columns.join(
        unique_index_columns(catalog), COLUMN_KEYS, "left_anti"
    )
    return non_keys.select(
        *COLUMN_KEYS,
        _position_by("column_id", "column_name").alias("value_position"),
        "data_type",
    )


def change_layout(catalog: SourceCatalog) -> DataFrame:
    """Return the ``file_position``, ``field_type`` and ``traits`` of every column of the tables that have a key."""
    attributes = ["column_id", "data_type", "data_precision", "data_scale"]
    index_usage = unique_index_columns(catalog).select(
        *COLUMN_KEYS, F.struct("index_name", "column_position").alias("use")
    )
    # Repartition by table so that the aggregation and the window functions share one shuffle.
    columns = (
        catalog.columns.select(*COLUMN_KEYS, *attributes)
        .unionByName(index_usage, allowMissingColumns=True)
        .repartition(*TABLE_KEYS)
        .groupBy(*COLUMN_KEYS)
        .agg(
            F.min("use").alias("first_use"),
            *(F.min(attribute).alias(attribute) for attribute in attributes),
        )
    )
    layout_df = columns.select(
        *COLUMN_KEYS,
        _position_by(F.asc_nulls_last("first_use"), "column_id", "column_name").alias(
            "file_position"
        ),
        F.isnotnull("first_use").alias("is_key"),
        "column_id",
        field_type().alias("field_type"),
        column_metadata_flags().alias("traits"),
        F.count("first_use").over(Window.partitionBy(*TABLE_KEYS)).alias("key_width"),
    )
    return layout_df.filter("key_width > 0").drop("key_width")


def table_layouts(
    catalog: SourceCatalog, owner: str, table_names: Collection[str]
) -> dict[str, TableLayout]:
    """Return the layouts of the named tables, omitting any that are unknown or have no key."""
    is_requested = (F.col("table_owner") == owner) & F.col("table_name").isin(
        list(table_names)
    )
    return {
        name: layout
        for (_, name), layout in collect_layouts(
            change_layout(catalog).filter(is_requested)
        ).items()
    }


def collect_layouts(layout_df: DataFrame) -> dict[tuple[str, str], TableLayout]:
    """Collect the output of ``change_layout`` into one layout per owner and table name."""
    columns_by_table = defaultdict(list)
    for column in layout_df.collect():
        columns_by_table[column.table_owner, column.table_name].append(column)
    return {
        table: _build_layout(columns) for table, columns in columns_by_table.items()
    }


def map_types(
    columns: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Add each column's ``warehouse_type`` and its ``spark_type``, which is null if there is no mapping."""
    return columns.withColumns(
        {"warehouse_type": warehouse_type(), "spark_type": spark_type(overrides)}
    )


def table_schemas(
    columns: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each table's Spark schema DDL as ``definition``, which is null if any column has no Spark type."""
    unmapped_count = F.count_if(F.isnull("spark_type"))
    return (
        map_types(columns, overrides)
        .groupBy(*TABLE_KEYS)
        .agg(
            F.count("*").alias("column_count"),
            unmapped_count.alias("unmapped_count"),
            F.when(unmapped_count == 0, _schema_ddl("spark_type")).alias("definition"),
        )
    )


def table_schema(
    columns: DataFrame,
    owner: str,
    table_name: str,
    overrides: Mapping[str, str] | None = None,
) -> StructType:
    """Return one table's Spark schema, with lowercase column names."""
    table_columns = columns.filter(
        (F.col("table_owner") == owner) & (F.col("table_name") == table_name)
    )
    typed_columns = map_types(table_columns, overrides).select(
        "column_id", "column_name", "spark_type", column_metadata_flags()
    )
    mapped = sorted(typed_columns.collect())
    if not mapped:
        raise LookupError(f"the catalog has no table {owner}.{table_name}")
    if unmapped := [
        column.column_name for column in mapped if column.spark_type is None
    ]:
        raise TypeError(
            f"{owner}.{table_name} needs a type override for {', '.join(unmapped)}"
        )
    return _build_schema([column[1:] for column in mapped])


def build_create_statements(
    tables: DataFrame, columns: DataFrame, warehouse_catalog: DataFrame
) -> DataFrame:
    """Return the warehouse DDL derived from the source for each of ``tables``, alongside its current definition."""
    derived = (
        map_types(columns.join(tables, TABLE_KEYS, "left_semi"))
        .groupBy(*TABLE_KEYS)
        .agg(
            F.count("*").alias("column_count"),
            _schema_ddl("warehouse_type").alias("definition"),
        )
    )
    column_ddls = F.transform(
        "column_defs",
        lambda col_def: F.concat(col_def.column_name, F.lit(" "), col_def.data_type),
    )
    current = warehouse_catalog.select(
        *TABLE_KEYS, F.array_join(column_ddls, ",").alias("current_definition")
    )
    statement = F.format_string(
        "Create or replace TABLE %s (%s)",
        "table_name",
        F.coalesce("definition", F.lit("")),
    )
    return (
        tables.join(derived, TABLE_KEYS, "left")
        .join(current, TABLE_KEYS, "left")
        .select(
            *TABLE_KEYS,
            F.coalesce("column_count", F.lit(0)).alias("column_count"),
            statement.alias("create_statement"),
            "current_definition",
        )
    )


def _first_index_usage(catalog: SourceCatalog) -> DataFrame:
    first_use = F.min(F.struct("index_name", "column_position")).alias("first_use")
    return (
        unique_index_columns(catalog)
        .repartition(*TABLE_KEYS)
        .groupBy(*COLUMN_KEYS)
        .agg(first_use)
    )


def _position_by(*order_cols: Column | str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(*TABLE_KEYS).orderBy(*order_cols))
        .cast("bigint")
    )


def _schema_ddl(type_column: str) -> Column:
    """Build ``name type,name type`` in table order. The list stays small: a table has at most a few thousand columns."""
    column_ddl = F.concat_ws(" ", "column_name", type_column).alias("entry")
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("column_id", "column_name", column_ddl)))[
            "entry"
        ],
        ",",
    )


def _build_layout(columns: list[Row]) -> TableLayout:
    file_columns = sorted(columns, key=lambda column: column.file_position)
    table_columns = sorted(
        columns,
        key=lambda column: (
            column.column_id is None,
            column.column_id,
            column.column_name,
        ),
    )
    return TableLayout(
        keys=[column.column_name.lower() for column in file_columns if column.is_key],
        fields=_build_schema(
            [
                (column.column_name, column.field_type, column.traits)
                for column in file_columns
            ]
        ),
        columns=[column.column_name.lower() for column in table_columns],
        catalog_names=[column.column_name for column in file_columns],
    )


def _build_schema(columns: list[tuple[str, str, list[str]]]) -> StructType:
    """Build a schema from each column's name, type and metadata flags."""
    schema = StructType.fromDDL(
        ", ".join(
            f"{quoted(name.lower())} {data_type}" for name, data_type, _ in columns
        )
    )
    for field, (_, _, metadata_flags) in zip(schema, columns, strict=True):
        field.metadata = dict.fromkeys(metadata_flags, True)
    return schema
