"""Validate change files for any number of tables against the catalog in one pass, without syncing them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from mirrorhouse.functions.delimited import (
    CHANGE_FILE,
    Dialect,
    field_text,
    parse_field,
)
from mirrorhouse.operators.catalog import (
    TABLE_KEYS,
    SourceCatalog,
    change_layout,
    collect_layouts,
)
from mirrorhouse.operators.change_files import DELETE, filter_change_files
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.operators.parsing import (
    BAD_COLUMN,
    REASON,
    detect_structure_error,
    with_fields,
    with_error_reason,
)
from mirrorhouse.session import create_local_dataframe

_LAYOUTS = (
    "table_owner string, table_name string, width int, key_width int, "
    "typed_columns array<struct<file_position: int, column_name: string, rule: int>>"
)


def validate_records(
    records: DataFrame,
    catalog: SourceCatalog,
    get_target_schema: Callable[
        [str, str], StructType
    ] = lambda owner, table_name: StructType(),
    dialect: Dialect = CHANGE_FILE,
) -> DataFrame:
    """Return the malformed records among landed ``(table_owner, file_name, raw_text)`` rows.

    Field types are resolved as in a sync: from the target schema, which ``get_target_schema`` returns for an owner
    and table name, or from the catalog if the target table does not exist yet.

    Adds ``reason`` and, for bad values, the first invalid ``column_name``. Non-change files and files for tables
    without a key are skipped. Each record is joined to its table's layout, so the query plan does not grow with
    the number of tables. Only those layouts are collected to the driver.
    """
    landed_files = filter_change_files(
        records.select("table_owner", "file_name").distinct()
    )
    layout_rows, rules = [], {}
    for table, layout in collect_layouts(
        change_layout(catalog.of_tables(landed_files))
    ).items():
        fields = zip(
            layout.catalog_names,
            layout.typed_like(get_target_schema(*table)).fields,
            strict=True,
        )
        typed_columns = [
            (
                position,
                name,
                rules.setdefault(
                    (field.dataType, dialect.for_column(field)), len(rules)
                ),
            )
            for position, (name, field) in enumerate(fields, start=1)
            if not isinstance(field.dataType, StringType)
        ]
        layout_rows.append(
            (*table, len(layout.fields), len(layout.keys), typed_columns)
        )
    layouts = create_local_dataframe(records.sparkSession, layout_rows, _LAYOUTS)

    is_delete = F.col("file_kind") == DELETE
    field_count = F.array_size("_fields")
    expected_count = F.col("expected_fields")
    decoded = skew_join(
        filter_change_files(records), layouts, TABLE_KEYS, "inner"
    ).withColumns(
        {
            "text": dialect.decode(F.col("raw_text")),
            "expected_fields": F.when(is_delete, F.col("key_width")).otherwise(
                F.col("width")
            ),
        }
    )
    validated = with_fields(decoded, dialect).select(
        *records.columns,
        detect_structure_error(
            dialect,
            (field_count < expected_count)
            | (~is_delete & (field_count > expected_count)),
        ).alias("_shape_fault"),
        _first_invalid_column(list(rules)).alias("_misfit"),
    )
    bad_records = with_error_reason(
        validated.filter("coalesce(_shape_fault, _misfit) IS NOT NULL")
    )
    return bad_records.withColumnsRenamed({REASON: "reason", BAD_COLUMN: "column_name"})


def _first_invalid_column(rules: Sequence[tuple[DataType, Dialect]]) -> Column:
    """Return the name of the first column in a record's ``typed_columns`` that fails to parse."""

    def is_invalid(column: Column) -> Column:
        text = field_text(F.try_element_at("_fields", column.file_position))
        parse_failed = F.when(
            text.isNull() | (column.file_position > F.col("expected_fields")), False
        )
        for rule_id, rule in enumerate(rules):
            parse_failed = parse_failed.when(
                column.rule == rule_id, parse_field(text, *rule).isNull()
            )
        return parse_failed

    return F.get(F.filter("typed_columns", is_invalid), 0).column_name
