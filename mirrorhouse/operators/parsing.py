"""Parse decoded ``(file_name, record_id, text)`` records into typed rows and flag malformed ones.

Each record's location and validation result are stored in underscore-prefixed metadata columns to avoid
collisions with the table's columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from mirrorhouse.functions.delimited import (
    Dialect,
    field_text,
    parse_field,
    has_malformed_quotes,
    split_fields,
)
from mirrorhouse.operators.grouping import skew_join, reduce_by_key

FILE = "_file_name"
RECORD = "_record_id"
TEXT = "_text"
REASON = "_reason"
BAD_COLUMN = "_column_name"


def with_fields(records: DataFrame, dialect: Dialect) -> DataFrame:
    """Split each record's ``text`` into a ``_fields`` array column.

    Exploding a single-element array keeps the split in its own plan node. Otherwise, predicate pushdown would
    make downstream filters repeat the split for every field they check.
    """
    return records.withColumn(
        "_fields", F.explode(F.array(split_fields(F.col("text"), dialect)))
    )


def detect_structure_error(dialect: Dialect, has_wrong_count: Column) -> Column:
    """Return the first structural error in ``_fields`` (quoting, then field_count), or null if there is none."""
    return F.when(has_malformed_quotes(F.col("_fields"), dialect), "quoting").when(
        has_wrong_count, "field_count"
    )


def with_error_reason(validated: DataFrame) -> DataFrame:
    """Derive the error reason and column from ``_shape_fault`` and ``_misfit`` (the first invalid column)."""
    bad_column = F.when(F.isnull("_shape_fault"), F.col("_misfit"))
    reason = F.when(bad_column.isNotNull(), "bad_value").otherwise(
        F.col("_shape_fault")
    )
    return validated.withColumns({REASON: reason, BAD_COLUMN: bad_column}).drop(
        "_shape_fault", "_misfit"
    )


def bind_fields(
    field_texts: Sequence[Column], schema: StructType, dialect: Dialect
) -> tuple[list[Column], Column]:
    """Return the fields parsed as ``schema`` columns, and the name of the first column that fails to parse."""
    values = [
        parse_field(text, field.dataType, dialect.for_column(field))
        for text, field in zip(field_texts, schema, strict=True)
    ]
    # Evaluate every check so that Spark can reuse each conversion for its output column instead of repeating it.
    parse_failures = [
        (
            F.lit(False)
            if isinstance(field.dataType, StringType)
            else F.isnull(value) != F.isnull(text)
        )
        for text, value, field in zip(field_texts, values, schema, strict=True)
    ]
    first_failure = F.array_position(F.array(*parse_failures), True).cast("int")
    columns = [
        value.alias(name) for value, name in zip(values, schema.names, strict=True)
    ]
    return columns, F.get(F.lit(schema.names), first_failure - 1)


def parse_records(
    records: DataFrame,
    schema: StructType,
    dialect: Dialect,
    ignore_further_fields: bool = False,
) -> DataFrame:
    """Parse each record, mapping its fields to ``schema`` by position.

    ``_reason`` is quoting, field_count or bad_value, regardless of later column pruning. The typed columns are
    only valid where it is null. For bad_value, ``_column_name`` identifies the first invalid column.
    """
    values, invalid_column = bind_fields(
        [field_text(F.get("_fields", index)) for index in range(len(schema))],
        schema,
        dialect,
    )
    field_count = F.array_size("_fields")
    structure_error = detect_structure_error(
        dialect,
        (
            field_count < len(schema)
            if ignore_further_fields
            else field_count != len(schema)
        ),
    )
    # The lambda in the quote check makes Spark compile this projection as many small methods. In a single
    # generated method, a dozen fields exceed the JIT size limit and parse at a third of the speed.
    validated = with_fields(records, dialect).select(
        F.col("file_name").alias(FILE),
        F.col("record_id").alias(RECORD),
        F.col("text").alias(TEXT),
        *values,
        structure_error.alias("_shape_fault"),
        invalid_column.alias("_misfit"),
    )
    return with_error_reason(validated)


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return parsed.filter(F.isnull(REASON))


def malformed(parsed: DataFrame) -> DataFrame:
    """Return malformed records in the quarantine schema: ``(file_name, record_id, text, reason, column_name)``."""
    bad_records = parsed.filter(F.isnotnull(REASON)).select(
        FILE, RECORD, TEXT, REASON, BAD_COLUMN
    )
    return bad_records.toDF("file_name", "record_id", "text", "reason", "column_name")


def summarize_file_validation(
    parsed: DataFrame, header: bool, *extra_aggs: Column
) -> DataFrame:
    """Return ``header_id``, ``data_records``, ``bad_records`` and an ``accepted`` flag for each file.

    The header is the record with the lowest ID. It is identified in the same pass and excluded from the counts.
    ``extra_aggs`` are computed over all records, including the header.
    """
    bad_id = F.when(F.isnotnull(REASON), F.col(RECORD))
    header_id = F.min(RECORD) if header else F.lit(None).cast("bigint")
    bad_header_count = F.when(F.min(bad_id) == header_id, 1).otherwise(0)
    file_summary = reduce_by_key(
        parsed,
        [FILE],
        header_id.alias("header_id"),
        (F.count("*") - int(header)).alias("data_records"),
        (F.count(bad_id) - bad_header_count).alias("bad_records"),
        *extra_aggs,
    )
    return file_summary.withColumnRenamed(FILE, "file_name").withColumn(
        "accepted", F.col("bad_records") == 0
    )


def skip_bad_files(parsed: DataFrame, file_summary: DataFrame) -> DataFrame:
    """Return the data records of accepted files. A malformed record rejects its entire file, but no others."""
    accepted_files = file_summary.filter("accepted").selectExpr(
        f"file_name AS {FILE}", "header_id AS _header_id"
    )
    accepted_records = skew_join(parsed, accepted_files, [FILE], "inner")
    return accepted_records.filter(f"{RECORD} IS DISTINCT FROM _header_id").drop(
        "_header_id"
    )


def check_load_files(
    records: DataFrame, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Dry-run a load, returning each file's validation result and the 1-based position of its first bad record.

    The position is computed by counting records, since row numbering would send a whole file through one task.
    """
    record_ids = records.select("file_name", "record_id")
    first_record_ids = reduce_by_key(
        record_ids, ["file_name"], F.min("record_id").alias("record_id")
    )
    bad_records = malformed(parse_records(records, schema, dialect))
    if dialect.header:
        bad_records = bad_records.join(
            first_record_ids, ["file_name", "record_id"], "left_anti"
        )
    file_errors = reduce_by_key(
        bad_records,
        ["file_name"],
        F.count("*").alias("faults"),
        F.min("record_id").alias("bad_id"),
    )
    return (
        skew_join(record_ids, file_errors, ["file_name"])
        .groupBy("file_name")
        .agg(
            (F.count("*") - int(dialect.header)).alias("data_records"),
            F.coalesce(F.max("faults"), F.lit(0)).alias("bad_records"),
            F.sum(F.when(F.col("record_id") <= F.col("bad_id"), 1)).alias(
                "first_bad_record"
            ),
        )
        .withColumn("accepted", F.col("bad_records") == 0)
        .withColumn(
            "rows_loadable",
            F.when(F.col("accepted"), F.col("data_records")).otherwise(0),
        )
    )
