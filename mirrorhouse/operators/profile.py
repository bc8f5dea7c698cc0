"""Profile source tables to determine the types they need and the values a transfer would corrupt."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mirrorhouse.functions.charset import unencodable_characters
from mirrorhouse.functions.rows import quoted
from mirrorhouse.session import create_local_dataframe


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per table and column, plus CSV-related statistics for strings.

    Each table is scanned once. Values are pre-aggregated before the shuffle, so frequent values do not cause skew.
    """
    column_metadata, value_counts = [], []
    for name, df in tables.items():
        value_counts.append(_value_counts(df, first_number=len(column_metadata)))
        column_metadata += [
            (name, field.name, isinstance(field.dataType, StringType))
            for field in df.schema
        ]
    text, frequency = F.col("text"), F.col("times")
    column_stats = (
        reduce(DataFrame.union, value_counts)
        .groupBy("number")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(F.col("is_null"), frequency)).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.sum(F.when(text == "", frequency)).alias("empty_count"),
            F.sum(F.when(text.contains("\n") | text.contains("\r"), frequency)).alias(
                "line_break_count"
            ),
            F.max(F.length(text)).cast("bigint").alias("max_length"),
        )
    )
    all_columns = create_local_dataframe(
        column_stats.sparkSession,
        [(number, *column) for number, column in enumerate(column_metadata)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    return all_columns.join(column_stats, "number", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        *(
            f"if(is_text, coalesce({name}, 0), NULL) AS {name}"
            for name in ("empty_count", "line_break_count")
        ),
        "if(is_text, max_length, NULL) AS max_length",
    )


def find_unencodable_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Find values with characters a change file cannot encode, reporting the count and first such character."""
    text = F.col("_text")
    first_char = F.substring("_lost", 1, 1)
    return (
        df.unpivot(list(keys), list(columns), "column_name", "_text")
        .filter(F.octet_length(text) > F.length(text))
        .withColumn("_lost", unencodable_characters(text))
        .filter("_lost <> ''")
        .select(
            *keys,
            "column_name",
            F.length("_lost").cast("bigint").alias("lost_chars"),
            F.position(first_char, text).cast("bigint").alias("first_position"),
            F.ascii(first_char).alias("first_code_point"),
        )
    )


def _value_counts(df: DataFrame, first_number: int) -> DataFrame:
    """Count each value per column as ``times``, unpivoting into one column per data type to preserve types."""
    types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    value_columns = [f"slot{index}" for index in range(len(types))]
    stack_rows = [
        ", ".join(
            [
                str(number),
                *(
                    quoted(field.name) if field.dataType == data_type else "NULL"
                    for data_type in types
                ),
            ]
        )
        for number, field in enumerate(df.schema, first_number)
    ]
    return (
        df.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (number, {', '.join(value_columns)})"
        )
        .groupBy("number", *value_columns)
        .agg(F.count("*").alias("times"))
        .selectExpr(
            "number",
            "string(slot0) AS text",
            f"{' IS NULL AND '.join(value_columns)} IS NULL AS is_null",
            "times",
        )
    )
