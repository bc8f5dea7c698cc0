"""Compare the contents of a source table and its warehouse target.

Source keys are unique and non-null. The target enforces no constraints, so it may contain duplicate keys.
Values are compared with null-safe equality.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import (
    any_of,
    exact_sum,
    has_null,
    columns_except,
    quoted,
    row_hash,
)
from mirrorhouse.operators.change_files import DELETE, UPDATE
from mirrorhouse.operators.grouping import skew_join, drop_null_keys, reduce_by_key


def compare_by_key(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``target_rows`` count and a ``verdict`` for each key on either side.

    The verdict is the first that applies of null_key, missing, extra, duplicated, different and equal. Only the keys
    and a 128-bit hash of each row's values are shuffled. The hashes of two equal rows XOR to zero.
    """
    combined_df = source_df.withColumn("_is_copy", F.lit(False)).union(
        target_df.select(*source_df.columns, F.lit(True))
    )
    hash_columns = {
        f"_digest{seed}": row_hash(columns_except(source_df.columns, keys), seed)
        for seed in range(2)
    }
    key_stats_df = reduce_by_key(
        combined_df.withColumns(hash_columns).select(*keys, "_is_copy", *hash_columns),
        keys,
        F.bool_and("_is_copy").alias("_is_extra"),
        F.count_if("_is_copy").alias("target_rows"),
        any_of([F.bit_xor(name) != 0 for name in hash_columns]).alias("_differs"),
    )
    target_count = F.col("target_rows")
    verdict = (
        F.when(has_null(keys), "null_key")
        .when(target_count == 0, "missing")
        .when(F.col("_is_extra"), "extra")
        .when(target_count > 1, "duplicated")
        .when(F.col("_differs"), "different")
        .otherwise("equal")
    )
    return key_stats_df.select(*keys, verdict.alias("verdict"), target_count)


def in_sample(sample_column: str, sixteenths: int) -> Column:
    """Return a predicate that samples about ``sixteenths``/16 of the values in ``sample_column``.

    Sampling is based on MD5, so the same values are selected in any database.
    """
    return F.substring(F.md5(F.col(sample_column).cast("string")), 1, 1).isin(
        list(string.hexdigits[:sixteenths])
    )


def compare_sample_by_key(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    sample_column: str,
    sixteenths: int,
) -> DataFrame:
    """Run ``compare_by_key`` on a deterministic sample of ``sample_column``, filtering both sides before the shuffle."""
    is_sampled = in_sample(sample_column, sixteenths)
    return compare_by_key(
        source_df.filter(is_sampled),
        drop_null_keys(target_df, keys).filter(is_sampled),
        keys,
    )


def diff_snapshots(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updates and deletes needed to sync the target with the source, labeled by ``file_kind``."""
    values = F.struct(*columns_except(source_df.columns, keys))
    target_values_df = drop_null_keys(target_df, keys).select(
        *keys, values.alias("_target")
    )
    combined_df = source_df.select(*keys, values.alias("_source")).unionByName(
        target_values_df, allowMissingColumns=True
    )
    # Use a single aggregation because Spark cannot split a hot key in a full outer join. All target rows for a key
    # equal the source row if and only if their min and max both do.
    min_max_aggs = F.min("_target").alias("_least"), F.max("_target").alias("_greatest")
    return (
        reduce_by_key(
            combined_df, keys, F.first("_source", True).alias("_source"), *min_max_aggs
        )
        .filter("NOT (_source <=> _least AND _source <=> _greatest)")
        .select(
            F.when(F.isnull("_source"), DELETE).otherwise(UPDATE).alias("file_kind"),
            *keys,
            "_source.*",
        )
        .select("file_kind", *source_df.columns)
    )


def measure_column_drift(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count matches, mismatches and one-sided nulls per non-key column across joined source and target rows."""
    column_stats = []
    for name in columns_except(source_df.columns, keys):
        source_field = f"_source.{quoted(name)}"
        target_field = f"_target.{quoted(name)}"
        conditions = {
            "equal_pairs": f"{source_field} <=> {target_field}",
            "null_in_source": f"{source_field} IS NULL AND {target_field} IS NOT NULL",
            "null_in_target": f"{source_field} IS NOT NULL AND {target_field} IS NULL",
            "different_pairs": f"{source_field} <> {target_field}",
        }
        counts = [
            F.expr(f"count_if({condition}) AS {metric}")
            for metric, condition in conditions.items()
        ]
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"), F.count("*").alias("pairs"), *counts
            )
        )
    return (
        _join_source_and_target(source_df, target_df, keys)
        .agg(F.array(*column_stats).alias("drift"))
        .select(F.inline("drift"))
    )


def count_text_mismatches(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Count string mismatches in ``columns``, grouped by column and likely ``cause``."""
    value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_source")[name].alias("sent"),
            F.col("_target")[name].alias("stored"),
        )
        for name in columns
    ]
    return (
        _join_source_and_target(source_df.select(*keys, *columns), target_df, keys)
        .filter("_source <> _target")
        .select(F.inline(F.array(*value_pairs)))
        .filter("sent <> stored")
        .groupBy(
            "column_name",
            classify_text_mismatch(F.col("sent"), F.col("stored")).alias("cause"),
        )
        .agg(F.count("*").alias("pairs"))
    )


def classify_text_mismatch(source_text: Column, target_text: Column) -> Column:
    """Return the first cause that explains a mismatch: spaces, case, leading_zeros, encoding, truncated or other."""

    def to_ascii_upper(text: Column) -> Column:
        return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)

    return (
        F.when(F.trim(source_text) == F.trim(target_text), "spaces")
        .when(to_ascii_upper(source_text) == to_ascii_upper(target_text), "case")
        .when(
            F.ltrim(source_text, F.lit("0")) == F.ltrim(target_text, F.lit("0")),
            "leading_zeros",
        )
        .when(
            F.regexp_replace(source_text, r"\P{ASCII}", "?") == target_text, "encoding"
        )
        .when(source_text.startswith(target_text), "truncated")
        .otherwise("other")
    )


def compute_control_totals(
    source_df: DataFrame,
    target_df: DataFrame,
    grains: Mapping[str, str],
    amount_column: str,
) -> DataFrame:
    """Compute row counts and exact sums of the decimal ``amount_column`` on both sides, per grain and for ``all``.

    ``grains`` maps each grain's name to the grouping column it adds, ordered from coarsest to finest.
    """
    group_columns = list(grains.values())
    scale = source_df.schema[amount_column].dataType.scale
    is_source = F.col("_is_source")
    combined_df = source_df.select(
        *group_columns, amount_column, F.lit(True).alias("_is_source")
    ).union(target_df.select(*group_columns, amount_column, F.lit(False)))
    sum_columns = [f"source_{amount_column}", f"target_{amount_column}"]
    finest_grain_df = combined_df.groupBy(*group_columns).agg(
        F.count_if(is_source).alias("source_rows"),
        F.count_if(~is_source).alias("target_rows"),
        F.sum(F.when(is_source, F.col(amount_column))).alias(sum_columns[0]),
        F.sum(F.when(~is_source, F.col(amount_column))).alias(sum_columns[1]),
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("source_rows", "target_rows")
    ]
    totals += [exact_sum(F.col(name), scale).alias(name) for name in sum_columns]
    grouping_sets = [group_columns[: depth + 1] for depth in range(len(group_columns))]
    grain = F.get(F.lit(list(reversed(grains))), F.bit_count(F.grouping_id())).alias(
        "grain"
    )
    subtotals_df = finest_grain_df.groupingSets(grouping_sets, *group_columns).agg(
        grain, *totals
    )
    # Unlike an empty grouping set, a global aggregation returns a row even when both inputs are empty.
    grand_total_df = finest_grain_df.agg(F.lit("all").alias("grain"), *totals)
    return subtotals_df.unionByName(grand_total_df, allowMissingColumns=True).select(
        "grain",
        *group_columns,
        "source_rows",
        "target_rows",
        (F.col("source_rows") - F.col("target_rows")).alias("row_difference"),
        *sum_columns,
        (F.col(sum_columns[0]) - F.col(sum_columns[1])).alias(
            f"{amount_column}_difference"
        ),
    )


def _join_source_and_target(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join each target row to the single source row with the same key."""
    values = F.struct(*columns_except(source_df.columns, keys))
    target_values_df = target_df.select(*keys, values.alias("_target"))
    source_values_df = source_df.select(*keys, values.alias("_source"))
    return skew_join(target_values_df, source_values_df, keys, "inner")
