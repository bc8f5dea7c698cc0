"""Low-cost approximate checks. Sketches are built per partition, and only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import has_null
from mirrorhouse.functions.times import seconds_between
from mirrorhouse.operators.backlog import ARRIVAL, BATCH, is_update

# Quantile rank error is at most 1/4,000 of the row count.
QUANTILE_ACCURACY = 4000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_distinct_counts(
    sides: Mapping[str, DataFrame],
    group_by: str,
    column_sets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts per ``side`` and ``group_by`` value.

    ``column_sets`` maps each estimate's name to its columns. Values that contain a null are not counted.
    """
    hashes = [
        F.when(~has_null(columns), F.xxhash64(*columns)).alias(name)
        for name, columns in column_sets.items()
    ]
    hashed_dfs = [
        df.select(F.lit(side).alias("side"), group_by, *hashes)
        for side, df in sides.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(name, REGISTER_BITS)).alias(name)
        for name in column_sets
    ]
    return (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy("side", group_by)
        .agg(F.count("*").alias("row_count"), *estimates)
    )


def estimate_split_points(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """Split ``column`` into ``ranges`` of similar row count and return the ``upper_bound`` of all but the last."""
    quantiles = [step / ranges for step in range(1, ranges)]
    bounds = _limit_partitions(df).agg(
        F.percentile_approx(column, quantiles, QUANTILE_ACCURACY).alias("bounds")
    )
    return bounds.select(F.posexplode("bounds")).selectExpr(
        "pos + 1 AS split_no", "col AS upper_bound"
    )


def estimate_arrival_lag(
    changes: DataFrame,
    modified_at_column: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate per-batch percentiles of the lag in seconds between a source modification and its arrival."""
    lag = seconds_between(F.col(modified_at_column), F.col(ARRIVAL))
    lag_percentiles = F.percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    percentile_columns = [
        F.get("lags", index).alias(f"lag_p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        changes.filter(is_update() & F.isnotnull(modified_at_column))
        .groupBy(BATCH)
        .agg(F.count("*").alias("update_rows"), lag_percentiles.alias("lags"))
        .select(BATCH, "update_rows", *percentile_columns)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find all values per column that occur in at least ``share`` of the rows, and none below ``share / 2``.

    A frequent-items sketch has a frequency error of at most 3.5 divided by its number of counters. It is sized to
    keep that error within ``share / 4``, and values with an estimate of at least ``0.75 * share`` are reported.
    """
    top_k = F.lit(math.ceil(2 / share))
    max_items_tracked = F.lit(math.ceil(3.5 / (share / 4)))
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k", F.col(name).cast("string"), top_k, max_items_tracked
            ).alias("top"),
        )
        for name in columns
    ]
    return (
        _limit_partitions(df)
        .agg(F.count("*").alias("total"), F.array(*sketches).alias("sketches"))
        .select("total", F.inline("sketches"))
        .select(
            "total", "column_name", F.inline("top").alias("key_value", "approx_rows")
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= 0.75 * share * F.col("total"))
        )
        .drop("total")
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size rather than data size, since a single task merges all sketches."""
    return df.coalesce(max(4 * df.sparkSession.sparkContext.defaultParallelism, 1000))
