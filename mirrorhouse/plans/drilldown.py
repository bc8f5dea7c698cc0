"""Narrow source/target mismatches down to small ID ranges, exchanging only per-range row counts and checksums.

A range is a ``group`` column value plus an ID prefix. Each round aggregates the unresolved ranges on both sides,
a few prefix levels deeper. Matching tables therefore need only one round of coarse checksums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import quoted, row_hash
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.session import WriteMetrics
from mirrorhouse.sources.storage import materialize

CHECKSUMS = ("checksum_low", "checksum_middle", "checksum_high")


def find_mismatched_ranges(
    source: DataFrame,
    target: DataFrame,
    group: str,
    id_column: str,
    step: int,
    longest: int,
    small_enough: int,
    levels_per_round: int = 3,
) -> DataFrame:
    """Return the ranges where source and target differ as multisets of rows, with each side's row count.

    A mismatched range is split by extending its prefix ``step`` characters, up to ``longest``, while its combined
    row count exceeds ``small_enough``. A null ID is treated as an empty string, and null is a valid group.
    Each round scans both sides, so a higher ``levels_per_round`` means fewer scans but more checksums.
    """
    common_schema = source.unionByName(target).schema
    hashed_dfs = [
        _hash_rows(df.to(common_schema), group, id_column) for df in (source, target)
    ]
    prefix_lengths = range(0, longest + 1, step)
    can_split = (F.col("source_rows") + F.col("target_rows") > small_enough) & (
        F.col("prefix_length") + step <= longest
    )
    results, pending_dfs = [], hashed_dfs
    for start in range(0, len(prefix_lengths), levels_per_round):
        levels = prefix_lengths[start : start + levels_per_round]
        checksums = [range_checksums(df, group, levels[-1]) for df in pending_dfs]
        needs_next_round = can_split & (F.col("prefix_length") == levels[-1])
        metrics = WriteMetrics(open=F.count_if(needs_next_round))
        mismatches = materialize(
            metrics.watch(_compare_checksums(*checksums, group, levels, small_enough)),
            "ranges",
        )
        results.append(mismatches.filter(~can_split))
        if not metrics.counts()["open"]:
            break
        range_key = _range(group, levels[-1])
        unresolved = mismatches.filter(needs_next_round).select(range_key)
        pending_dfs = [
            skew_join(df.select("*", range_key), unresolved, ["_range"], "left_semi")
            for df in hashed_dfs
        ]
    return reduce(DataFrame.union, results)


def range_checksums(hashed: DataFrame, group: str, prefix_length: int) -> DataFrame:
    """Compute one side's ``row_count`` and three full-row checksums for each range.

    The checksums are sums, so they roll up to coarser ranges and duplicate rows do not cancel out. Each uses 21
    bits of the row hash, which allows four trillion rows without overflow.
    """
    sums = [
        F.expr(f"sum((_hash >> {21 * n}) & {2**21 - 1}) AS {name}")
        for n, name in enumerate(CHECKSUMS)
    ]
    ranges = hashed.groupBy(
        group, F.substring("id_prefix", 1, prefix_length).alias("id_prefix")
    )
    return ranges.agg(F.count("*").alias("row_count"), *sums)


def _hash_rows(rows: DataFrame, group: str, id_column: str) -> DataFrame:
    full_id = F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id_prefix")
    return rows.select(group, full_id, row_hash(rows.columns).alias("_hash"))


def _range(group: str, prefix_length: int) -> Column:
    """Build a null-safe join key for a range. Structs compare equal even when their fields are null."""
    return F.struct(
        group, F.substring("id_prefix", 1, prefix_length).alias("id_prefix")
    ).alias("_range")


def _compare_checksums(
    source: DataFrame, target: DataFrame, group: str, levels: range, small_enough: int
) -> DataFrame:
    """Roll up the finest-level checksums to all ``levels`` and return the mismatched ranges reached by splitting.

    Ancestors of a mismatched range are also mismatched, and ancestors of a large range are also large. A range is
    therefore reached if it is at the first level or its parent has more than ``small_enough`` rows.
    """
    range_columns = [quoted(group), "id_prefix"]
    leaf_ranges = source.selectExpr(
        *range_columns, "row_count AS source_rows", "0 AS target_rows", *CHECKSUMS
    ).union(
        target.selectExpr(
            *range_columns, "0", "row_count", *(f"-{name}" for name in CHECKSUMS)
        )
    )
    length = F.col("prefix_length")
    # Sibling prefixes differ in only ``step`` characters, which bounds the window size regardless of table size.
    sibling_window = Window.partitionBy(
        group, length, F.left("id_prefix", length - levels.step)
    )
    return (
        leaf_ranges.withColumn("prefix_length", F.explode(F.lit(list(levels))))
        .groupBy(group, length, F.left("id_prefix", length).alias("id_prefix"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("source_rows", "target_rows", *CHECKSUMS)
            )
        )
        .withColumn(
            "_parent_size",
            F.sum(F.col("source_rows") + F.col("target_rows")).over(sibling_window),
        )
        .filter(
            " OR ".join(
                ["source_rows <> target_rows", *(f"{name} <> 0" for name in CHECKSUMS)]
            )
        )
        .filter((length == levels[0]) | (F.col("_parent_size") > small_enough))
        .select(group, length, "id_prefix", "source_rows", "target_rows")
    )
