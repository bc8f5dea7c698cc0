"""Discover candidate merge keys (minimal unique column combinations) from a table's data.

Subsets of a non-unique column set are non-unique, and supersets of a unique set are unique, so only the border
between the two needs checking. Duplicates in a sample are also duplicates in the table, so the border is first
estimated on a sample of adjacent rows. The minimal remaining candidates are then validated against the full table,
in as many passes as it takes to classify every set.

Only 128-bit digests are shuffled, but the result is exact. A set is unique if all its digests are distinct.
Duplicates are confirmed by comparing two actual rows, which also prunes every other set on which those rows agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import quoted
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources.storage import materialize

# The sample size affects only performance, never the result.
PROBE_ROWS = 200_000

# Limits the shuffle size of each pass over the table. Remaining column sets are deferred to the next pass.
SETS_PER_PASS = 32

MOST_COLUMNS = 63

# A column set is a bitmask in which bit n represents column n of the table.
ColumnSet = int


class _DuplicateStats(NamedTuple):
    rows: int = 0
    null_rows: int = 0
    pairs: float = 0.0
    repeated_digest: int | None = None


def find_minimal_keys(rows: DataFrame, max_width: int) -> DataFrame:
    """Return the minimal sets of up to ``max_width`` columns that uniquely identify rows, treating nulls as equal."""
    if len(rows.columns) > MOST_COLUMNS:
        raise ValueError(
            f"select at most {MOST_COLUMNS} columns that could be part of a key"
        )
    names_by_bit = {1 << index: name for index, name in enumerate(rows.columns)}
    column_sets = [
        sum(bits)
        for width in range(max_width)
        for bits in combinations(names_by_bit, width + 1)
    ]
    sample_keys = _minimal_unique_sets(
        _check_candidates(
            materialize(rows.limit(PROBE_ROWS), "probe"),
            column_sets,
            _select_border_candidates,
        )
    )
    candidates = [
        columns
        for columns in column_sets
        if any(_is_subset(key, columns) for key in sample_keys)
    ]
    checked = _check_candidates(
        rows, candidates, lambda undecided, _: _minimal_sets(undecided)[:SETS_PER_PASS]
    )
    keys = [
        (
            ",".join(name for bit, name in names_by_bit.items() if bit & key),
            key.bit_count(),
            checked[key].null_rows,
        )
        for key in _minimal_unique_sets(checked)
    ]
    return create_local_dataframe(
        rows.sparkSession, keys, "key_columns string, width int, null_rows bigint"
    )


def _check_candidates(
    rows: DataFrame,
    undecided: Sequence[ColumnSet],
    select_batch: Callable[
        [Sequence[ColumnSet], Mapping[ColumnSet, _DuplicateStats]], list[ColumnSet]
    ],
) -> dict[ColumnSet, _DuplicateStats]:
    """Check batches chosen by ``select_batch`` until every set in ``undecided`` is classified as unique or not."""
    checked: dict[ColumnSet, _DuplicateStats] = {}
    seeds = count()
    while undecided:
        seed = next(seeds)
        batch_stats = _count_duplicates(rows, select_batch(undecided, checked), seed)
        checked |= batch_stats
        unique_sets, agree_sets = _minimal_unique_sets(batch_stats), _find_agree_sets(
            rows, batch_stats, seed
        )
        undecided = [
            columns
            for columns in undecided
            if not any(_is_subset(key, columns) for key in unique_sets)
            and not any(_is_subset(columns, agree_set) for agree_set in agree_sets)
        ]
    return checked


def _minimal_unique_sets(
    checked: Mapping[ColumnSet, _DuplicateStats],
) -> list[ColumnSet]:
    return _minimal_sets(
        columns for columns, stats in checked.items() if not stats.pairs
    )


def _select_border_candidates(
    undecided: Sequence[ColumnSet], checked: Mapping[ColumnSet, _DuplicateStats]
) -> list[ColumnSet]:
    """Select the next column sets to check, starting with single columns.

    Later passes select the maximal sets expected to have duplicates and the minimal sets expected to be unique,
    assuming that columns are independent.
    """
    if not checked:
        return _minimal_sets(undecided)
    column_stats = {
        bit: stats for bit, stats in checked.items() if bit.bit_count() == 1
    }
    total_pairs = math.comb(column_stats[1].rows, 2)

    def estimate_duplicate_pairs(columns: ColumnSet) -> float:
        return total_pairs * math.prod(
            stats.pairs / total_pairs
            for bit, stats in column_stats.items()
            if bit & columns
        )

    likely_non_unique = [
        ~columns
        for columns in _minimal_sets(
            ~columns for columns in undecided if estimate_duplicate_pairs(columns) >= 1
        )
    ]
    likely_unique = _minimal_sets(
        columns for columns in undecided if estimate_duplicate_pairs(columns) < 1
    )
    return [*likely_non_unique, *likely_unique][:SETS_PER_PASS]


def _count_duplicates(
    rows: DataFrame, column_sets: Sequence[ColumnSet], seed: int
) -> dict[ColumnSet, _DuplicateStats]:
    """Count rows, rows with nulls and row pairs with equal digests per column set, and record one duplicate digest."""
    digest_counts_df = (
        _hash_column_sets(rows, column_sets, seed)
        .groupBy("_digest", "_check", "_set", "_has_null")
        .count()
    )
    totals_df = digest_counts_df.groupBy("_set").agg(
        F.sum("count"),
        F.expr("sum(if(_has_null, count, 0))"),
        F.expr("sum(double(count) * (count - 1) / 2)"),
        F.expr("min(if(count > 1, _digest, NULL))"),
    )
    return dict.fromkeys(column_sets, _DuplicateStats()) | {
        columns: _DuplicateStats(*metrics) for columns, *metrics in totals_df.collect()
    }


def _find_agree_sets(
    rows: DataFrame, batch_stats: Mapping[ColumnSet, _DuplicateStats], seed: int
) -> list[ColumnSet]:
    """Compare two rows for each duplicate digest and return the sets of columns on which their values are equal."""
    digests = {
        columns: stats.repeated_digest
        for columns, stats in batch_stats.items()
        if stats.pairs
    }
    if not digests:
        return []
    agree_set_sql = _bitmask_sql(
        f"one.{quoted(name)} <=> other.{quoted(name)}" for name in rows.columns
    )
    row_pairs_df = (
        _hash_column_sets(rows, list(digests), seed)
        .filter(F.col("_digest").isin(list(digests.values())))
        .groupBy("_digest", "_check")
        .agg(
            F.min("_row").alias("one"),
            F.max("_row").alias("other"),
            F.count("*").alias("size"),
        )
    )
    return [
        columns
        for (columns,) in row_pairs_df.filter("size > 1")
        .selectExpr(agree_set_sql)
        .collect()
    ]


def _hash_column_sets(
    rows: DataFrame, column_sets: Sequence[ColumnSet], seed: int
) -> DataFrame:
    """Emit each ``_row`` once per ``_set``, with its digest as two 64-bit hashes.

    Column hashes are computed once per row and reused across sets.
    """
    names = [quoted(name) for name in rows.columns]
    hash_columns = ("_digest", "_check")
    hashed_df = rows.selectExpr(
        "struct(*) AS _row",
        f"{_bitmask_sql(f'{name} IS NULL' for name in names)} AS _nulls",
        *(
            f"xxhash64('{hash_column}{n}/{seed}', {name}) AS {hash_column}{n}"
            for hash_column in hash_columns
            for n, name in enumerate(names)
        ),
    )
    digest_exprs = [
        " ^ ".join(
            [
                "_set",
                *(
                    f"({hash_column}{n} & -(_set >> {n} & 1))"
                    for n in range(len(names))
                ),
            ]
        )
        + f" AS {hash_column}"
        for hash_column in hash_columns
    ]
    exploded_df = hashed_df.withColumn(
        "_set", F.explode(F.lit(list(column_sets)).cast("array<bigint>"))
    )
    return exploded_df.selectExpr(
        "_row", "_set", "_nulls & _set <> 0 AS _has_null", *digest_exprs
    )


def _bitmask_sql(conditions: Iterable[str]) -> str:
    return " + ".join(
        f"if({condition}, {1 << index}L, 0L)"
        for index, condition in enumerate(conditions)
    )


def _is_subset(subset: ColumnSet, whole: ColumnSet) -> bool:
    return subset & whole == subset


def _minimal_sets(column_sets: Iterable[ColumnSet]) -> list[ColumnSet]:
    """Return the sets that contain no other input set. Sorting by bitmask visits subsets before their supersets."""
    minimal: list[ColumnSet] = []
    for columns in sorted(column_sets):
        if not any(_is_subset(subset, columns) for subset in minimal):
            minimal.append(columns)
    return minimal
