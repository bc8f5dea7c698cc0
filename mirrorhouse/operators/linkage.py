"""Link warehouse rows with null, corrupted or changed keys to their source rows.

The match score of two rows is the total weight of the columns that are equal after normalizing common transfer
corruption. To avoid pairwise comparison, every column set that reaches the threshold is hashed into a signature.
Source rows are aggregated by signature, and each unmatched row uses the highest-scoring signature it shares with
the source. This finds the exact best match regardless of how many source rows are similar.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from mirrorhouse.functions.rows import has_null
from mirrorhouse.operators.grouping import skew_join, reduce_by_key, semi_join
from mirrorhouse.operators.merge import get_inserted_rows

# The number of signatures doubles with each compared column.
MAX_COLUMNS = 10

# Indices of compared columns, in descending order of weight.
ColumnSet = tuple[int, ...]


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return distinct ``target`` rows whose key is missing from ``source``, with their count in ``copies``."""
    unmatched = skew_join(target, source.select(*keys), keys, "left_anti")
    return reduce_by_key(unmatched, target.columns, F.count("*").alias("copies"))


def link_unmatched_rows(
    source: DataFrame,
    unmatched: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, int],
    threshold: int,
) -> DataFrame:
    """Link each row of ``unmatched`` to its most likely source row. ``unmatched`` is read multiple times.

    ``status`` is linked if a single source row has the highest score and reaches ``threshold``, ambiguous if
    several tie, and unmatched otherwise. Linked rows get the source key in ``source_*`` columns and a
    ``key_defect`` of null_key, damaged_key (equal after normalization) or changed_key. ``agreement`` is the
    best score as a fraction of the total weight.
    """
    columns = sorted(weights, key=weights.get, reverse=True)
    scores = _score_qualifying_sets([weights[name] for name in columns], threshold)
    hashed_unmatched = _with_column_hashes(unmatched, columns)
    hashed_source = _with_column_hashes(source, columns).select(
        F.struct(*keys).alias("_origin"), "_traits"
    )
    best_matches = _find_best_matches(
        hashed_unmatched.select("_traits"), hashed_source, scores
    )

    is_linked = F.col("_least") == F.col("_greatest")
    matched_key = F.when(is_linked, F.col("_least"))
    key_fields = [unmatched.schema[name] for name in keys]
    target_key = F.struct(
        *(_normalize_value(F.col(field.name), field.dataType) for field in key_fields)
    )
    source_key = F.struct(
        *(
            _normalize_value(matched_key[field.name], field.dataType)
            for field in key_fields
        )
    )
    defect = (
        F.when(has_null(keys), "null_key")
        .when(target_key == source_key, "damaged_key")
        .otherwise("changed_key")
    )
    return skew_join(hashed_unmatched, best_matches, ["_traits"]).select(
        *unmatched.columns,
        F.when(is_linked, "linked")
        .when(~is_linked, "ambiguous")
        .otherwise("unmatched")
        .alias("status"),
        *(matched_key[name].alias(f"source_{name}") for name in keys),
        F.when(is_linked, defect).alias("key_defect"),
        (F.col("_score") / sum(weights.values())).alias("agreement"),
    )


def restore_keys(target: DataFrame, links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restore the source keys of linked rows in ``target``, leaving unlinked rows unchanged.

    No duplicate keys are introduced. If several rows link to the same key, only the best match is kept. If the
    table already has a row with that key, all of them are dropped.
    """
    linked = links.filter("status = 'linked'")
    row_struct = F.struct(*target.columns).alias("_row")
    unlinked = skew_join(
        target.select(row_struct), linked.select(row_struct), ["_row"], "left_anti"
    )
    rekeyed = linked.withColumns({name: F.col(f"source_{name}") for name in keys})
    best_matches = reduce_by_key(
        rekeyed, keys, F.max(F.struct("agreement", row_struct))["_row"].alias("_row")
    )
    restored = get_inserted_rows(target, best_matches.select("_row.*"), keys)
    return unlinked.select("_row.*").union(restored.select(*target.columns))


def _score_qualifying_sets(
    weights: Sequence[int], threshold: int
) -> dict[ColumnSet, int]:
    if len(weights) > MAX_COLUMNS or sum(weights) < threshold:
        raise ValueError(
            f"compare at most {MAX_COLUMNS} columns whose weights can reach the threshold"
        )
    column_sets = (
        indices
        for size in range(len(weights))
        for indices in combinations(range(len(weights)), size + 1)
    )
    scores = {
        indices: sum(weights[index] for index in indices) for indices in column_sets
    }
    return {indices: score for indices, score in scores.items() if score >= threshold}


def _find_best_matches(
    unmatched: DataFrame, source: DataFrame, scores: Mapping[ColumnSet, int]
) -> DataFrame:
    """Return the top ``_score`` per unmatched ``_traits``, with its ``_least`` and ``_greatest`` source keys."""
    # Use each set's two highest-weighted columns as a blocking key: a match must share them, and most rows do not.
    blocking_sets = dict.fromkeys((indices[:2] for indices in scores), 0)
    block_matches = semi_join(
        _explode_signatures(source, blocking_sets),
        _explode_signatures(unmatched, blocking_sets),
        ["_signature"],
    )
    candidates = block_matches.select("_origin", "_traits").distinct()
    key_bounds = reduce_by_key(
        _explode_signatures(candidates, scores),
        ["_signature"],
        F.min("_origin").alias("_least"),
        F.max("_origin").alias("_greatest"),
    )
    # Avoid broadcasting either side: Spark's size estimates ignore the rows added by exploding signatures.
    return reduce_by_key(
        skew_join(
            _explode_signatures(unmatched, scores),
            key_bounds.hint("merge"),
            ["_signature"],
            "inner",
        ),
        ["_traits"],
        F.max("_score").alias("_score"),
        F.min(F.struct(-F.col("_score"), "_least"))["_least"].alias("_least"),
        F.max(F.struct("_score", "_greatest"))["_greatest"].alias("_greatest"),
    )


def _with_column_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_traits``, an array with the hash of each column's normalized value, or null if that value is null."""
    values = [
        _normalize_value(F.col(name), df.schema[name].dataType) for name in columns
    ]
    return df.withColumn(
        "_traits",
        F.array(*(F.when(value.isNotNull(), F.xxhash64(value)) for value in values)),
    )


def _explode_signatures(df: DataFrame, scores: Mapping[ColumnSet, int]) -> DataFrame:
    """Explode each row into one row per column set without nulls, adding the set's ``_signature`` and ``_score``."""
    sets_sql = ", ".join(
        f"struct({sum(1 << index for index in indices)}, {score})"
        for indices, score in scores.items()
    )
    num_columns = max(max(indices) for indices in scores) + 1
    masked_hashes = {
        f"_trait{n}": F.expr(f"if(bit_get(_set, {n}) = 1, _traits[{n}], 0)")
        for n in range(num_columns)
    }
    return (
        df.selectExpr("*", f"inline(array({sets_sql})) AS (_set, _score)")
        .withColumns(masked_hashes)
        .filter(~has_null(list(masked_hashes)))
        .select(
            *df.columns,
            "_score",
            F.xxhash64("_set", *masked_hashes).alias("_signature"),
        )
    )


def _normalize_value(value: Column, data_type: DataType) -> Column:
    """Normalize what transfers can alter in strings: case, outer spaces, leading zeros and non-ASCII characters."""
    if not isinstance(data_type, StringType):
        return value
    lower_ascii = F.lower(F.regexp_replace(value, r"\P{ASCII}", "?"))
    return F.nullif(F.ltrim(F.trim(lower_ascii), F.lit("0")), F.lit(""))
