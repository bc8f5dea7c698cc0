"""Aggregations and joins that scale to large, skewed tables, even when one key has a third of the rows.

These operators never join two unaggregated inputs. One side is first reduced to one row per key, mostly map-side,
and serves as a lookup table. If it is below the session's broadcast threshold, Spark broadcasts it and the other
side is not shuffled. Otherwise the other side is shuffled with its hot keys salted. A Bloom filter first drops
unmatched rows, provided the join does not need them and the filter is worth its cost. In both cases the full rows
are scanned only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from mirrorhouse.functions.rows import has_null, columns_except
from mirrorhouse.operators import bloom
from mirrorhouse.session import broadcast_threshold, estimated_bytes, fits_broadcast

KEY_HASH = "_key_hash"

# The key limit caps the Bloom filter at one million blocks (64 MB). The filter is only worth building if the
# filtered side is at least LEAST_SIZE_RATIO times the size of the lookup side.
MOST_FILTERED_KEYS = 32_000_000
LEAST_SIZE_RATIO = 16

# Hot keys are detected from a sample of about PROBE_BYTES. Which keys are detected never affects the join result.
PROBE_BYTES = 4 << 20
SMALLEST_PROBE = 1e-5
LEAST_SIGHTINGS = 20

# A key is hot once it has a quarter of an average partition's rows. It is then split into salt buckets of that size.
SLICES_PER_PARTITION = 4


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the given ``aggregates``.

    Adding the key's hash to the grouping columns does not change the groups. It lets the sort compare an integer
    first, whereas zero-padded keys would all tie on their prefix.
    """
    hashed_df = rows.withColumn(KEY_HASH, F.hash(*keys))
    if not aggregates:
        return hashed_df.select(KEY_HASH, *keys).distinct().drop(KEY_HASH)
    return hashed_df.groupBy(KEY_HASH, *keys).agg(*aggregates).drop(KEY_HASH)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one or a few rows per key.

    The columns of ``rows`` come first in the result. ``how`` is left, inner, left_semi or left_anti. If neither side
    can be broadcast, this eagerly runs small jobs over the key columns to choose the plan.
    """
    if fits_broadcast(rows) or fits_broadcast(lookup_df):
        joined_df = rows.join(lookup_df, list(keys), how)
    else:
        candidates_df = (
            _bloom_prefilter(rows, lookup_df, keys)
            if how in ("inner", "left_semi")
            else rows
        )
        left_hash, right_hash = _salted_hashes(
            rows, _cast_keys_to_common_types(rows, lookup_df, keys)
        )
        salted_lookup_df = lookup_df.withColumn(KEY_HASH, right_hash)
        joined_df = candidates_df.withColumn(KEY_HASH, left_hash).join(
            salted_lookup_df, [KEY_HASH, *keys], how
        )
    return joined_df.select(
        *rows.columns, *columns_except(joined_df.columns, [*rows.columns, KEY_HASH])
    )


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.filter(~has_null(keys))


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``rows``, excluding keys with nulls, which never match in a join."""
    return reduce_by_key(drop_null_keys(rows, keys), keys)


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``others``."""
    return skew_join(rows, distinct_keys(others, keys), keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``others``, including all rows with a null in the key."""
    return skew_join(rows, distinct_keys(others, keys), keys, "left_anti")


def prefilter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows with null keys and, where possible without a shuffle, rows whose key is not in ``others``.

    All matching rows are kept, but unmatched rows may remain. Use this before an aggregation to reduce its shuffle.
    """
    rows = drop_null_keys(rows, keys)
    if fits_broadcast(rows):
        return rows
    lookup_keys_df = distinct_keys(others, keys)
    if fits_broadcast(lookup_keys_df):
        return rows.join(lookup_keys_df, list(keys), "left_semi")
    return _bloom_prefilter(rows, others.select(*keys), keys)


def with_may_match(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Flag ``rows`` using a Bloom filter of the keys in ``others``. Return None if a filter is not worth its cost."""
    if broadcast_threshold(rows) < 0 or estimated_bytes(
        rows
    ) < LEAST_SIZE_RATIO * estimated_bytes(others):
        return None
    key_count = others.count()
    if key_count > MOST_FILTERED_KEYS:
        return None
    num_blocks = bloom.blocks_for(key_count)
    cast_keys = _cast_keys_to_common_types(rows, others, keys)
    return bloom.check(
        rows,
        cast_keys,
        F.broadcast(bloom.build(others, cast_keys, num_blocks)),
        num_blocks,
    )


def _bloom_prefilter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    flagged_df = with_may_match(rows, others, keys)
    return (
        rows
        if flagged_df is None
        else flagged_df.filter(bloom.MAY_MATCH).drop(bloom.MAY_MATCH)
    )


def _cast_keys_to_common_types(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to types wide enough for both sides, so that equal values have equal hashes."""
    common_schema = left_df.select(*keys).union(right_df.select(*keys)).schema
    return [
        F.col(name).cast(field.dataType)
        for name, field in zip(keys, common_schema, strict=True)
    ]


def _salted_hashes(rows: DataFrame, keys: Sequence[Column]) -> tuple[Column, Column]:
    """Return an extra join key for ``rows`` and for the lookup side: the key's hash, plus a salt for hot keys.

    Lookup rows for a hot key are replicated once per salt bucket. A row's salt is derived from its values and input
    partition ID, so duplicate rows are spread out too and the salt is stable across task retries.
    """
    key_hash = F.hash(*keys).cast("bigint")
    salt_counts = _hot_key_salt_counts(rows.select(key_hash.alias(KEY_HASH)))
    if not salt_counts:
        return key_hash, key_hash
    is_hot = key_hash.isin(list(salt_counts))
    num_buckets = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<bigint>"),
        F.lit(list(salt_counts.values())),
    )[key_hash]
    hashable_columns = [
        field.name for field in rows.schema if _is_hashable(field.dataType)
    ]
    salt = F.when(
        is_hot, F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), num_buckets)
    ).otherwise(0)
    return key_hash + salt, F.explode(
        F.sequence(key_hash, key_hash + F.when(is_hot, num_buckets - 1).otherwise(0))
    )


def _is_hashable(data_type: DataType) -> bool:
    """Return whether Spark can hash this type. Maps and variants are unsupported at any nesting depth."""
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _hot_key_salt_counts(hashes_df: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets. There cannot be more hot keys than total buckets."""
    total_buckets = SLICES_PER_PARTITION * int(
        hashes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(
        max(PROBE_BYTES / max(estimated_bytes(hashes_df), 1), SMALLEST_PROBE), 1.0
    )
    max_tracked = min(max(10 * total_buckets, 10_000), 1_000_000)
    top_k = F.call_function(
        "approx_top_k",
        F.col(KEY_HASH),
        F.lit(min(total_buckets, max_tracked)),
        F.lit(max_tracked),
    )
    sample_size, top_hashes = (
        hashes_df.sample(fraction, seed=0).agg(F.count("*"), top_k).first()
    )
    min_count = max(sample_size / total_buckets, LEAST_SIGHTINGS)
    return {
        key_hash: math.ceil(total_buckets * count / sample_size)
        for key_hash, count in top_hashes
        if count >= min_count
    }
