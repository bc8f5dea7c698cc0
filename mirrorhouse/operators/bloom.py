"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) as a DataFrame, so it need not fit on one machine.

Each key hashes to one block, a row of eight 64-bit words, and sets one bit in each word. The build and probe sides
must have the same key types.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import any_of

MAY_MATCH = "_may_match"

# Two bytes per key, which gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
FEWEST_BLOCKS = 128

# The bit that a key sets in each word comes from six bits of its second hash.
_WORD_BITS = {
    f"_word{n}": f"shiftleft(1L, int(_second_hash >> {6 * n} & 63))" for n in range(8)
}


def blocks_for(key_count: int) -> int:
    """Return the number of blocks needed for a filter of ``key_count`` keys."""
    return max(math.ceil(key_count / KEYS_PER_BLOCK), FEWEST_BLOCKS)


def build(rows: DataFrame, keys: Sequence[Column | str], blocks: int) -> DataFrame:
    """Build a Bloom filter from the non-null keys of ``rows``. The result never has more than ``blocks`` rows."""
    word_aggs = [F.expr(f"bit_or({bit}) AS {word}") for word, bit in _WORD_BITS.items()]
    non_null_rows = rows.filter(~any_of([F.isnull(key) for key in keys]))
    return (
        _with_hash_columns(non_null_rows, keys, blocks)
        .groupBy("_block")
        .agg(*word_aggs)
    )


def check(
    rows: DataFrame, keys: Sequence[Column | str], bloom_filter: DataFrame, blocks: int
) -> DataFrame:
    """Add ``_may_match``, which is false only if the row's key is definitely not in the filter."""
    all_bits_set = " AND ".join(
        f"{word} & {bit} <> 0" for word, bit in _WORD_BITS.items()
    )
    probed = _with_hash_columns(rows, keys, blocks).join(bloom_filter, "_block", "left")
    return probed.select(
        *rows.columns, F.expr(f"({all_bits_set}) IS TRUE").alias(MAY_MATCH)
    )


def _with_hash_columns(
    rows: DataFrame, keys: Sequence[Column | str], blocks: int
) -> DataFrame:
    first_hash = F.xxhash64(*keys)
    return rows.withColumns(
        {
            "_block": F.pmod(first_hash, F.lit(blocks)),
            "_second_hash": F.xxhash64(first_hash),
        }
    )
