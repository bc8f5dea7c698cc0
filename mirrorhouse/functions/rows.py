"""Predicates and hashes over multiple columns of a row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a Spark SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(columns: Iterable[str], excluded: Sequence[str]) -> list[str]:
    """Return ``columns`` without ``excluded``, preserving order, e.g. to get a table's non-key columns."""
    return [name for name in columns if name not in excluded]


def has_null(columns: Sequence[str]) -> Column:
    """Return true if any of the columns is null. A join key containing a null never matches, even with itself."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def is_true(condition: Column | str) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR as a balanced tree. A chain of hundreds would overflow Spark's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def non_null_fields_differ(
    old: Column | Mapping[str, Column], new: Column, fields: Sequence[str]
) -> Column:
    """Return true if two rows differ in a field that is non-null in both, like a MERGE condition using ``<>``."""
    return is_true(any_of([old[name] != new[name] for name in fields]))


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    hash_inputs = [f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns]
    return F.expr(f"xxhash64({', '.join([str(seed), *hash_inputs])})")


def exact_sum(amount: Column, scale: int) -> Column:
    """Sum a decimal column at maximum precision, returning 0 if there are no non-null values."""
    decimal_type = f"decimal(38,{scale})"
    return F.coalesce(F.sum(amount.cast(decimal_type)), F.lit(0).cast(decimal_type))
