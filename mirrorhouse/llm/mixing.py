"""Resample sources to target token counts using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate ``r``, its expected number of copies. The rates minimize the relative entropy to a
rate of 1, ``sum(r log r - r + 1)``, subject to each source's token count ``sum(size * r)`` meeting its target and no
rate exceeding ``max_copies``. The convex dual has one Lagrange multiplier per source, its exponential *tilt*, and gives

    r = min(max_copies, exp(tilt * size))

The tilts are solved with Newton's method. Each iteration runs one Spark aggregation over the document size histogram
to compute the dual's gradient and curvature.

The rates are then rounded to integer copy counts by Pareto sampling (Rosén, 1997). A uniform draw assigns each document
a quantized rank, its *step*, which is lower the closer its rate is to the next integer. Documents whose step is below a
*rounding threshold* are rounded up. Each source has one threshold per length bucket, chosen to preserve its target. A
document's copy count therefore depends only on its key, its size and one broadcast row per source, so the documents
themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import lengths_to_offsets
from mirrorhouse.llm.tasks import (
    deterministic_uniform,
    ship_package,
    unique_column_name,
)
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources.storage import materialize

# One row per source is collected and broadcast, so inputs with more sources than this are rejected.
MOST_SOURCES = 200_000

MOST_ITERATIONS = 100
TOLERANCE = 1e-6

# Rounding thresholds are computed from one count per step and length bucket: at most 130,000 for a source of any size.
STEPS = 1024
CLASSES_PER_DOUBLING = 2

# At this tilt magnitude, the rate saturates at 0 or the cap even for a single-token document.
_STEEPEST_TILT = 800.0

Source = str | None

Targets = Mapping[Source, float] | Callable[[dict[Source, int]], Mapping[Source, float]]
"""Target tokens per source, or a function that computes them from source sizes (sorted by name, nulls last)."""


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate ``budget`` tokens by weight, redistributing any that a source cannot supply within ``max_copies``."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (name for name in sizes if weights.get(name, 0) > 0),
        key=lambda n: sizes[n] / weights[n],
    )
    remaining_weight = sum(weights[name] for name in weighted_sources)
    for name in weighted_sources:
        targets[name] = float(
            min(budget * weights[name] / remaining_weight, max_copies * sizes[name])
        )
        budget -= targets[name]
        remaining_weight -= weights[name]
    return targets


def balance_sources(
    docs_df: DataFrame,
    targets: Targets,
    max_copies: int = 2,
    by_length: bool = True,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Add or replace the per-row columns ``rate`` and ``copies`` and the per-source ``source_size`` and ``target``.

    Rates are adjusted most for the longest documents, since this affects the fewest documents. With
    ``by_length=False`` the entropy is weighted by tokens instead, which gives one rate per source and preserves its
    length distribution.

    ``copies`` is the rate rounded up or down, and is independent of row order and partitioning. Null is treated as its
    own source, and a missing target defaults to 0. An unreachable target gives every document ``max_copies``. A null
    or negative size is treated as 0. Such a row does not contribute to the targets, so it gets one copy unless its
    source's target is 0. Duplicate rows are all counted, and rows with the same source, key and size get the same
    number of copies. ``docs_df`` is read twice.
    """
    ship_package(docs_df.sparkSession)
    source_name = F.col(source).cast("string")
    token_count = _tokens(size)
    draw = deterministic_uniform(key, token_count)
    sizes_df = materialize(
        docs_df.select(
            source_name.alias("source"), token_count.alias("size"), draw.alias("draw")
        ),
        "sizes",
    )
    tilts_df = _solve_tilts(
        materialize(sizes_df.groupBy("source", "size").count(), "histogram"),
        targets,
        max_copies,
        by_length,
    )
    sources_df = materialize(
        tilts_df.join(
            _compute_rounding_thresholds(sizes_df, tilts_df, max_copies, by_length),
            "place",
            "left",
        ),
        "sources",
    )

    plan_col = unique_column_name(docs_df, "plan")
    source_plan = F.col(plan_col)
    tilted_rate = _sampling_rate(
        source_plan["tilt"] * (token_count if by_length else 1), max_copies
    )
    rate = F.when(token_count > 0, tilted_rate).otherwise(
        (source_plan["target"] > 0).cast("double")
    )
    extra_copy = F.when(
        _rounding_step(rate, draw)
        < F.get(source_plan["cuts"], _length_bucket(token_count)),
        1,
    ).otherwise(0)
    copies = (F.floor(rate) + extra_copy).cast("int")
    joined_df = docs_df.join(
        F.broadcast(sources_df.select(F.struct("*").alias(plan_col))),
        source_name.eqNullSafe(source_plan["name"]),
    )
    output_cols = {
        "source_size": source_plan["tokens"],
        "target": source_plan["target"],
        "rate": rate,
        "copies": copies,
    }
    return joined_df.withColumns(output_cols).drop(plan_col)


def explode_copies(balanced_df: DataFrame) -> DataFrame:
    """Repeat each row of the ``balance_sources`` output ``copies`` times."""
    copy_col = unique_column_name(balanced_df, "copy")
    return balanced_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(copy_col)


def choose_rounding_thresholds(
    token_counts: np.ndarray, bucket_targets: np.ndarray
) -> np.ndarray:
    """Choose a rounding threshold for each length bucket.

    ``token_counts`` holds the tokens per bucket and step, and ``bucket_targets`` holds the tokens each bucket should
    gain from rounding up. Buckets are ordered by increasing length. Each carries its rounding error into the next
    shorter bucket, so the shortest documents compensate for the longest. This rule is overridden only when the
    remaining buckets could not absorb the error.
    """
    cumulative_tokens = np.cumsum(np.pad(token_counts, [(0, 0), (1, 0)]), axis=1)
    shorter_capacity = lengths_to_offsets(cumulative_tokens[:, -1])
    shorter_targets = np.cumsum(bucket_targets) - bucket_targets
    thresholds = np.zeros(len(bucket_targets), np.int16)
    remaining_target = bucket_targets.sum()
    for bucket in np.flatnonzero(cumulative_tokens[:, -1])[::-1]:
        residuals = remaining_target - cumulative_tokens[bucket]
        uncorrectable_error = np.abs(
            residuals - np.clip(residuals, 0, shorter_capacity[bucket])
        )
        thresholds[bucket] = np.lexsort(
            (np.abs(residuals - shorter_targets[bucket]), uncorrectable_error)
        )[0]
        remaining_target = residuals[thresholds[bucket]]
    return thresholds


def _solve_tilts(
    histogram_df: DataFrame, targets: Targets, max_copies: int, by_length: bool
) -> DataFrame:
    """Solve for the tilts and return ``(place, name, tokens, target, tilt)`` per source.

    The dual's Hessian is diagonal because sources share no documents.
    """
    totals = _source_totals(histogram_df)
    names = list(totals)
    if callable(targets):
        targets = targets(dict(totals))
    max_tokens = max_copies * np.array(list(totals.values()), float)
    target_tokens = np.clip(
        np.array([targets.get(name, 0) for name in names], float), 0, max_tokens
    )
    tilts = np.select(
        [target_tokens == 0, target_tokens == max_tokens],
        [-_STEEPEST_TILT, _STEEPEST_TILT],
        0.0,
    )
    low = np.full(len(names), -_STEEPEST_TILT)
    high = np.full(len(names), math.log(max_copies))
    for _ in range(MOST_ITERATIONS):
        expected_tokens, curvature = _dual_terms(
            histogram_df, names, tilts, max_copies, by_length
        )
        is_unconverged = np.abs(
            expected_tokens - target_tokens
        ) > TOLERANCE * np.maximum(target_tokens, 1)
        if not is_unconverged.any():
            break
        low = np.where(expected_tokens < target_tokens, tilts, low)
        high = np.where(expected_tokens > target_tokens, tilts, high)
        newton_tilts = tilts - (expected_tokens - target_tokens) / np.maximum(
            curvature, TOLERANCE**2
        )
        # The rate cap makes the gradient non-smooth, so fall back to bisection if a Newton step leaves the bracket.
        tilts = np.select(
            [~is_unconverged, (low < newton_tilts) & (newton_tilts < high)],
            [tilts, newton_tilts],
            (low + high) / 2,
        )
    else:
        raise ArithmeticError(
            f"the rates have not converged after {MOST_ITERATIONS} iterations"
        )
    rows = [
        (source_idx, name, totals[name], float(targets.get(name, 0)), tilt)
        for source_idx, (name, tilt) in enumerate(
            zip(names, tilts.tolist(), strict=True)
        )
    ]
    return create_local_dataframe(
        histogram_df.sparkSession,
        rows,
        "place int, name string, tokens long, target double, tilt double",
    )


def _dual_terms(
    histogram_df: DataFrame,
    names: list[Source],
    tilts: np.ndarray,
    max_copies: int,
    by_length: bool,
) -> np.ndarray:
    """Return each source's expected token count under ``tilts`` and its derivative with respect to the tilt."""
    rows = list(zip(range(len(names)), names, tilts.tolist(), strict=True))
    tilts_df = create_local_dataframe(
        histogram_df.sparkSession, rows, "place int, name string, tilt double"
    )
    size_factor = F.col("size") if by_length else F.lit(1)
    exponent = F.col("tilt") * size_factor
    expected_tokens = (
        _sampling_rate(exponent, max_copies) * F.col("size") * F.col("count")
    )
    derivative = F.when(
        exponent <= math.log(max_copies), expected_tokens * size_factor
    ).otherwise(0.0)
    joined_df = histogram_df.join(
        F.broadcast(tilts_df), F.col("source").eqNullSafe(F.col("name"))
    )
    return (
        np.array(
            sorted(
                joined_df.groupBy("place")
                .agg(F.sum(expected_tokens), F.sum(derivative))
                .collect()
            )
        )
        .reshape(-1, 3)
        .T[1:]
    )


def _compute_rounding_thresholds(
    sizes_df: DataFrame, tilts_df: DataFrame, max_copies: int, by_length: bool
) -> DataFrame:
    """Return the rounding thresholds as ``(place, cuts)`` for each source that has a fractional rate."""
    size = F.col("size")
    rate = _sampling_rate(F.col("tilt") * (size if by_length else 1), max_copies)
    joined_df = sizes_df.filter(size > 0).join(
        F.broadcast(tilts_df), F.col("source").eqNullSafe(F.col("name"))
    )
    grouped = joined_df.groupBy(
        "place",
        _length_bucket(size).alias("length"),
        _rounding_step(rate, F.col("draw")).alias("step"),
    )
    # Decimal sums are order-independent, which keeps the thresholds deterministic across runs.
    fractional_tokens = F.sum((size * (rate % 1)).cast("decimal(25, 6)")).cast("double")
    counts_df = grouped.agg(
        F.sum(size).alias("tokens"), fractional_tokens.alias("owed")
    ).filter(F.col("step") < STEPS)
    return counts_df.groupBy("place").applyInArrow(
        _compute_source_thresholds, "place int, cuts array<smallint>"
    )


def _compute_source_thresholds(cells: pa.Table) -> pa.Table:
    buckets = cells["length"].to_numpy()
    steps = cells["step"].to_numpy()
    token_counts, fractional_tokens = (
        np.zeros((buckets.max() + 1, STEPS), dtype) for dtype in (np.int64, float)
    )
    token_counts[buckets, steps], fractional_tokens[buckets, steps] = (
        cells["tokens"].to_numpy(),
        cells["owed"].to_numpy(),
    )
    return pa.table(
        {
            "place": cells["place"][:1],
            "cuts": [
                choose_rounding_thresholds(token_counts, fractional_tokens.sum(axis=1))
            ],
        }
    )


def _rounding_step(rate: Column, draw: Column) -> Column:
    """Compute the quantized Pareto sampling rank.

    The result is below ``STEPS / 2`` with probability equal to the fractional part of ``rate``. An integer rate maps
    to ``STEPS``, so it is never rounded up.
    """
    down_weight = draw * (1 - rate % 1)
    up_weight = (1 - draw) * (rate % 1)
    return F.floor(down_weight / (down_weight + up_weight) * STEPS).cast("int")


def _length_bucket(token_count: Column) -> Column:
    return F.floor(F.log2(token_count) * CLASSES_PER_DOUBLING).cast("int")


def _sampling_rate(exponent: Column, max_copies: int) -> Column:
    return F.least(F.exp(exponent), F.lit(float(max_copies)))


def _tokens(size: str) -> Column:
    return F.greatest(F.col(size).cast("bigint"), F.lit(0))


def _source_totals(histogram_df: DataFrame) -> dict[Source, int]:
    """Return the total token count per source, sorted by name with nulls last."""
    totals_df = histogram_df.groupBy("source").agg(F.expr("sum(size * count)"))
    rows = (
        totals_df.orderBy(F.asc_nulls_last("source")).limit(MOST_SOURCES + 1).collect()
    )
    if len(rows) > MOST_SOURCES:
        raise ValueError(
            f"a mix can have at most {MOST_SOURCES} sources; group them first"
        )
    return dict(rows)
