"""Grade document toxicity with ordinal regression on bag-of-words features.

The features are hashed words and word stems, each weighted by the square root of its density in the whole text. This
normalizes for document length and gives varied abuse more weight than one repeated word. Spark computes each feature's
document frequency in the clean and toxic examples and selects those significantly associated with toxicity. Texts are
deduplicated first, or the ordinary words of a duplicated text would look significant. That leaves a sparse vector per
example, on which ``ordinal`` is fitted. Scoring broadcasts the model and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm import ordinal
from mirrorhouse.llm.arrays import (
    lengths_to_offsets,
    distinct,
    list_array,
    offsets_to_row_indices,
    ranges,
    run_starts,
    mix64,
)
from mirrorhouse.llm.near_duplicates import group_near_duplicates
from mirrorhouse.llm.ordinal import OrdinalModel, SparseRows
from mirrorhouse.llm.tasks import (
    map_texts,
    ship_package,
    text_slices,
    sanitize_text,
    with_struct_fields,
)
from mirrorhouse.llm.words import Words
from mirrorhouse.operators.grouping import skew_join, prefilter_by_keys
from mirrorhouse.sources.storage import materialize

STEM_LENGTHS = (5, 6, 7)

# Smoothing added to the word count in densities (per 100 words), so that one word cannot dominate a very short text.
EXTRA_WORDS = 30

# A feature is selected if it occurs in at least this many toxic examples and passes a G-test at p = 0.001.
MIN_TOXIC_EXAMPLES = 2
SIGNIFICANCE_THRESHOLD = 10.83

_SPARSE_VECTOR_SCHEMA = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected ``features`` and the regression fitted on them. Grade 0 means clean."""

    features: np.ndarray
    regression: OrdinalModel

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the expected grade, the median grade and the probability of a grade above 0 for each text."""
        probs = self.regression.probabilities(
            _feature_densities(texts, self.features)[1]
        )
        grades = self.regression.grades
        median = grades[(np.cumsum(probs, axis=1) >= 0.5).argmax(axis=1)].astype(
            np.int32
        )
        toxicity = np.clip(probs @ (grades > 0), 0, 1)
        return pa.StructArray.from_arrays(
            [probs @ grades, median, toxicity], ["severity", "grade", "toxicity"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    key: str = "doc_id",
    text: str = "text",
    split_into: int = 1,
    max_examples: int = 50_000,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a model on ``labels``, which map a ``key`` to an integer ``grade``: 0 for clean, higher for more toxic.

    Exact and near duplicates with the same grade count as one example. At most ``max_examples`` examples are used,
    sampled by hash. Binary labels can be refined: ``split_into`` divides the highest grade into that many quantile
    bins, using the scores of an initial fit.

    Labels with a null key or grade, and documents with a null text, are ignored. A key with several labels gets the
    highest. With fewer than two distinct grades, the model always predicts the only grade seen, or 0 if there is none.
    """
    ship_package(docs.sparkSession)
    texts = docs.filter(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), sanitize_text(text).alias("text")
    )
    max_grades = (
        labels.groupBy(F.col(key).alias("key"))
        .agg(F.max(F.col(grade).cast("int")).alias("grade"))
        .dropna()
    )
    texts = texts.withColumn("id", F.xxhash64("key", "text"))
    sample = _sample_examples(texts, materialize(max_grades, "grades"), max_examples)
    examples = _join_texts(sample, texts)

    clean_count, toxic_count = sample.agg(
        F.count_if(F.col("grade") <= 0), F.count_if(F.col("grade") > 0)
    ).first()
    features = _select_features(examples, clean_count, toxic_count)
    vector = map_texts(
        docs.sparkSession, partial(_vectorize, features), "text", _SPARSE_VECTOR_SCHEMA
    )
    vectors = examples.select("id", "grade", vector.alias("vector")).select(
        "id", "grade", "vector.*"
    )
    table = vectors.toArrow().sort_by("id")
    col_indices, values = (
        table[name].combine_chunks() for name in ("columns", "values")
    )
    row_indices = offsets_to_row_indices(
        lengths_to_offsets(col_indices.value_lengths().to_numpy())
    )
    matrix = SparseRows(
        row_indices,
        col_indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(table), len(features)),
    )

    grades = table["grade"].to_numpy()
    regression = ordinal.fit(matrix, grades, penalty)
    if split_into > 1 and len(regression.grades) > 1:
        regression = ordinal.fit(
            matrix,
            _split_highest_grade(grades, matrix.times(regression.weights), split_into),
            penalty,
        )
    return ToxicityModel(features, regression)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``severity`` (the expected grade), ``grade``, ``toxicity`` (a probability) and ``is_toxic``.

    A null or empty text is scored as having none of the model's features. Duplicate rows are kept and score the same.
    """
    scores = map_texts(
        docs.sparkSession,
        model.score,
        text,
        "severity double, grade int, toxicity double",
    )
    return with_struct_fields(docs, scores).withColumn(
        "is_toxic", F.col("toxicity") > threshold
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic, leaving all columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_toxicity(packed, model, "text", threshold)
        .filter(~F.col("is_toxic"))
        .select("row.*")
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample one text per grade from each near-duplicate group, as ``(id, grade, count)``.

    ``count`` is the number of rows with that exact ``id``. Near duplicates with different grades stay separate, since
    the few words that differ may be the toxic ones. The texts are prefiltered rather than shuffled to join the labels,
    so some unlabeled texts may be grouped too. They can link near duplicates but are never sampled.
    """
    candidates = prefilter_by_keys(texts, labels, ["key"])
    groups = (
        group_near_duplicates(candidates, key="id")
        .select("id", "component_id")
        .distinct()
    )
    row_counts = materialize(candidates.groupBy("key", "id").count(), "rows")
    members = skew_join(row_counts, labels, ["key"], "inner").join(groups, "id")
    representatives = members.groupBy("component_id", "grade").agg(
        F.min(F.struct("id", "count")).alias("first")
    )
    # Larger groups tend to have a smaller minimum id, so rehash it to sample all groups uniformly.
    sample = (
        representatives.select("first.id", "grade", "first.count")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    return materialize(sample, "sample")


def _join_texts(sample: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each sample row to exactly one text. Only texts with a duplicate ``(key, text)`` are shuffled."""
    examples = texts.join(F.broadcast(sample.filter("count = 1")), "id")
    duplicates = sample.filter("count > 1")
    if duplicates.isEmpty():
        return examples
    return examples.union(
        texts.join(F.broadcast(duplicates), "id").dropDuplicates(["id"])
    )


def _select_features(
    examples: DataFrame, clean_count: int, toxic_count: int
) -> np.ndarray:
    """Return the features that occur in a significantly larger fraction of toxic examples than of clean ones."""
    if not clean_count or not toxic_count:
        return np.zeros(0, np.int64)
    partial_counts = examples.select("text", "grade").mapInArrow(
        _count_features, "feature long, clean long, toxic long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean = F.least("clean", F.lit(clean_count))
    toxic = F.least("toxic", F.lit(toxic_count))
    clean_total = F.lit(clean_count)
    toxic_total = F.lit(toxic_count)
    alt_log_likelihood = _log_likelihood(clean, toxic) + _log_likelihood(
        clean_total - clean, toxic_total - toxic
    )
    scored = counts.withColumn(
        "evidence", 2 * (alt_log_likelihood - _log_likelihood(clean_total, toxic_total))
    )
    candidates = scored.filter(
        (toxic >= MIN_TOXIC_EXAMPLES) & (toxic * clean_count > clean * toxic_count)
    )
    significant = candidates.filter(F.col("evidence") >= SIGNIFICANCE_THRESHOLD)
    return np.sort(significant.select("feature").toArrow()["feature"].to_numpy())


def _log_likelihood(count_a: Column, count_b: Column) -> Column:
    """Return the log-likelihood of two counts under their observed proportions."""
    return sum(
        F.when(count > 0, count * F.log(count / (count_a + count_b))).otherwise(0.0)
        for count in (count_a, count_b)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        features, matrix = _feature_densities(examples["text"])
        is_toxic = examples["grade"].to_numpy()[matrix.rows] > 0
        clean, toxic = (
            np.bincount(matrix.columns[mask], minlength=len(features))
            for mask in (~is_toxic, is_toxic)
        )
        yield pa.record_batch({"feature": features, "clean": clean, "toxic": toxic})


def _vectorize(features: np.ndarray, texts: pa.Array) -> pa.Array:
    matrix = _feature_densities(texts, features)[1]
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    arrays = [
        list_array(matrix.columns.astype(np.int32), offsets),
        list_array(matrix.values.astype(np.float32), offsets),
    ]
    return pa.StructArray.from_arrays(arrays, ["columns", "values"])


def _feature_densities(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[np.ndarray, SparseRows]:
    """Return the features (by default, all that occur) and a sparse matrix of their densities, one row per text."""
    words = Words.of(texts)
    hashes, vocab_indices = _spell(words)
    if features is None:
        features = distinct(hashes)
    col_indices = np.searchsorted(features, hashes)
    is_selected = np.append(features, 0)[col_indices] == hashes
    features_per_entry = np.bincount(
        vocab_indices[is_selected], minlength=len(words.vocabulary)
    )
    features_per_word = features_per_entry[words.codes]
    occurrence_cols = col_indices[is_selected][
        ranges(lengths_to_offsets(features_per_entry)[words.codes], features_per_word)
    ]
    packed_coords = np.sort(
        np.repeat(offsets_to_row_indices(words.bounds), features_per_word) << 32
        | occurrence_cols
    )
    run_offsets = np.flatnonzero(run_starts(packed_coords))
    row_indices = packed_coords[run_offsets] >> 32
    counts = np.diff(run_offsets, append=len(packed_coords))
    densities = np.sqrt(
        100 * counts / (np.diff(words.bounds)[row_indices] + EXTRA_WORDS)
    )
    return features, SparseRows(
        row_indices,
        packed_coords[run_offsets] & 0xFFFFFFFF,
        densities,
        (len(texts), len(features)),
    )


def _spell(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of letters in the vocabulary and its stems. Also return their vocabulary indices, ascending."""
    code_points, vocab_indices = words.letters()
    positions = np.arange(len(code_points))
    run_start = np.maximum.accumulate(np.where(code_points == 0, positions, 0))
    lengths = positions - run_start
    cumulative_hashes = np.cumsum(mix64(code_points << 32 | lengths.astype(np.uint64)))
    prefix_hashes = (cumulative_hashes - cumulative_hashes[run_start]).view(np.int64)
    is_stem_end = np.isin(lengths, STEM_LENGTHS)
    is_word_end = (lengths > 0) & (np.roll(code_points, -1) == 0)
    end_positions, whole_word_flags = np.nonzero(
        np.column_stack([is_stem_end, is_word_end])
    )
    return prefix_hashes[end_positions] + whole_word_flags, vocab_indices[end_positions]


def _split_highest_grade(
    grades: np.ndarray, scores: np.ndarray, num_bins: int
) -> np.ndarray:
    is_highest = grades == grades.max()
    bin_edges = np.quantile(scores[is_highest], np.arange(1, num_bins) / num_bins)
    return grades + is_highest * np.searchsorted(bin_edges, scores)
