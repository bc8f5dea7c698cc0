"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1/-1 bits. For each bit, a binary naive Bayes classifier over hashed character
n-grams separates the positive languages from the negative ones. A text is decoded to the codeword nearest its margins,
which tolerates some classifier errors. Distance is an exponential loss with each bit weighted by its accuracy on that
language (Escalera, Pujol and Radeva, 2010). If the runner-up is nearly as close, the text is ambiguous: too short,
mixed-language, or in an unseen script.

Training takes a bounded sample of distinct texts per language and aggregates it twice, for n-gram counts and for
per-bit accuracy. The sample, both aggregates and the model grow only with the number of languages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    offsets_to_row_indices,
    row_sums,
    mix64,
)
from mirrorhouse.llm.tasks import (
    deterministic_uniform,
    map_texts,
    ship_package,
    text_slices,
    sanitize_text,
    with_struct_fields,
)
from mirrorhouse.llm.words import Words
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources.storage import materialize

UNDETERMINED = "und"

MOST_LANGUAGES = 256
LONGEST_GRAM = 4
BUCKETS = 1 << 18

# Up to this many languages, use an exhaustive code (one bit per binary split). Above it, pick the best random code.
MOST_EXHAUSTIVE = 6
RANDOM_CODES = 100

# Weight of the mean n-gram distribution mixed into each language, which bounds the influence of any single n-gram.
SMOOTHING = 0.01

# Pseudo-count of neutral n-grams added when averaging a margin, so that very short texts stay near zero.
NEUTRAL_GRAMS = 10

# Inverse softmax temperature for converting distances to scores. The correct codeword is typically closer by about 1.3.
SHARPNESS = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``loss_weights`` have shape (languages, bits); ``classifiers`` has shape (bits, buckets)."""

    languages: list[str]
    code: np.ndarray
    classifiers: np.ndarray
    loss_weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin per text: roughly >= 1 for the positive class and <= -1 for the negative."""
        words = Words.of(texts)
        buckets, vocab_offsets = _hash_ngrams(words)
        margins = np.zeros((len(texts), len(self.classifiers)))
        for bit, weights in enumerate(self.classifiers):
            margins[:, bit] = row_sums(
                row_sums(weights[buckets], vocab_offsets)[words.codes], words.bounds
            )
        return margins / (
            row_sums(np.diff(vocab_offsets)[words.codes], words.bounds)[:, None]
            + NEUTRAL_GRAMS
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted loss per text and codeword. Margins are clipped so one wrong bit cannot dominate."""
        losses = np.exp(-np.clip(margins, -1, 1))
        return (
            losses @ (self.loss_weights * (self.code > 0)).T
            + 1 / losses @ (self.loss_weights * (self.code < 0)).T
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's predicted language, its softmax score, and its lead over the runner-up."""
        labels = pa.repeat(UNDETERMINED, len(texts))
        scores = np.zeros(len(texts))
        leads = np.zeros(len(texts))
        if self.languages:
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            exp_logits = np.exp(
                -SHARPNESS * self.distances(self.margins(texts)).round(9)
            )
            probs = np.sort(
                np.pad(
                    exp_logits / exp_logits.sum(axis=1, keepdims=True), [(0, 0), (1, 0)]
                ),
                axis=1,
            )
            labels = pc.if_else(
                has_letter,
                pa.array(self.languages).take(exp_logits.argmax(axis=1)),
                labels,
            )
            scores = has_letter * probs[:, -1]
            leads = has_letter * (probs[:, -1] - probs[:, -2])
        return pa.StructArray.from_arrays(
            [labels, scores, leads], ["lang_pred", "score", "lead"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    texts_per_language: int = 5000,
) -> LanguageModel:
    """Train on about ``texts_per_language`` full texts per language, or on all of them if a language has fewer.

    Texts are sampled by hash and deduplicated. Rows with a null label or no letters in their text are ignored. If no
    rows remain, the model predicts ``und`` for every text.
    """
    ship_package(labelled_docs.sparkSession)
    rows = labelled_docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    examples = _sample_examples(
        rows.filter(F.col("lang").isNotNull()), texts_per_language
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket long, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), BUCKETS), np.float32)
    rows = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[rows, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    code = build_output_code(len(languages))
    model = LanguageModel(
        languages, code, _fit_classifiers(counts, code), np.ones(code.shape)
    )
    return (
        replace(model, loss_weights=_compute_loss_weights(examples, model))
        if code.size
        else model
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_lead: float = 0.2
) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (0 to 1), ``lead`` (over the runner-up) and ``ambiguous``.

    Null texts and texts without letters are labelled ``und``, scored 0 and flagged as ambiguous. Ties are broken by
    language name. Predictions depend only on the text, so duplicate rows get the same result. Requires no shuffle.
    """
    prediction = map_texts(
        docs.sparkSession,
        model.identify,
        text,
        "lang_pred string, score double, lead double",
    )
    return with_struct_fields(docs, prediction).withColumn(
        "ambiguous", F.col("lead") <= min_lead
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_lead: float = 0.2
) -> DataFrame:
    """Return the rows whose language is unambiguous, with all columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        identify_language(rows, model, "text", min_lead)
        .filter(~F.col("ambiguous"))
        .select("row.*")
    )


def build_output_code(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword for each language. Any two codewords differ in about half of their bits."""
    if num_languages <= MOST_EXHAUSTIVE:
        split_masks = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (split_masks >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.resize([1, -1], (num_languages, 1)), math.ceil(10 * math.log2(num_languages))
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODES))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _sample_examples(rows: DataFrame, texts_per_language: int) -> DataFrame:
    """Take a sample stratified by language. Fractions use distinct counts so duplicates cannot displace other texts."""
    fractions = (
        rows.groupBy("lang")
        .agg(texts_per_language / F.approx_count_distinct("text"))
        .take(MOST_LANGUAGES + 1)
    )
    if len(fractions) > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
    candidates = rows.join(
        F.broadcast(
            create_local_dataframe(
                rows.sparkSession, fractions, "lang string, share double"
            )
        ),
        "lang",
    )
    return materialize(
        candidates.filter(deterministic_uniform("text") < F.col("share"))
        .drop("share")
        .distinct(),
        "examples",
    )


def _fit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit per-bit n-gram log-likelihood ratios, scaled so the languages nearest the boundary score +1 and -1."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    classifiers = np.zeros((code.shape[1], BUCKETS), np.float32)
    is_seen = counts.any(axis=0)
    seen_freqs = frequencies[:, is_seen]
    for classifier, is_positive in zip(classifiers, code.T > 0, strict=True):
        floor = SMOOTHING * seen_freqs.mean(axis=0)
        log_ratios = np.log(
            (seen_freqs[is_positive].mean(axis=0) + floor)
            / (seen_freqs[~is_positive].mean(axis=0) + floor)
        )
        mean_scores = seen_freqs @ log_ratios
        min_pos = mean_scores[is_positive].min()
        max_neg = mean_scores[~is_positive].max()
        classifier[is_seen] = (log_ratios - (min_pos + max_neg) / 2) / max(
            (min_pos - max_neg) / 2, SMOOTHING
        )
    return classifiers


def _compute_loss_weights(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit's accuracy on each language, normalized to sum to 1 per language."""
    signs = map_texts(
        examples.sparkSession, partial(_predict_signs, model), "text", "array<tinyint>"
    )
    predictions = examples.filter(F.col("lang").isin(model.languages)).select(
        "lang", signs.alias("signs")
    )
    mean_signs = (
        predictions.select("lang", F.posexplode("signs").alias("bit", "sign"))
        .groupBy("lang", "bit")
        .agg(F.avg("sign"))
    )
    accuracy = (
        1
        + model.code
        * np.reshape(
            [mean for *_, mean in sorted(mean_signs.collect())], model.code.shape
        )
    ) / 2
    return (accuracy + SMOOTHING) / (accuracy + SMOOTHING).sum(axis=1, keepdims=True)


def _predict_signs(model: LanguageModel, texts: pa.Array) -> pa.Array:
    signs = np.sign(model.margins(texts)).astype(np.int8)
    return list_array(signs.ravel(), np.arange(len(texts) + 1) * signs.shape[1])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = defaultdict(lambda: np.zeros(BUCKETS))
        for examples in map(batch.__getitem__, text_slices(batch["text"])):
            words = Words.of(examples["text"])
            languages = examples["lang"].dictionary_encode()
            buckets, vocab_offsets = _hash_ngrams(words)
            word_languages = languages.indices.to_numpy()[
                offsets_to_row_indices(words.bounds)
            ]
            for language_id, language in enumerate(languages.dictionary.to_pylist()):
                word_counts = np.bincount(
                    words.codes[word_languages == language_id],
                    minlength=len(words.vocabulary),
                )
                totals[language] += np.bincount(
                    buckets, np.repeat(word_counts, np.diff(vocab_offsets)), BUCKETS
                )
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "count": counts[seen],
                }
            )


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams in the vocabulary, and the offsets that delimit each entry's n-grams.

    An n-gram stays within one run of letters, and may include the word boundary on either side.
    """
    code_points, vocab_ids = words.letters()
    is_letter = code_points > 0
    hashes = [mix64(code_points)]
    ngram_masks = [is_letter]
    can_extend = is_letter | np.roll(is_letter, -1)
    for offset in range(1, LONGEST_GRAM):
        hashes.append(mix64(hashes[-1] ^ np.roll(code_points, -offset)))
        ngram_masks.append(can_extend)
        can_extend = can_extend & np.roll(is_letter, -offset)
    buckets = np.column_stack(
        [(column & np.uint64(BUCKETS - 1)).astype(np.int32) for column in hashes]
    )
    word_starts = np.searchsorted(vocab_ids, np.arange(len(words.vocabulary) + 1))
    return (
        buckets[np.column_stack(ngram_masks)].astype(np.int64),
        lengths_to_offsets(np.sum(ngram_masks, axis=0))[word_starts],
    )
