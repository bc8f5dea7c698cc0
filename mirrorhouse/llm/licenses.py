"""Detect license notices anywhere in a document using only built-in Spark functions.

Each text is split into overlapping windows of word shingles, and each template into *pieces*: runs of shingles short
enough to fit entirely within some window at any position. Both are hashed into MinHash LSH bands, and a template is a
candidate for any window it shares a bucket with. The surrounding passage is then verified: it must contain enough of
the template's shingles, compared as words rather than hashes.

Windows and bands exist only within a single codegen loop that probes the broadcast templates, so only the candidate
passages are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm.license_templates import LicenseTemplate, common_templates
from mirrorhouse.session import create_local_dataframe

# Cap the total template length, since the broadcast index has one row per band and template word.
MOST_TEMPLATE_CHARACTERS = 200_000


@dataclass(frozen=True)
class ScanConfig:
    """License scan settings. ``window`` and ``piece`` are measured in shingles of ``shingle_words`` words.

    Each band has ``band_rows`` MinHash values. The band count is chosen so that a window containing a piece retrieves
    it with probability ``recall``. By default a piece is three words, so longer notices have several chances to match.
    """

    shingle_words: int = 2
    window: int = 4
    piece: int = 2
    band_rows: int = 2
    recall: float = 0.9999
    least_containment: float = 0.8

    def __post_init__(self) -> None:
        if not (
            0 < self.piece < self.window
            and 0 < self.recall < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                "needs positive lengths, a piece shorter than the window, and a recall between 0 and 1"
            )

    @property
    def stride(self) -> int:
        """The largest step between windows that keeps every piece fully inside some window."""
        return self.window - self.piece + 1

    @property
    def bands(self) -> int:
        """Bands needed for ``recall``, as a piece and its window have Jaccard similarity >= ``piece / window``."""
        return math.ceil(
            math.log(1 - self.recall)
            / math.log(1 - (self.piece / self.window) ** self.band_rows)
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    scan: ScanConfig = ScanConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, licenses, matches)`` per key: the sorted licenses detected and the best match for each.

    A match holds the ``license``, the template's ``containment`` score, and ``word``, its approximate zero-based start
    position. Case, punctuation and line breaks are ignored. A match is dropped if an overlapping match in the same
    family scores higher; ties are all kept. Null or empty texts have no licenses. Rows with the same key, including a
    null key, are aggregated together. Other columns are ignored.
    """
    templates_df = _prepare_templates(
        docs.sparkSession, common_templates() if templates is None else templates, scan
    )
    tokenized = docs.select(F.col(key).alias("key"), _tokenize(text).alias("words"))
    passages = _find_candidate_passages(tokenized, templates_df, scan).join(
        F.broadcast(templates_df.drop("words")), "template"
    )
    containment = F.size(
        F.array_intersect("shingles", _shingles(F.col("passage"), scan))
    ) / F.size("shingles")
    verified = passages.withColumn("containment", containment).filter(
        F.col("containment") >= scan.least_containment
    )

    match = F.struct("license", "containment", "word", "length", "family")
    best_matches = verified.groupBy("key", "license").agg(
        F.max_by(match, F.struct("containment", -F.col("word"), "template"))
    )
    all_keys = tokenized.select("key", F.lit(None), F.lit(None))
    grouped = (
        best_matches.union(all_keys).toDF("key", "license", "match").groupBy("key")
    )
    matches_by_key = grouped.agg(F.collect_list("match").alias("all"))

    def is_best_match(candidate: Column) -> Column:
        def outranks(other: Column) -> Column:
            overlaps = F.abs(other["word"] - candidate["word"]) < F.greatest(
                other["length"], candidate["length"]
            )
            return (
                overlaps
                & (other["family"] == candidate["family"])
                & (other["containment"] > candidate["containment"])
            )

        return ~F.exists("all", outranks)

    matches = F.array_sort(
        F.transform(
            F.filter("all", is_best_match), lambda m: m.dropFields("length", "family")
        )
    )
    return matches_by_key.select("key", matches["license"], matches).toDF(
        key, "licenses", "matches"
    )


def _find_candidate_passages(
    tokenized: DataFrame, templates_df: DataFrame, scan: ScanConfig
) -> DataFrame:
    """Return ``(key, template, word, passage)``: each candidate template's start position and the words it spans."""
    length = F.size("words")
    pieces = _hash_shingle_windows(
        templates_df.select("template", "words", length.alias("length")),
        scan.piece,
        1,
        "piece",
        scan,
    )
    index = pieces.select(
        "bucket",
        "template",
        "length",
        F.col("start").alias("offset"),
        *_numbered_names("piece", scan.piece),
    )
    windows = _hash_shingle_windows(tokenized, scan.window, scan.stride, "window", scan)

    # Most collisions come from a single shared shingle. Matching the piece exactly drops those and aligns the rest.
    window_cols = _numbered_names("window", scan.window)
    piece_cols = _numbered_names("piece", scan.piece)
    shifts = (
        F.when(F.struct(*window_cols[n : n + scan.piece]) == F.struct(*piece_cols), n)
        for n in range(scan.stride)
    )
    match_start = F.col("start") + F.coalesce(*shifts) - F.col("offset")
    aligned = (
        windows.join(F.broadcast(index), "bucket")
        .withColumn("word", match_start)
        .filter(F.col("word").isNotNull())
    )
    padding = F.ceil(F.col("length") * (1 - scan.least_containment)).cast("int") + 1
    passage = F.slice(
        "words",
        F.greatest(F.col("word") - padding, F.lit(0)) + 1,
        F.col("length") + 2 * padding,
    )
    clamped_start = F.greatest("word", F.lit(0))
    return aligned.select(
        "key", "template", clamped_start.alias("word"), passage.alias("passage")
    ).distinct()


def _hash_shingle_windows(
    tokenized: DataFrame, size: int, stride: int, name: str, scan: ScanConfig
) -> DataFrame:
    """Return one row per band and window of ``size`` shingles, with its ``start``, shingle hashes and ``bucket``."""
    last_start = F.greatest(
        F.size("words") - scan.shingle_words - scan.piece + 1, F.lit(0)
    )
    windows = tokenized.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    words = [
        F.get("words", F.col("start") + offset)
        for offset in range(size + scan.shingle_words - 1)
    ]
    shingles = {
        column: F.xxhash64(*words[n : n + scan.shingle_words])
        for n, column in enumerate(_numbered_names(name, size))
    }
    seeds = [F.xxhash64(F.lit(i)) for i in range(scan.bands * scan.band_rows)]
    bands = F.array(
        *(F.struct(*seeds[band :: scan.bands]) for band in range(scan.bands))
    )
    banded = windows.withColumns(shingles).select(
        "*", F.inline(bands).alias(*_numbered_names("seed", scan.band_rows))
    )
    minhashes = (
        F.least(
            *(
                F.xxhash64(F.col(shingle).bitwiseXOR(F.col(seed)))
                for shingle in shingles
            )
        )
        for seed in _numbered_names("seed", scan.band_rows)
    )
    return banded.withColumn("bucket", F.xxhash64(*minhashes))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], scan: ScanConfig
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MOST_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MOST_TEMPLATE_CHARACTERS} characters; shorten them"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_local_dataframe(
        spark, rows, "template int, license string, family string, text string"
    )
    tokenized = templates_df.withColumn("words", _tokenize("text")).withColumn(
        "length", F.size("words")
    )
    if short_template := tokenized.filter(
        F.col("length") < scan.shingle_words + scan.piece - 1
    ).first():
        raise ValueError(
            f"the template {short_template.text!r} is shorter than a piece"
        )
    return tokenized.withColumn("shingles", _shingles(F.col("words"), scan)).drop(
        "text"
    )


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _shingles(words: Column, scan: ScanConfig) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - scan.shingle_words + 1, F.lit(1))
    )
    shingles = F.transform(
        starts,
        lambda start: F.array_join(F.slice(words, start, scan.shingle_words), " "),
    )
    return F.array_distinct(shingles)


def _numbered_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]
