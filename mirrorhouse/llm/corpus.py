"""The tables in a corpus directory, and the models and settings shared by the queries and the pipeline.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
* ``labels``: ``doc_id`` and ``toxic`` (0 or 1), for a subset of the documents.
* ``pages``: ``page_id``, ``url``, ``html``.
* ``embeddings``: ``vec_id``, ``embedding``.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm import mixing
from mirrorhouse.llm.bpe import Vocabulary
from mirrorhouse.llm.language import LanguageModel, fit_language_model
from mirrorhouse.llm.toxicity import ToxicityModel, fit_toxicity

# Source weights (round-robin in name order), total budget as a multiple of corpus size, and max copies per document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5
MAX_COPIES = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Only the driver needs access."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return (
        f"{base_dir}/{name}"
        if ":/" in base_dir
        else f"file://{os.path.abspath(base_dir)}/{name}"
    )


def vocabulary(spark: SparkSession, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary."""
    return Vocabulary.read(
        spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a clean/mild/severe toxicity classifier. The labels are binary, so the toxic class is split in two."""
    return fit_toxicity(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels"),
        "toxic",
        split_into=2,
    )


def is_held_out() -> Column:
    """Return true for the third of the documents held out to evaluate the language identification model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return fit_language_model(
        table(spark, data_dir, "documents").filter(~is_held_out())
    )


def mix(docs: DataFrame, size_col: str) -> DataFrame:
    """Apply ``mixing.balance_sources`` with targets derived from ``SOURCE_WEIGHTS``."""
    return mixing.balance_sources(
        docs, _compute_token_targets, MAX_COPIES, size=size_col
    )


def _compute_token_targets(
    sizes: dict[mixing.Source, int],
) -> dict[mixing.Source, float]:
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    return mixing.allocate_budget(
        sizes, weights, MIX_SIZE * sum(sizes.values()), MAX_COPIES
    )
