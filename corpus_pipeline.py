"""Convert raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory, whose labelled rows are used to train the models. Every stage except the last
returns the same columns as ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm import bpe, corpus, language, mixing, near_duplicates, toxicity
from mirrorhouse.llm.tasks import sanitize_text
from mirrorhouse.llm.words import word_count
from mirrorhouse.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than clean."""
    return toxicity.drop_toxic(docs, corpus.train_toxicity_model(spark, sf_dir))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not identified as a single known language, including those with null or empty text."""
    return language.filter_identified(docs, corpus.train_language_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Copies keep their ``doc_id``."""
    sized_df = docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row")
    )
    return mixing.explode_copies(corpus.mix(sized_df, "size")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids. The job fails if they do not decode back to the sanitized text."""
    encoded_df = bpe.round_trip(docs, corpus.vocabulary(spark))
    is_lossless = F.col("decoded") == sanitize_text("text").cast("binary")
    ids = F.when(is_lossless, F.col("ids")).otherwise(
        F.raise_error("token ids do not decode to their text")
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        ids.alias("ids"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output to shared storage."""
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
