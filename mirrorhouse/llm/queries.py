"""Queries that apply each operator to a full table in a corpus directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm import bpe, corpus
from mirrorhouse.llm.language import identify_language
from mirrorhouse.llm.licenses import scan_licenses
from mirrorhouse.llm.main_text import extract_main_text
from mirrorhouse.llm.minhash import MinHash
from mirrorhouse.llm.near_duplicates import group_near_duplicates
from mirrorhouse.llm.token_store import DocumentEncoder, write_token_store
from mirrorhouse.llm.top_k import quantize, top_k
from mirrorhouse.llm.toxicity import score_toxicity
from mirrorhouse.llm.words import word_count
from mirrorhouse.session import work_folder
from mirrorhouse.sources.storage import materialize

END_OF_DOCUMENT = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes so that its source reaches its target share of the mix."""
    docs = corpus.table(spark, data_dir, "documents")
    mix = corpus.mix(
        materialize(
            docs.select("doc_id", "source", word_count("text").alias("size")), "sized"
        ),
        "size",
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected severity and whether it is toxic."""
    scored = score_toxicity(
        corpus.table(spark, data_dir, "documents"),
        corpus.train_toxicity_model(spark, data_dir),
    )
    return scored.select("doc_id", "is_toxic", "toxicity", "severity", "grade")


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back via the index, and return their offsets and checksums."""
    encoder = DocumentEncoder.read(
        spark,
        corpus.resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_OF_DOCUMENT,
    )
    store = write_token_store(
        corpus.table(spark, data_dir, "documents"),
        work_folder(spark, "tokens"),
        encoder,
    )
    return store.read(spark, packed_as="<u4").select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and the decoded bytes."""
    round_tripped = bpe.round_trip(
        corpus.table(spark, data_dir, "documents"),
        corpus.vocabulary(spark, tokenizer_dir),
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document mentions or grants, with the match positions."""
    return scan_licenses(corpus.table(spark, data_dir, "documents"))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, then predict the language of every document."""
    predictions = identify_language(
        corpus.table(spark, data_dir, "documents"),
        corpus.train_language_model(spark, data_dir),
    )
    return predictions.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on three-word shingles, and flag the one to keep per group."""
    return group_near_duplicates(
        corpus.table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(corpus.table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "repeated_words",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every 50th one, after quantizing to steps of 1/256."""
    vectors = corpus.table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
