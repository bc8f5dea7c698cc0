"""Group near-duplicate documents with b-bit MinHash, and keep one document per group.

1. Sketch each text once. Texts with equal shingle sets collapse into one node, so exact duplicates add no extra work.
2. Nodes that share an LSH band are candidates. Their packed signatures are compared by popcount, and those with an
   estimated similarity near or above the threshold are connected into *candidate components*.
3. Only the texts in a candidate component are re-read and shuffled, to verify the edges on full shingle sets.

Bucket and component sizes are not capped, and pairs are never materialized: see ``graphs.connect_within_groups``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.graphs import connect_within_groups, connected_components
from mirrorhouse.llm.minhash import SKETCH_SCHEMA, MinHash, ShingleSets
from mirrorhouse.llm.tasks import map_texts, sanitize_text
from mirrorhouse.operators.bloom import MAY_MATCH
from mirrorhouse.operators.grouping import skew_join, with_may_match
from mirrorhouse.session import fits_broadcast
from mirrorhouse.sources.storage import materialize

BLOCK_SIZE = 2048

# Each text counts as one member toward the block size, plus one more per this many shingles.
SHINGLES_PER_MEMBER = 256

# Keys may not be unique, so rows are identified by key and text hash. Null keys map to the largest bigint.
_ROW_ID_COLUMNS = ["id", "text_hash"]
_NULL_KEY_SENTINEL = 2**63 - 1


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(key, n_shingles, component_id, kept)`` for each row. The key must be an integer column.

    ``component_id`` is the smallest key in the row's connected component of similar texts, and ``kept`` is true if that
    is the row's own key. Texts that are null or have no words match nothing. Null keys sort last. Rows with duplicate
    keys are each grouped by their own text. Other columns are ignored. ``block_size`` bounds task memory and does not
    affect the result.
    """
    doc_id, component_id = (
        F.nullif(F.col(name), F.lit(_NULL_KEY_SENTINEL)) for name in ("id", "smallest")
    )
    groups = _assign_groups(docs, minhash, key, text, block_size)
    return groups.select(
        doc_id.alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        F.expr("id = smallest AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep the row with the smallest key in each group, with all columns unchanged. On a tie, only one row is kept.

    The input is anti-joined against an exclusion list of dropped or repeated rows. No input rows are shuffled if that
    list can be broadcast. If only its Bloom filter can, little more than the excluded rows are shuffled; otherwise all
    rows are shuffled once. Any rows with the same key and text are deduplicated in an extra pass.
    """
    groups = _assign_groups(docs, minhash, key, text, block_size)
    canonical = (
        groups.filter("id = smallest")
        .groupBy("id", "root")
        .agg(F.min("text_hash").alias("text_hash"))
    )
    flagged = (
        groups.groupBy(*_ROW_ID_COLUMNS)
        .count()
        .join(
            canonical.select(*_ROW_ID_COLUMNS, F.lit(True).alias("stays")),
            _ROW_ID_COLUMNS,
            "left",
        )
    )
    exclusions = materialize(
        flagged.filter("stays IS NULL OR count > 1").drop("count"), "surplus"
    )
    keyed_docs = docs.select(*_row_identity(key, text), F.struct("*").alias("row"))
    deduplicated = _bloom_anti_join(keyed_docs, exclusions)
    repeated_ids = exclusions.filter("stays")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            skew_join(
                keyed_docs, repeated_ids, _ROW_ID_COLUMNS, "left_semi"
            ).dropDuplicates(_ROW_ID_COLUMNS)
        )
    return deduplicated.select("row.*")


def _bloom_anti_join(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``df`` with ``exclusions``. Bloom filter negatives bypass the join, at the cost of a second scan."""
    probed = (
        None
        if fits_broadcast(exclusions)
        else with_may_match(df, exclusions, _ROW_ID_COLUMNS)
    )
    if probed is None:
        return skew_join(df, exclusions, _ROW_ID_COLUMNS, "left_anti")
    may_match = F.col(MAY_MATCH).eqNullSafe(True)
    unmatched, candidates = (
        probed.filter(condition).select(df.columns)
        for condition in (~may_match, may_match)
    )
    return unmatched.union(
        skew_join(candidates, exclusions, _ROW_ID_COLUMNS, "left_anti")
    )


def _assign_groups(
    docs: DataFrame, minhash: MinHash, key: str, text: str, block_size: int
) -> DataFrame:
    """Return ``(id, text_hash, n_shingles, root, smallest)`` per row. ``root`` is its group ID, if it has any words."""
    texts = docs.select(*_row_identity(key, text), sanitize_text(text).alias("text"))
    sketched = texts.select(
        *_ROW_ID_COLUMNS,
        map_texts(docs.sparkSession, minhash.sketch, "text", SKETCH_SCHEMA).alias(
            "sketch"
        ),
    )
    with_node_ids = sketched.select(
        *_ROW_ID_COLUMNS, "sketch.*", F.monotonically_increasing_id().alias("node")
    )
    sketches = materialize(with_node_ids, "sketches")

    by_shingle_set = sketches.filter("n_shingles > 0").groupBy("set_hash")
    sketch_aggs = [F.any_value(name).alias(name) for name in ("bands", "signature")]
    nodes = materialize(
        by_shingle_set.agg(
            F.min("node").alias("node"), F.min("id").alias("smallest"), *sketch_aggs
        ),
        "nodes",
    )
    candidates = materialize(_find_candidates(nodes), "candidates")
    candidate_components = connected_components(
        connect_within_groups(
            candidates, partial(_make_signature_matcher, minhash), block_size
        )
    )
    candidate_texts = materialize(
        _join_texts(candidate_components, candidates, sketches, texts), "neighbours"
    )
    components = connected_components(
        connect_within_groups(
            candidate_texts, partial(_make_exact_matcher, minhash), block_size
        )
    )

    shingle_sets = nodes.select("set_hash", "node", "smallest")
    linked_sets = materialize(shingle_sets.join(components, "node"), "linked-sets")
    min_keys = linked_sets.groupBy("root").agg(F.min("smallest").alias("smallest"))
    grouped_sets = skew_join(
        linked_sets.select("set_hash", "root"), min_keys, ["root"], "inner"
    )
    singletons = shingle_sets.join(components, "node", "left_anti").select(
        "set_hash", F.col("node").alias("root"), "smallest"
    )
    assignments = materialize(grouped_sets.union(singletons), "verdicts")
    assigned_rows = skew_join(
        sketches.select(*_ROW_ID_COLUMNS, "n_shingles", "set_hash"),
        assignments,
        ["set_hash"],
    )
    return assigned_rows.withColumn("smallest", F.coalesce("smallest", "id"))


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the members of all LSH buckets with multiple nodes, deduplicating buckets with identical members.

    A node's ``centrality`` is the sum of its bucket sizes, which is highest for the original among its near duplicates.
    """
    node_bands = nodes.select("node", F.explode("bands").alias("group"))
    buckets = node_bands.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    memberships = skew_join(
        node_bands,
        materialize(distinct_buckets.drop("members"), "buckets"),
        ["group"],
        "inner",
    )
    per_node = memberships.groupBy("node").agg(
        F.collect_list("group").alias("groups"), F.sum("size").alias("centrality")
    )
    with_signatures = per_node.join(
        nodes.select("node", "signature", F.lit(1).alias("weight")), "node"
    )
    return with_signatures.select(
        F.explode("groups").alias("group"), "node", "weight", "centrality", "signature"
    )


def _join_texts(
    components: DataFrame, candidates: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    weight = (1 + F.col("n_shingles") / SHINGLES_PER_MEMBER).alias("weight")
    with_centrality = components.join(
        candidates.select("node", "centrality").distinct(), "node"
    )
    members = materialize(
        with_centrality.join(
            sketches.select("node", *_ROW_ID_COLUMNS, "signature", weight), "node"
        ),
        "wanted",
    )
    member_texts = skew_join(texts, members, _ROW_ID_COLUMNS, "inner").dropDuplicates(
        ["node"]
    )
    return member_texts.select(
        F.col("root").alias("group"),
        "node",
        "weight",
        "centrality",
        "signature",
        "text",
    )


def _make_signature_matcher(
    minhash: MinHash, block: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures = minhash.unpack(block["signature"])
    return lambda index, candidates: candidates[
        minhash.estimate(signatures[index], signatures[candidates])
        >= minhash.least_estimate
    ]


def _make_exact_matcher(
    minhash: MinHash, block: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    match_signatures = _make_signature_matcher(minhash, block)
    shingle_sets = ShingleSets(
        minhash.shingle_sets(block["text"].combine_chunks()), minhash.threshold
    )

    def verify_candidates(index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = match_signatures(index, candidates)
        return candidates[shingle_sets.are_similar(index, candidates)]

    return verify_candidates


def _row_identity(key: str, text: str) -> list[Column]:
    return [
        F.coalesce(F.col(key).cast("bigint"), F.lit(_NULL_KEY_SENTINEL)).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    ]
