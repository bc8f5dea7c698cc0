"""Fingerprint documents with Merkle trees to test for equality and locate edits between versions.

The root hashes a text's sections, each section hashes its paragraphs, and each paragraph hashes its sentences. The
leaves cover every character, including whitespace, so two roots are equal if and only if the texts are. A paragraph
ends with a run of line breaks. A section ends at a blank line or at a boundary determined by a paragraph's hash
(content-defined chunking), so inserting a paragraph does not shift the boundaries of other sections. All operations
are row-wise and require no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    list_array,
    offsets_to_row_indices,
    to_list,
)
from mirrorhouse.llm.tasks import map_texts, ship_package

LEVELS = ("sections", "paragraphs", "sentences")

# Average section length for a text without blank lines.
PARAGRAPHS_PER_SECTION = 8

# Each node stores 64 bits of its SHA-256 and its end offset in code points. It starts where the previous node ends.
TREE_SCHEMA = "root string, " + ", ".join(
    f"{level} array<struct<hash: bigint, end: int>>" for level in LEVELS
)

_SPANS_TYPE = "array<struct<start: int, end: int>>"
DIFF_SCHEMA = (
    f"equal boolean, likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
)

_DIGEST_BYTES = 32
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))

Span = tuple[int, int]
Level = tuple[list[int], list[int]]


def fingerprint(
    docs_df: DataFrame, text: Column | str = "text", tree: str = "tree"
) -> DataFrame:
    """Add or replace the ``tree`` column with the text's Merkle tree (``TREE_SCHEMA``).

    The tree's ``root`` is the hex fingerprint of the whole text. A null text is treated as empty and has a root but no
    nodes. Duplicate rows are preserved and get identical trees.
    """
    return docs_df.withColumn(
        tree, map_texts(docs_df.sparkSession, build_trees, text, TREE_SCHEMA)
    )


def compare(
    docs_df: DataFrame, old: str, new: str, diff_col: str = "difference"
) -> DataFrame:
    """Add or replace ``diff_col`` with the diff (``DIFF_SCHEMA``) of two tree columns. The texts are not required.

    ``removed`` lists spans found only in the old text, and ``added`` lists spans found only in the new text, as
    zero-based, half-open code point ranges. Text that has only moved appears in neither. ``likeness`` is the fraction
    of both texts outside these spans, or 1 if both are empty. A null tree (e.g. from an outer join) is treated as the
    tree of an empty text.
    """
    ship_package(docs_df.sparkSession)
    return docs_df.withColumn(
        diff_col, F.arrow_udf(compare_trees, DIFF_SCHEMA)(old, new)
    )


def build_trees(texts: pa.Array) -> pa.Array:
    """Build a Merkle tree for each text, processing the whole batch one level at a time."""
    content, text_offsets = to_bytes_and_offsets(texts)
    is_line_break = (content == ord("\n")) | (content == ord("\r"))
    paragraph_offsets = np.union1d(
        text_offsets, np.flatnonzero(is_line_break[:-1] & ~is_line_break[1:]) + 1
    )
    sentence_ends = (
        np.flatnonzero(_IS_SENTENCE_END[content[:-1]] & (content[1:] == ord(" "))) + 1
    )
    sentence_offsets = np.union1d(
        paragraph_offsets, np.setdiff1d(sentence_ends, text_offsets) + 1
    )
    sentence_digests = _hash_segments(content, sentence_offsets)
    paragraph_digests = _hash_parent_nodes(
        sentence_digests, sentence_offsets, paragraph_offsets
    )

    newline_counts = np.diff(
        np.searchsorted(np.flatnonzero(content == ord("\n")), paragraph_offsets)
    )
    is_section_end = (newline_counts > 1) | (
        paragraph_digests[:, -1] % PARAGRAPHS_PER_SECTION == 0
    )
    section_offsets = np.union1d(text_offsets, paragraph_offsets[1:][is_section_end])
    section_digests = _hash_parent_nodes(
        paragraph_digests, paragraph_offsets, section_offsets
    )
    roots = [
        root.tobytes().hex()
        for root in _hash_parent_nodes(section_digests, section_offsets, text_offsets)
    ]

    continuation_byte_offsets = np.flatnonzero(content >> 6 == 0b10)

    def build_level(digests: np.ndarray, offsets: np.ndarray) -> pa.Array:
        node_offsets = np.searchsorted(offsets, text_offsets)
        char_offsets = offsets - np.searchsorted(continuation_byte_offsets, offsets)
        ends = (
            char_offsets[1:]
            - char_offsets[node_offsets[offsets_to_row_indices(node_offsets)]]
        ).astype(np.int32)
        return list_array(
            pa.StructArray.from_arrays(
                [digests.view("<i8")[:, 0], ends], ["hash", "end"]
            ),
            node_offsets,
        )

    levels = [
        build_level(section_digests, section_offsets),
        build_level(paragraph_digests, paragraph_offsets),
        build_level(sentence_digests, sentence_offsets),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(roots, pa.string()), *levels], ["root", *LEVELS]
    )


def compare_trees(old: pa.Array, new: pa.Array) -> pa.Array:
    """Return a ``DIFF_SCHEMA`` struct for each pair of trees."""
    diffs = []
    for (old_root, old_levels), (new_root, new_levels) in zip(
        _unpack_trees(old), _unpack_trees(new), strict=True
    ):
        removed, added = (
            [(0, levels[0][1][-1])] for levels in (old_levels, new_levels)
        )
        total_length = _total_span_length(removed) + _total_span_length(added)
        if old_root == new_root:
            removed, added = [], []
        for old_level, new_level in zip(old_levels, new_levels, strict=True):
            old_nodes = _nodes_within_spans(old_level, removed)
            new_nodes = _nodes_within_spans(new_level, added)
            removed = _unmatched(old_nodes, new_nodes)
            added = _unmatched(new_nodes, old_nodes)
        similarity = 1 - (
            _total_span_length(removed) + _total_span_length(added)
        ) / max(total_length, 1)
        diffs.append((old_root == new_root, similarity, removed, added))
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    fields = {
        "equal": pa.bool_(),
        "likeness": pa.float64(),
        "removed": spans_type,
        "added": spans_type,
    }
    return pa.array(diffs, pa.struct(fields))


def _hash_segments(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    digests = b"".join(
        [
            sha256(segment).digest()
            for segment in to_list(binary_array(content, offsets))
        ]
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)


def _hash_parent_nodes(
    child_digests: np.ndarray, child_offsets: np.ndarray, parent_offsets: np.ndarray
) -> np.ndarray:
    """Hash each parent's child digests. All leaves have the same depth, so text cannot be mistaken for digests."""
    return _hash_segments(
        child_digests.ravel(),
        np.searchsorted(child_offsets, parent_offsets) * _DIGEST_BYTES,
    )


def _unpack_trees(trees: pa.Array) -> Iterator[tuple[str, list[Level]]]:
    """Yield each tree's root along with the node hashes and boundary offsets of each level."""
    roots, *levels = trees.flatten()
    fields = [
        [field.to_numpy() for field in level.flatten().flatten()] for level in levels
    ]
    level_ranges = [
        pairwise(
            lengths_to_offsets(level.value_lengths().fill_null(0).to_numpy()).tolist()
        )
        for level in levels
    ]
    for root, *node_ranges in zip(
        roots.fill_null(sha256().hexdigest()).to_pylist(), *level_ranges, strict=True
    ):
        tree_levels = zip(fields, node_ranges, strict=True)
        yield root, [
            (hashes[start:stop].tolist(), [0, *ends[start:stop].tolist()])
            for (hashes, ends), (start, stop) in tree_levels
        ]


def _nodes_within_spans(level: Level, spans: list[Span]) -> list[tuple[int, int, int]]:
    """Return ``(hash, start, end)`` for each node within the spans that differ at the parent level."""
    hashes, offsets = level
    index_ranges = (
        range(bisect_left(offsets, start), bisect_left(offsets, end))
        for start, end in spans
    )
    return [
        (hashes[idx], offsets[idx], offsets[idx + 1])
        for indices in index_ranges
        for idx in indices
    ]


def _unmatched(
    nodes: list[tuple[int, int, int]], other_nodes: list[tuple[int, int, int]]
) -> list[Span]:
    """Return the merged spans of nodes with no hash match in ``other_nodes``, each of which matches at most once."""
    remaining_counts = Counter(node_hash for node_hash, _, _ in other_nodes)
    spans = []
    for node_hash, start, end in nodes:
        if remaining_counts.get(node_hash):
            remaining_counts[node_hash] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans


def _total_span_length(spans: list[Span]) -> int:
    return sum(end - start for start, end in spans)
