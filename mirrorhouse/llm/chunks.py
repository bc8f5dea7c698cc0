"""Split texts into chunks and encode each distinct chunk only once.

Byte-level BPE never merges across matches of its split pattern. With ``SPLIT_PATTERN``, no match extends from
non-whitespace into whitespace, or from a letter or digit into punctuation, so splitting at these boundaries does not
change the token ids. Most chunks are words with their leading space, so the cache hit rate is very high.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from mirrorhouse.llm.arrays import binary_array, to_bytes_and_offsets, to_list

# The pre-tokenization regex of GPT-2 and compatible vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A full cache uses about 90 MB.
MAX_CACHE_ENTRIES = 600_000
MAX_CACHED_LENGTH = 64

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_ASCII_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_IS_ASCII_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# The second-to-last UTF-8 byte of each non-ASCII whitespace character, from U+0085 to U+3000.
_MAY_BE_UNICODE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

Encoder = Callable[[list[bytes]], list[bytes]]
"""Encodes chunks of UTF-8 text as token ids, packed as native 32-bit integers."""


class EncodingCache:
    """A bounded cache of encoded chunks. Eviction keeps the oldest half, since frequent chunks tend to appear early."""

    def __init__(self, max_entries: int = MAX_CACHE_ENTRIES) -> None:
        self._entries = max_entries
        self._known: dict[bytes, bytes] = {}

    def encode(self, chunks: list[bytes], encoder: Encoder) -> list[bytes]:
        """Return the packed ids of distinct ``chunks``, calling ``encoder`` once for all cache misses."""
        packed_ids = list(map(self._known.get, chunks))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            miss_indices, encoder([chunks[i] for i in miss_indices]), strict=True
        ):
            packed_ids[i] = ids
            if len(chunks[i]) <= MAX_CACHED_LENGTH:
                self._known[chunks[i]] = ids
        if len(self._known) > self._entries:
            self._known = dict(islice(self._known.items(), self._entries // 2))
        return packed_ids


def encode_texts(
    texts: pa.Array, encoder: Encoder, cache: EncodingCache, use_chunking: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids and per-text offsets. ``use_chunking`` is only valid with ``SPLIT_PATTERN``."""
    data, text_offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    if use_chunking:
        is_boundary[_word_ends(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = binary_array(data, boundaries).dictionary_encode()
    packed_ids = pa.array(
        cache.encode(to_list(chunks.dictionary), encoder), pa.large_binary()
    )
    ids, chunk_offsets = to_bytes_and_offsets(packed_ids.take(chunks.indices))
    return (
        ids.view(np.int32),
        chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets where whitespace follows definite non-whitespace, or punctuation follows a letter or digit."""
    candidates = np.flatnonzero((_IS_ASCII_SPACE | _IS_ASCII_PUNCTUATION)[data[2:]]) + 2
    last = data[candidates - 1]
    second_last = data[candidates - 2]
    is_non_space = np.where(
        last < 0x80, ~_IS_ASCII_SPACE[last], ~_MAY_BE_UNICODE_SPACE[second_last]
    )
    return candidates[
        np.where(
            _IS_ASCII_SPACE[data[candidates]],
            is_non_space,
            _IS_ASCII_ALPHANUMERIC[last],
        )
    ]
