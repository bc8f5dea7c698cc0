"""Byte-level BPE encoding and decoding from a rank file, producing the same token ids as tiktoken.

Pre-tokens that are already in the vocabulary take a fast path through a minimal perfect hash. The rest are merged
from their bytes using a linked list and a heap of candidate merges, which takes ``O(n log n)`` time even for a
megabyte of text without a space. There is no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm import perfect_hash
from mirrorhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    hash_all,
    list_array,
    row_sums,
    to_list,
)
from mirrorhouse.llm.chunks import SPLIT_PATTERN, EncodingCache, encode_texts
from mirrorhouse.llm.tasks import map_texts, ship_package, with_struct_fields
from mirrorhouse.sources import storage

NO_TOKEN = -1

# Chunk cache capacity. Uses about 45 MB per worker, in addition to the merge table.
REMEMBERED_CHUNKS = 300_000


class Vocabulary:
    """A BPE vocabulary indexed by rank. A token's rank is both its id and the priority of the merge that forms it."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )
        self._byte_ranks = [ranks[bytes([byte])] for byte in range(256)]
        hashes = hash_all(list(ranks))
        self._pilots = perfect_hash.find_pilots(hashes)
        self._slot_ranks = np.zeros(len(ranks), np.int32)
        self._slot_ranks[
            perfect_hash.slot_indices(hashes, self._pilots, len(ranks))
        ] = list(ranks.values())
        self._memo = EncodingCache(REMEMBERED_CHUNKS)

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = map(str.split, storage.read_text_file(spark, path).splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def ranks_of(self, pieces: list[bytes]) -> np.ndarray:
        """Look up each piece's rank, or ``NO_TOKEN`` (fast path). Hash matches are verified byte for byte."""
        ranks = self._slot_ranks[
            perfect_hash.slot_indices(
                hash_all(pieces), self._pilots, len(self._slot_ranks)
            )
        ]
        is_token = pc.equal(
            self.tokens.take(ranks), pa.array(pieces, pa.large_binary())
        )
        return np.where(np.asarray(is_token), ranks, NO_TOKEN)

    def merge(self, piece: bytes) -> list[int]:
        """Encode ``piece`` by repeatedly merging the lowest-ranked adjacent pair, leftmost first (slow path)."""
        merges, length = self._merges, len(piece)
        ids = [*map(self._byte_ranks.__getitem__, piece), NO_TOKEN]
        next_index = list(range(1, length + 2))
        prev_index = list(range(-1, length))
        heap = [
            (merges[pair], left)
            for left, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if merges.get((ids[left], ids[right])) != rank:
                continue  # Stale heap entry: one of the two tokens has already been merged.
            ids[left], ids[right] = rank, NO_TOKEN
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            if (merge_rank := merges.get((rank, ids[successor]))) is not None:
                heappush(heap, (merge_rank, left))
            if (merge_rank := merges.get((ids[prev_index[left]], rank))) is not None:
                heappush(heap, (merge_rank, prev_index[left]))
        return [rank for rank in ids if rank != NO_TOKEN]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        use_chunking = self.pattern.pattern == SPLIT_PATTERN
        return list_array(
            *encode_texts(texts, self._encode_chunks, self._memo, use_chunking)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Return null for a list that is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        is_valid = ~row_sums(np.asarray(tokens.is_null()), offsets) & np.asarray(
            id_lists.is_valid()
        )
        data, token_offsets = to_bytes_and_offsets(tokens.fill_null(b""))
        return pc.if_else(
            is_valid, binary_array(data, token_offsets[offsets]), None
        ).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids together with the bytes they decode to."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    @cached_property
    def _merges(self) -> dict[tuple[int, int], int]:
        """The merge table, mapping each mergeable pair of token ids to the rank of their concatenation."""
        merges = {}
        tokens = [
            (rank, token) for rank, token in enumerate(to_list(self.tokens)) if token
        ]
        for split_at in range(1, max(len(token) for _, token in tokens)):
            tokens = [(rank, token) for rank, token in tokens if len(token) > split_at]
            left_ranks = self.ranks_of(
                [token[:split_at] for _, token in tokens]
            ).tolist()
            right_ranks = self.ranks_of(
                [token[split_at:] for _, token in tokens]
            ).tolist()
            pairs = zip(left_ranks, right_ranks, strict=True)
            merges |= {
                pair: rank
                for pair, (rank, _) in zip(pairs, tokens, strict=True)
                if NO_TOKEN not in pair
            }
        return merges

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        matches = [self.pattern.findall(chunk.decode()) for chunk in chunks]
        pre_tokens = {
            pre_token: pre_token.encode() for pre_token in chain.from_iterable(matches)
        }
        ranks = self.ranks_of(list(pre_tokens.values())).tolist()
        packed_ids = {
            pre_token: array(
                "i", self.merge(piece) if rank == NO_TOKEN else [rank]
            ).tobytes()
            for (pre_token, piece), rank in zip(pre_tokens.items(), ranks, strict=True)
        }
        return [b"".join(map(packed_ids.__getitem__, chunk)) for chunk in matches]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add or replace ``ids``, the token ids of each row's full text. Null or empty text yields an empty array.

    Special tokens are not recognized and are encoded as ordinary text. Duplicate rows are preserved.
    """
    return docs.withColumn(
        "ids", map_texts(docs.sparkSession, vocabulary.encode, text, "array<int>")
    )


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, each row's decoded bytes; null if the array is null or has a null or unknown id.

    The result is binary rather than a string, since a token sequence can end in the middle of a character.
    """
    ship_package(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocabulary.value.decode(id_lists)

    return docs.withColumn("decoded", F.arrow_udf(decode_batch, "binary")(ids))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass, so callers can verify that encoding is lossless."""
    result_struct = map_texts(
        docs.sparkSession, vocabulary.round_trip, text, "ids array<int>, decoded binary"
    )
    return with_struct_fields(docs, result_struct)
