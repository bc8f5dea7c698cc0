"""b-bit MinHash signatures of word shingles (Li and König, 2010), and the exact Jaccard comparison they approximate."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mirrorhouse.llm.arrays import (
    lengths_to_offsets,
    distinct,
    hash_all,
    list_array,
    run_starts,
    mix64,
    to_list,
)
from mirrorhouse.llm.words import Words

SKETCH_SCHEMA = (
    "n_shingles bigint, set_hash binary, signature binary, bands array<bigint>"
)

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching for near-duplicate detection.

    A text is represented as its set of shingles of ``shingle_words`` words, with ASCII letters lowercased. A shorter
    text forms a single shingle. Two sets are near-duplicates if their Jaccard similarity is at least ``threshold``.
    The signature stores the lowest ``bits`` bits of each of the ``hashes`` MinHash values. LSH banding and the
    subsequent similarity estimate each have a false negative rate of at most ``miss_rate`` for pairs exactly at the
    threshold, and a much lower rate for pairs above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.hashes % 64
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "needs a word per shingle, a threshold in (0, 1], a multiple of 64 hashes and 1 to 8 bits"
            )
        if self.band_miss_rate(1) > self.miss_rate:
            raise ValueError(
                f"{self.hashes} hashes are too few for this threshold and miss rate"
            )

    def band_miss_rate(self, rows_per_band: int) -> float:
        """Return the probability that a pair at the threshold shares no LSH band of the given size."""
        return (1 - self.threshold**rows_per_band) ** (self.hashes // rows_per_band)

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``, which minimizes false positives."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if self.band_miss_rate(rows) <= self.miss_rate
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that a pair at the threshold falls below with probability at most ``miss_rate``."""
        num_hashes = self.hashes
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        if match_prob == 1:
            return 1.0
        log_terms = (
            math.log(math.comb(num_hashes, n))
            + n * math.log(match_prob / (1 - match_prob))
            for n in range(num_hashes + 1)
        )
        cdf = accumulate(
            math.exp(log_term + num_hashes * math.log(1 - match_prob))
            for log_term in log_terms
        )
        return self._corrected(sum(tail_prob <= self.miss_rate for tail_prob in cdf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = hash_all(to_list(words.vocabulary.cast(pa.large_binary())))[
            words.codes
        ]
        lengths = np.diff(words.bounds)
        remaining_words = np.repeat(words.bounds[1:], lengths) - np.arange(len(hashes))
        shingles = hashes
        for offset in range(1, self.shingle_words):
            shingles = shingles * _WORD_MULTIPLIER + np.roll(hashes, -offset) * (
                remaining_words > offset
            )
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0).tolist()
        return [
            distinct(shingles[start : start + n])
            for start, n in zip(words.bounds.tolist(), counts, strict=False)
        ]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct for each text. Signatures are packed as bit planes, lowest bit first."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        minima = np.zeros((len(sets), self.hashes), np.uint64)
        minima[sizes > 0] = self._minima(
            np.concatenate(sets), lengths_to_offsets(sizes[sizes > 0])
        )
        bit_planes = [
            np.packbits(minima.astype(np.uint8) >> bit & 1, axis=1)
            for bit in range(self.bits)
        ]
        band_count = self.hashes // self.band_rows
        bands = (
            minima[:, : band_count * self.band_rows]
            .reshape(len(sets), band_count, -1)
            .sum(axis=2)
        )
        fields = [
            sizes,
            pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            pa.array(
                [signature.tobytes() for signature in np.hstack(bit_planes)],
                pa.binary(),
            ),
            list_array(
                bands.view(np.int64).ravel(), np.arange(len(sets) + 1) * band_count
            ),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "set_hash", "signature", "bands"]
        )

    def unpack(self, signatures: pa.ChunkedArray) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by text, bit plane and word."""
        return np.frombuffer(b"".join(to_list(signatures)), np.uint64).reshape(
            len(signatures), self.bits, -1
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate an unpacked signature's Jaccard similarity to each candidate from their matching b-bit values."""
        mismatches = candidates[:, 0] ^ signature[0]
        for bit in range(1, self.bits):
            mismatches |= candidates[:, bit] ^ signature[bit]
        return self._corrected(
            self.hashes - np.bitwise_count(mismatches).sum(axis=1, dtype=np.int64)
        )

    def _corrected(self, match_count: int | np.ndarray) -> float | np.ndarray:
        """Convert a match count to a Jaccard estimate, correcting for random collisions in the stored bits."""
        collision_prob = 0.5**self.bits
        return (match_count / self.hashes - collision_prob) / (1 - collision_prob)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash values of each shingle set.

        Multiplying by an odd factor permutes 32-bit values but leaves their low bits correlated, so the minima are
        rehashed.
        """
        values = (mix64(shingles) >> 32).astype(np.uint32)
        seeds = mix64(np.arange(self.hashes))
        minima = np.empty((self.hashes, len(offsets) - 1), np.uint32)
        permuted = np.empty_like(values)
        for row, factor in zip(minima, seeds.astype(np.uint32) | 1, strict=True):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), offsets[:-1], out=row
            )
        return mix64(minima.T ^ seeds)


class ShingleSets:
    """Exact shingle sets for a block of texts. Shared shingles are stored in bitsets; the rest only add to set size."""

    def __init__(self, sets: list[np.ndarray], threshold: float) -> None:
        self._threshold = Fraction(str(threshold)).limit_denominator(10**6)
        self._sizes = np.array([len(shingles) for shingles in sets])
        sorted_shingles = np.sort(np.concatenate(sets))
        shared_shingles = distinct(sorted_shingles[~run_starts(sorted_shingles)])
        self._bits = np.zeros((len(sets), len(shared_shingles) // 64 + 1), np.uint64)
        for bitset, shingles in zip(self._bits, sets, strict=True):
            indices = np.searchsorted(shared_shingles, shingles)
            is_present = np.zeros(64 * len(bitset), bool)
            is_present[
                indices[indices < np.searchsorted(shared_shingles, shingles, "right")]
            ] = True
            bitset[:] = np.packbits(is_present).view(np.uint64)

    def are_similar(self, query_idx: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return whether the exact Jaccard similarity between the query set and each candidate meets the threshold."""
        intersection = np.bitwise_count(
            self._bits[candidate_indices] & self._bits[query_idx]
        ).sum(axis=1, dtype=np.int64)
        union = self._sizes[query_idx] + self._sizes[candidate_indices] - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
