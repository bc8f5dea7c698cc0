"""Find substrings of a token stream that are repeated across pages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mirrorhouse.llm.arrays import run_starts


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the start offsets in sorted order, with ties in stream order, and a mask of the suffixes whose common
    prefix with the previous one is shorter than ``depth``. A depth of ``len(tokens)`` gives the full suffix array.
    """
    order = np.argsort(tokens, kind="stable")
    is_new_prefix = run_starts(tokens[order])
    prefix_length = 1
    while prefix_length < depth and not is_new_prefix.all():
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[order] = np.cumsum(is_new_prefix)
        rank_pairs = ranks[:-step] << 32 | ranks[step:]
        order = np.argsort(rank_pairs, kind="stable")
        is_new_prefix = run_starts(rank_pairs[order])
        prefix_length = prefix_length + step
    return order, is_new_prefix


@dataclass(frozen=True)
class Substrings:
    """The distinct substrings of a fixed ``length``, each with one start offset and the number of pages containing it.

    ``at[i]`` is the index of the substring starting at token ``i``, or -1 if there is none. Longer repeats consist of
    overlapping substrings, so these cover exactly the same tokens as all repeats of at least this length.
    """

    length: int
    starts: np.ndarray
    pages: np.ndarray
    at: np.ndarray

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        page_ids: np.ndarray,
        remaining: np.ndarray,
        length: int,
    ) -> Substrings:
        """Build from a suffix array. Token ``i`` is on ``page_ids[i]``, and its run has ``remaining[i]`` tokens left."""
        order, is_new_prefix = suffix_array(tokens, length)
        fits_in_run = remaining[order] >= length
        order = order[fits_in_run]
        is_first = run_starts(np.cumsum(is_new_prefix)[fits_in_run])
        substring_ids = np.full(len(tokens), -1)
        substring_ids[order] = np.cumsum(is_first) - 1
        return cls(
            length,
            order[is_first],
            np.bincount(substring_ids[order][is_first | run_starts(page_ids[order])]),
            substring_ids,
        )

    def cover(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over the substrings containing each token, with a floor of 1."""
        start_values = np.append(values, 1)[self.at]
        max_values = np.maximum(start_values, 1)
        for offset in range(1, self.length):
            max_values[offset:] = np.maximum(
                max_values[offset:], start_values[:-offset]
            )
        return max_values
