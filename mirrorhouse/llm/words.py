"""Tokenize texts into dictionary-encoded words, so that each distinct word is processed only once."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import lengths_to_offsets, to_list

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace. The texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary as lowercase code points, along with the vocabulary index of each.

        Everything except letters and combining marks becomes 0. There is also a 0 before each entry and after the last.
        """
        code_points = _code_points(f" {' '.join(to_list(self.vocabulary))} ".lower())
        vocab_indices = np.minimum(
            np.cumsum(code_points == ord(" ")) - 1, max(len(self.vocabulary) - 1, 0)
        )
        return (
            np.where(_build_letter_table()[code_points], code_points, 0).astype(
                np.uint64
            ),
            vocab_indices,
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_letter_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    table = np.zeros(sys.maxunicode + 1, bool)
    table[_code_points("".join(regex.findall(r"[\p{L}\p{M}]+", all_chars)))] = True
    return table
