"""Token store index files, which locate a document's token IDs without storing its key.

Each key's 128-bit hash is split in two. The *fingerprint* selects the index file and is stored there so that lookups
can reject unknown keys. The *locator* maps to the key's slot in that file through a minimal perfect hash. All numbers
are little-endian::

    number of keys n    uint64
    pilots              int32[n // 2 + 1]
    slots               SLOT_DTYPE[n]
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

from mirrorhouse.llm import perfect_hash
from mirrorhouse.llm.perfect_hash import PILOT_DTYPE

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)

_HEADER_DTYPE = np.dtype("<u8")

Key = int | str | None


def hash_keys(
    keys: Sequence[Key], occurrences: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprints and locators as signed integers. ``occurrences`` disambiguates duplicate keys."""
    hash_inputs = (
        f"{occurrence}" if key is None else f"{occurrence}:{key}"
        for key, occurrence in zip(keys, occurrences, strict=True)
    )
    hashes = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(value.encode()) for value in hash_inputs), "<i8"
    )
    return hashes[0::2].copy(), hashes[1::2].copy()


def build(locators: np.ndarray, slots: np.ndarray) -> bytes:
    """Build and serialize an index file for the given locators and slots."""
    hashes = locators.view(np.uint64)
    pilots = perfect_hash.find_pilots(hashes)
    ordered_slots = slots[
        np.argsort(perfect_hash.slot_indices(hashes, pilots, len(slots)))
    ]
    return (
        np.array(len(slots), _HEADER_DTYPE).tobytes()
        + pilots.tobytes()
        + ordered_slots.tobytes()
    )


def find_all(
    content: bytes, fingerprints: np.ndarray, locators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a fully loaded index file, returning their slots and a mask of fingerprint matches."""
    n_keys = int(np.frombuffer(content, _HEADER_DTYPE, 1)[0])
    pilots = np.frombuffer(
        content, PILOT_DTYPE, perfect_hash.pilot_count(n_keys), _HEADER_DTYPE.itemsize
    )
    slots = np.frombuffer(content, SLOT_DTYPE, n_keys, _slot_table_offset(n_keys))
    candidate_slots = slots[
        perfect_hash.slot_indices(locators.view(np.uint64), pilots, n_keys)
    ]
    return candidate_slots, candidate_slots["fingerprint"] == fingerprints


def find_one(
    read_at: Callable[[int, int], bytes], fingerprint: int, locator: int
) -> np.void | None:
    """Return a key's slot, or ``None`` if not found, using three small ``read_at(length, position)`` calls."""

    def read_item(dtype: np.dtype, base_offset: int, index: int) -> np.ndarray:
        return np.frombuffer(
            read_at(dtype.itemsize, base_offset + int(index) * dtype.itemsize), dtype
        )

    hashes = np.array([locator], np.int64).view(np.uint64)
    n_keys = int(read_item(_HEADER_DTYPE, 0, 0)[0])
    pilot = read_item(
        PILOT_DTYPE,
        _HEADER_DTYPE.itemsize,
        perfect_hash.bucket_indices(hashes, n_keys)[0],
    )
    slot = read_item(
        SLOT_DTYPE,
        _slot_table_offset(n_keys),
        perfect_hash.displace(hashes, pilot, n_keys)[0],
    )[0]
    return slot if slot["fingerprint"] == fingerprint else None


def _slot_table_offset(n_keys: int) -> int:
    return (
        _HEADER_DTYPE.itemsize + perfect_hash.pilot_count(n_keys) * PILOT_DTYPE.itemsize
    )
