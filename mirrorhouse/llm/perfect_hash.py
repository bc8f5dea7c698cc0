"""A minimal perfect hash function using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps ``n`` distinct 64-bit hashes one-to-one to slots 0 to ``n - 1``. Hashes are grouped into buckets of about two.
Each bucket stores a *pilot*: a seed that maps its hashes to free slots or, if negative, the encoded slot of its only
hash. This takes 16 bits per key. Unknown hashes also map to a slot, so callers must verify the entry they find.
"""

from __future__ import annotations

import numpy as np

from mirrorhouse.llm.arrays import distinct, mix64

KEYS_PER_BUCKET = 2
PILOT_DTYPE = np.dtype("<i4")


def pilot_count(n_keys: int) -> int:
    """Return the number of pilots needed for ``n_keys`` keys."""
    return n_keys // KEYS_PER_BUCKET + 1


def bucket_indices(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each hash, which is also the index of its pilot."""
    return (hashes % np.uint64(pilot_count(n_keys))).astype(np.int64)


def displace(hashes: np.ndarray, hash_pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each hash, given the pilot of its bucket."""
    seeded_slots = (mix64(hashes ^ mix64(hash_pilots)) % np.uint64(n_keys)).astype(
        np.int64
    )
    return np.where(hash_pilots < 0, ~hash_pilots, seeded_slots)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each hash, given the full pilot table."""
    return displace(hashes, pilots[bucket_indices(hashes, n_keys)], n_keys)


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Build the pilot table, largest buckets first. The seed search is vectorized over buckets of the same size."""
    n_keys = len(hashes)
    if len(distinct(hashes)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = bucket_indices(hashes, n_keys)
    order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets, minlength=pilot_count(n_keys))
    pilots = np.zeros(pilot_count(n_keys), PILOT_DTYPE)
    is_free = np.ones(n_keys, bool)
    slot_owners = np.zeros(n_keys, np.int64)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = order[bucket_sizes[buckets[order]] == bucket_size].reshape(
            -1, bucket_size
        )
        while len(pending):
            candidate_slots = displace(
                hashes[pending], pilots[buckets[pending]], n_keys
            )
            slot_owners[candidate_slots] = pending
            is_collision_free = (
                is_free[candidate_slots] & (slot_owners[candidate_slots] == pending)
            ).all(axis=1)
            is_free[candidate_slots[is_collision_free]] = False
            pending = pending[~is_collision_free]
            pilots[buckets[pending[:, 0]]] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
