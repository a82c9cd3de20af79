"""Cuckoo filters as numpy tables: approximate sets of 64-bit hashes that support deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 500
MIX = np.uint64(0x9E3779B97F4A7C15)


def _tags(hashes: np.ndarray) -> np.ndarray:
    """A tag of 1 to 65535 for each hash."""
    return (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)


def _homes(hashes: np.ndarray, tags: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The two buckets of each hash. Either follows from the other and the tag."""
    mask = np.uint64(buckets - 1)
    first = hashes & mask
    return first.astype(np.int64), (first ^ (tags.astype(np.uint64) * MIX >> np.uint64(20)) & mask).astype(np.int64)


def empty(keys: int) -> np.ndarray:
    """A table with room for ``keys`` hashes: buckets by slots, zero for a free slot."""
    buckets = 1
    while buckets * SLOTS * 0.85 < keys:
        buckets *= 2
    return np.zeros((buckets, SLOTS), dtype=np.uint16)


def insert(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """``table`` with ``hashes`` (uint64) added; where they don't fit, None, and a larger table has to be built."""
    tags = _tags(hashes)
    step = lambda tag: int(np.uint64(tag) * MIX >> np.uint64(20)) & len(table) - 1
    with np.errstate(over="ignore"):
        for tag, a, b in zip(tags.tolist(), *(x.tolist() for x in _homes(hashes, tags, len(table)))):
            for bucket in (a, b):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = tag
                    break
            else:
                for kick in range(KICKS):
                    slot = (kick + tag) % SLOTS
                    tag, table[bucket, slot] = int(table[bucket, slot]), tag
                    bucket ^= step(tag)
                    free = np.flatnonzero(table[bucket] == 0)
                    if len(free):
                        table[bucket, free[0]] = tag
                        break
                else:
                    return None
    return table


def build(hashes: np.ndarray) -> np.ndarray:
    """A filter that holds all ``hashes``."""
    room = len(hashes)
    while (table := insert(empty(room), hashes)) is None:
        room = 2 * room + SLOTS
    return table


def delete(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """``table`` without one entry for each of ``hashes``, which must have been inserted."""
    tags = _tags(hashes)
    for tag, a, b in zip(tags.tolist(), *(x.tolist() for x in _homes(hashes, tags, len(table)))):
        bucket = a if (table[a] == tag).any() else b
        table[bucket, np.flatnonzero(table[bucket] == tag)[0]] = 0
    return table


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, false if it surely is not in the set."""
    tags = _tags(hashes)
    a, b = _homes(hashes, tags, len(table))
    return ((table[a] == tags[:, None]) | (table[b] == tags[:, None])).any(axis=1)
