"""SuperMinHash signatures of sets of hashed shingles.

Every element of a set visits the signature's places in its own random order: at step ``j`` it offers
the value ``j`` plus a random fraction to the next place, and each place keeps the lowest offer. The
share of equal places of two signatures estimates the Jaccard similarity of the sets, with a lower
variance than independent hash functions give, because an element's ranks form a permutation. Once
every place of a signature is taken, later steps cannot lower it, so large sets stop after few steps.
"""

from __future__ import annotations

import numpy as np

from geoenrich.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(elements: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` (at most 256) values per set; set ``i`` is ``elements[at[i]:at[i + 1]]``.

    Empty sets have no lowest offers; all their values are the largest integer.
    """
    n = len(at) - 1
    lowest = np.full(n * size, _FREE, dtype=np.uint64)
    owner = np.repeat(np.arange(n, dtype=np.int64), np.diff(at)) * size
    order = None
    steps = np.arange(1, size + 1, dtype=np.uint64) * _STEP
    for j in range(size):
        draw = mix(elements + steps[j])
        pick = (((draw & _LOW) * np.uint64(size - j)) >> _32).astype(np.int64) + j
        if order is None:
            place = pick
        else:  # swap the picked place with the one at position j, as in a shuffle
            rows = np.arange(len(elements)) * size
            place = order[rows + pick]
            order[rows + pick] = order[rows + j]
        np.minimum.at(lowest, owner + place, np.uint64(j) << _32 | draw >> _32)
        open_sets = (lowest.reshape(n, size) == _FREE).any(axis=1)
        going = open_sets[owner // size]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), int(going.sum()))
            order[np.arange(int(going.sum())) * size + pick[going]] = 0
        elif not going.all():
            order = order.reshape(-1, size)[going].reshape(-1)
        elements, owner = elements[going], owner[going]
    return lowest.reshape(n, size)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """Hash each run of ``rows`` signature values, and its place, into one key: sets sharing a key are candidates."""
    bands = values.shape[1] // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (len(values), bands)).copy()
    for k in range(rows):
        keys = mix(keys ^ values[:, k:bands * rows:rows]) * np.uint64(3)
    return keys
