"""Words of a batch of texts as arrays of 64-bit hashes.

Texts arrive from Spark as Arrow binary arrays (UTF-8). A word is a maximal run of the bytes that a
table marks as word bytes; A to Z count as a to z. Multi-byte characters only hold bytes from 0x80
up, so byte tables describe character classes over ASCII and everything above it exactly. All
steps are numpy operations over the whole batch; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) \
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
CHUNK_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that equal inputs, and only those, give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FOLDED = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_CODES = mix(_FOLDED.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0x5851F42D4C957F2D)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets where each begins; a null is an empty text."""
    if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary())
    texts = texts.fill_null(b"")
    wide = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a batch into runs of texts of about ``most`` bytes, so that working arrays stay small."""
    _, at = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, side="right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the hashes of all words in order, and offsets: text ``i`` owns ``hashes[at[i]:at[i + 1]]``.
    """
    data, bounds = text_bytes(texts)
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    inside = inside[starts[0]:]
    place[~inside] = 0
    values = _CODES[data[starts[0]:]] * _powers(int(place.max()) + 1)[place]
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, bounds)


def hash_shingles(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the runs of ``size`` words of each text; a text of fewer words is one shingle, if it has any.

    Returns hashes and offsets per text, as :func:`hash_words` does; repeated shingles stay.
    """
    counts = np.diff(at)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    left = np.repeat(at[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    end = np.repeat(at[1:], shingles)
    padded = np.append(words, np.zeros(size, dtype=np.uint64))
    total = np.zeros(len(left), dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + np.where(left + k < end, padded[left + k] | np.uint64(1), np.uint64(0))
    return mix(total), bounds
