"""Vectorised word hashing shared by the text operators.

Words are maximal runs of bytes other than ASCII white space (blank, tab to
carriage return), with A-Z lower-cased, so other letters stay as they are. A
word is a 64-bit hash of its bytes; a whole Arrow batch is hashed with a few
numpy passes instead of one Python call per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
#: For matching edited prose: ASCII marks part words too.
_IS_PLAIN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Hashes of all words of a batch in order; row ``i`` holds the words from
    ``first[i]`` up to ``first[i + 1]``. ``start`` and ``end`` are byte offsets
    into the batch's text buffer, where row ``i`` begins at ``row_start[i]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row_start: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its row offsets; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words(texts: pa.Array, marks: bool = True) -> Words:
    """Hash every word of every text. Without ``marks``, ASCII punctuation
    separates words like white space does."""
    data, offsets = text_bytes(texts)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = _LOWER[data]
    inside = (_IS_WORD if marks else _IS_PLAIN)[data]
    # A word starts where the byte before is white space or belongs to another row.
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[1:] > offsets[:-1]]
    opens[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    closes[edges] = inside[edges]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1

    eight = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded.data, strides=(1,))
    length = end - start
    hashes = mix(length.astype(np.uint64) * _ODD ^ (eight[start] & _KEEP[np.minimum(length, 8)]))
    rest = np.flatnonzero(length > 8)
    at = 8
    while len(rest):
        left = np.minimum(length[rest] - at, 8)
        hashes[rest] = mix(hashes[rest] * _ODD ^ (eight[start[rest] + at] & _KEEP[left]))
        at += 8
        rest = rest[length[rest] > at]
    return Words(hashes, np.searchsorted(start, offsets), start, end, offsets)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive words of one text (none if shorter)."""
    if len(hashes) < n or n < 1:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * _ODD ^ hashes[i : i + len(out)])
    return out


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct ``n``-word shingles of one text. A text with fewer
    words has its whole sequence as the one shingle; without words, none."""
    return np.unique(sequences(hashes, min(n, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)
