"""Words of many UTF-8 texts at once, as 64-bit hashes in numpy arrays.

Every separator of the word rules below is an ASCII character, so words can
be cut on UTF-8 bytes without decoding.  A word's hash is a polynomial of its
bytes taken from prefix sums, which needs no Python step per word; two
different words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a longer word is hashed whole.
BLOCK = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: A-Z to a-z, all other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

#: Bytes of words separated by white space: ``[^\x20\x09-\x0D]+``.
SPACED = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

#: Bytes of words made of letters and digits: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after lower-casing A-Z.
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null is an empty text."""
    texts = column.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b)])) for b in (_BASE, _BASE_INVERSE))


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """(start, end, hash, text) of every word, in order; A-Z count as a-z.

    ``start`` and ``end`` are byte positions in ``data``; ``text`` is the
    index of the text that holds the word.
    """
    first, last = int(offsets[0]), int(offsets[-1])
    inside = word_bytes[data[first:last]]
    bounds = offsets[(offsets > first) & (offsets < last)] - first
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside.copy()
    before[bounds] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside.copy()
    after[bounds - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, side="right")))
        low, high = int(start[i]), int(end[j - 1])
        # Sizes are rounded up so that few tables of powers are ever made.
        up, down = _powers(-(-(high - low) // BLOCK) * BLOCK)
        values = LOWER[data[first + low : first + high]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: high - low])])
        s, e = start[i:j] - low, end[i:j] - low
        hashes[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    text = np.searchsorted(offsets, start + first, side="right") - 1
    return start + first, end + first, hashes, text


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct hashes of ``length`` consecutive words, sorted.

    A shorter text is one shingle; a text without words has none.
    """
    if not len(words):
        return np.empty(0, np.uint64)
    size = min(length, len(words))
    n = len(words) - size + 1
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = mix(out ^ words[k : k + n]) + np.uint64(k)
    return np.unique(out)
