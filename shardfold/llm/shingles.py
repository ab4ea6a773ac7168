"""Hashes of word shingles for many texts at once, with numpy over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer text is worked on alone.
CHUNK = 1 << 18

_rng = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_PLACES = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: the place of the first, their bytes, and where each begins and the last ends.

    NULL is an empty text.
    """
    flat = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(flat):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, A-Z read as a-z, and where each text's words begin and the last ends."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, words: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: the place of the first, a hash per shingle, and each text's share of them.

    A text with fewer words than a shingle has one of all its words; one without words has none.
    """
    for first, data, offsets in text_chunks(texts):
        hashes, begins = word_hashes(data, offsets)
        counts = np.diff(begins)
        shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
        ends = np.concatenate([[0], np.cumsum(shingles)])
        owner = np.repeat(np.arange(len(counts)), shingles)
        place = np.arange(ends[-1]) - ends[owner] + begins[owner]
        total = np.zeros(ends[-1], np.uint64)
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        for k in range(words):
            total += np.where(place + k < begins[owner + 1], padded[place + k] * _PLACES[k], np.uint64(0))
        yield first, mixed(total), ends


def distinct_by_text(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes without repeats, in order, and each text's share of them."""
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(ends)))
