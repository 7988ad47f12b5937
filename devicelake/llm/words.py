"""Hashes of words and shingles of whole texts, computed with numpy over Arrow buffers.

A word is a maximal run of bytes other than ASCII white space; A-Z count as a-z. Texts are
taken in slices of about a megabyte (a longer text alone), so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C13)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (xor-shifts and odd multiplications)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, text starts (with the end)`` for runs of rows. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
        yield row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_hashes(raw: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of the first word of each text (with the end).
    ``between`` marks the bytes that separate words."""
    hashes, first, _ = located_words(raw, starts, between)
    return hashes, first


def located_words(raw: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`word_hashes` returns, and the place of each word's first byte."""
    low = _LOWER[raw]
    inside = ~between[low]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < starts[1:]]
    first[edges] = inside[edges]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64), at
    gaps = np.diff(at, append=len(raw))
    power = np.cumprod(np.full(int(gaps.max()), _FACTOR, dtype=np.uint64))
    place = np.arange(at[0], len(raw)) - np.repeat(at, gaps)
    value = _BYTE[low[at[0] :]] * power[place]
    value[~inside[at[0] :]] = 0
    return mixed(np.add.reduceat(value, at - at[0])), np.searchsorted(at, starts), at


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words. A text of fewer
    words has one, of its whole sequence; a text without words has none."""
    for _, raw, starts in text_slices(texts):
        words, first = word_hashes(raw, starts)
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            runs = mixed(runs * _FACTOR + words[k : k + len(runs)])
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = mixed(np.array([short]) * _FACTOR + w)[0]
                yield np.array([short], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)
