"""Hashes of words and of word windows for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd multipliers of the polynomial hashes (SplitMix64's constants).
_BYTE_BASE, _WORD_BASE, _CHECK_BASE = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_SLICE = 1 << 21  # bytes hashed at once

_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))


def mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: spreads every input bit over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=6)
def _power_table(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, 1 << max(16, (n - 1).bit_length()))[:n] if n else np.empty(0, np.uint64)


def span_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``items[start:end]`` for each span, the same wherever the span stands."""
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _powers(base, len(items)), out=sums[1:])
    back = _powers(pow(base, -1, 2**64), len(items))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts: first row, byte offsets, bytes.  Null is empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, "right")) - 1)
        last = min(last, len(column))
        yield row, ends[row : last + 1] - ends[row], data[ends[row] : ends[last]]
        row = last


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of its first word for each text (one more at the end)."""
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):  # in slices of words, so that a very long text takes little memory
        last = max(word + 1, int(np.searchsorted(ends, starts[word] + _SLICE, "right")))
        low, high = starts[word], ends[last - 1]
        letters = data[low:high].astype(np.uint64) + np.uint64(1)
        hashes[word:last] = span_hashes(letters, starts[word:last] - low, ends[word:last] - low, _BYTE_BASE)
        word = last
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int, check: bool = False) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word; ``check`` gives a second, independent hash."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size, _CHECK_BASE if check else _WORD_BASE)


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum (``pick``) of every run of ``size`` values, by doubling."""
    width = 1
    while width * 2 <= size:
        values = pick(values[: len(values) - width], values[width:])
        width *= 2
    return pick(values[: len(values) - (size - width)], values[size - width :]) if size > width else values
