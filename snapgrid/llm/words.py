"""Words of whole Arrow string columns as numpy arrays.

A word is a maximal run of bytes other than the space and the control characters tab to
carriage return. Working on the UTF-8 buffer of a column avoids a Python object per word.
Words and word sequences are compared by 64-bit hashes: two different ones clash with a
probability of about ``n * n / 2**65`` over ``n`` distinct ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds a task's memory; one
# longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the hash base and of its inverse. Those for a usual slice are kept; a longer text
    gets its own, which go with it."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = self.up, self.down
        if len(up) < n:
            size = max(n, SLICE_BYTES + 1)
            up, down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base)]) for base in (_BASE, _INVERSE))
            if size == SLICE_BYTES + 1:
                self.up, self.down = up, down
        return up[:n], down[:n]


_powers = _Powers()


@dataclass
class Texts:
    """Some whole texts of a column: their bytes, and where each begins (one more for the end)."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_string(column.type):
        column = column.cast(pa.string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1)
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``p`` such that ``(p[b] - p[a]) * base ** -a`` depends only on ``data[a:b]``."""
    up, _ = _powers.upto(len(data))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up, out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[begin, end)``."""
    _, down = _powers.upto(len(prefix))
    return mix((prefix[end] - prefix[begin]) * down[begin])


@dataclass
class Words:
    """Words of some texts in order: the text of each, its byte range and its hash."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def per_text(self, texts: int) -> np.ndarray:
        return np.bincount(self.text, minlength=texts)


def find_words(texts: Texts, lower: bool = False, separator: np.ndarray = SEPARATOR) -> Words:
    """The words of ``texts``; ``lower`` compares A-Z as a-z, ``separator`` flags the bytes
    between words."""
    inside = ~separator[texts.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[texts.starts] = True
    marks = np.flatnonzero(edge)
    begin, end = marks[:-1], marks[1:]
    real = inside[begin]
    begin, end = begin[real], end[real]
    text = np.searchsorted(texts.starts, begin, side="right") - 1
    prefix = prefix_hashes(LOWER[texts.data] if lower else texts.data)
    return Words(text, begin, end, range_hashes(prefix, begin, end))


def sequence_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` neighbouring values."""
    out = values[:max(0, len(values) - n + 1)].copy()
    for k in range(1, n):
        out = mix(out) + values[k:k + len(out)]
    return mix(out)
