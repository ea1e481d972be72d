"""Fixed-size tables of hash values that executors share as broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Words of a filter that an executor packs into one piece.
_PIECE = 1 << 14
# Bits for each hash in a filter made to measure; about one in twenty others then passes it.
BITS_PER_HASH = 6
# The largest filter made to measure has 64 MB.
MOST_WIDTH = 29


def width_for(hashes: int) -> int:
    """The width of a filter that still tells most other hashes apart from so many."""
    return min(MOST_WIDTH, max(20, (BITS_PER_HASH * hashes).bit_length()))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces: dict[int, np.ndarray] = {}
    for batch in batches:
        word, bits = (batch.column(name).to_numpy() for name in ("word", "bits"))
        for piece in np.unique(word // _PIECE):
            here = word // _PIECE == piece
            pieces.setdefault(int(piece), np.zeros(_PIECE, dtype=np.int64))[word[here] % _PIECE] = bits[here]
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(pieces), pa.int64()), pa.array([x.tobytes() for x in pieces.values()], pa.binary())], ["piece", "words"])


class HashBits:
    """A Bloom filter over 64-bit hashes: three parts of a hash each name a bit. ``holds`` is
    true for all hashes added and, rarely, for others: a filter before an exact join. Its size
    depends on ``width`` alone; the fuller it is, the less it filters."""

    def __init__(self, words: np.ndarray, width: int):
        self.words, self.width = words, width

    @staticmethod
    def _shifts(width: int) -> list[int]:
        """How far to shift a hash to the left, so that its leading bits name a bit."""
        return [0, (64 - width) // 2, 64 - width]

    @classmethod
    def collect(cls, hashes: DataFrame, column: str, width: int = 24) -> HashBits:
        """The filter over a column of hashes, combined on the executors word by word."""
        places = [F.shiftrightunsigned(F.shiftleft(column, shift), 64 - width) for shift in cls._shifts(width)]
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        words = hashes.select(F.explode(F.array(*places)).alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
        found = words.agg(F.bit_or(bit).alias("bits")).repartition(F.expr(f"word div {_PIECE}")).mapInArrow(_pack, "piece long, words binary")
        table = np.zeros(max(_PIECE, 1 << (width - 6)), dtype=np.uint64)
        for piece, packed in zip(*found.toArrow().columns):
            table[piece.as_py() * _PIECE:][:_PIECE] = np.frombuffer(packed.as_buffer(), dtype=np.uint64)
        return cls(table, width)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for shift in self._shifts(self.width):
            place = (hashes << np.uint64(shift)) >> np.uint64(64 - self.width)
            found &= (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found
