"""Find stretches of words that repeat with a fixed period, and collapse each to its first round.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are identical) that holds at least
four rounds and six words, and that no neighbouring word extends.

* For each period ``p`` only the places 0, 3p, 6p, ... are looked at: the part of a run in which each word equals the one
  ``p`` later is at least 3p long, so it holds such a place. The grids of all periods together have about
  ``n log n`` places for ``n`` words.
* At a place, the words from there and from ``p`` later on are compared for as long as they agree, in both
  directions. This length comes from a sample of suffixes whose places, modulo 31, form a difference cover: any two
  places reach sampled ones after the same few words. Those words are compared one by one. Then the
  sampled suffixes, sorted once, give the rest as a range minimum over their neighbours' common lengths.
* Most comparisons end within the first words, so a text without long repeats never sorts anything.

Words are maximal runs of characters other than space and tab to carriage return; they are compared by
64-bit hashes. Null and empty texts have no runs and stay empty. Documents don't depend on each other: repeated rows and
null ids give rows like any other. A text is read as a whole; a task holds one batch and the
words of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.words import mix

ROUNDS = 4
FEWEST_WORDS = 6
# Each number from 0 to 30 is the difference, modulo 31, of two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])
MODULUS = 31
# Places that are looked at in one go, which bounds the memory for long texts.
PLACES = 1 << 18


def _shifts() -> np.ndarray:
    """For two places modulo 31, the fewest steps that take both to sampled places."""
    sampled = np.isin(np.arange(MODULUS), COVER)
    a, b, step = np.ogrid[:MODULUS, :MODULUS, :MODULUS]
    return np.argmax(sampled[(a + step) % MODULUS] & sampled[(b + step) % MODULUS], axis=2)


SHIFTS = _shifts()
_NTH = np.searchsorted(COVER, np.arange(MODULUS))


class CommonLengths:
    """How many words agree from two places of a sequence on."""

    def __init__(self, words: np.ndarray):
        self.blocks = len(words) // MODULUS + 1
        # Words past the end differ from all others.
        end = mix(np.arange(1, (self.blocks + 1) * MODULUS - len(words) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.words = np.concatenate([words, end])
        self.ranks = None

    def _sort_sample(self) -> None:
        """Sort the sampled suffixes by blocks of 31 words, twice as many blocks in each step."""
        places = (np.arange(self.blocks)[:, None] * MODULUS + COVER).ravel()
        names = np.zeros(len(places), dtype=np.uint64)
        for k in range(MODULUS):
            names = mix(names + self.words[places + k])
        levels, step = [np.unique(names, return_inverse=True)[1]], len(COVER)
        while levels[-1].max() + 1 < len(places):
            later = np.full(len(places), -1)
            later[:-step] = levels[-1][step:]
            levels.append(np.unique(levels[-1] * (len(places) + 1) + later + 1, return_inverse=True)[1])
            step *= 2
        self.ranks = levels[-1]
        order = np.argsort(self.ranks)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), dtype=np.int32)
        for k in reversed(range(len(levels))):
            same = (np.maximum(a, b) < len(places)) & (levels[k][a % len(places)] == levels[k][b % len(places)])
            common[same] += 1 << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words in common one by one, ``most`` at most."""
        common, open_, k = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0), 0
        while len(open_):
            open_ = open_[self.words[a[open_] + k] == self.words[b[open_] + k]]
            k += 1
            common[open_] = k
            open_ = open_[most[open_] > k]
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common lengths for pairs of different places, ``a < b``."""
        shift = SHIFTS[a % MODULUS, b % MODULUS]
        common = self._compare(a, b, shift)
        far = np.flatnonzero(common == shift)
        # A few more words settle most of these before any sorting.
        more = self._compare(a[far] + shift[far], b[far] + shift[far], np.full(len(far), MODULUS))
        common[far] += more
        far = far[more == MODULUS]
        if len(far):
            if self.ranks is None:
                self._sort_sample()
            x, y = a[far] + shift[far], b[far] + shift[far]
            low, high = (self.ranks[at // MODULUS * len(COVER) + _NTH[at % MODULUS]] for at in (x, y))
            low, high = np.minimum(low, high), np.maximum(low, high)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            blocks = np.empty(len(far), dtype=np.int64)
            for k in np.unique(level):
                at = level == k
                blocks[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
            skip = blocks * MODULUS
            common[far] = shift[far] + skip + self._compare(x + skip, y + skip, np.full(len(far), MODULUS))
        return common


def _grids(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) pairs to look at in ``n`` words, some at a time."""
    periods = np.arange(1, n // ROUNDS + 1)
    places = (n - periods + (ROUNDS - 1) * periods - 1) // ((ROUNDS - 1) * periods)
    total = np.cumsum(places)
    first = 0
    while first < len(periods):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + PLACES, side="right")))
        period = np.repeat(periods[first:last], places[first:last])
        nth = np.arange(len(period)) - np.repeat(total[first:last] - places[first:last] - done, places[first:last])
        yield nth * (ROUNDS - 1) * period, period
        first = last


def find_runs(words: np.ndarray) -> np.ndarray:
    """The runs of a sequence of word hashes: rows of start, length and period, by start and period."""
    n = len(words)
    ahead = back = None
    found = [np.zeros((0, 3), dtype=np.int64)]
    if n < FEWEST_WORDS:
        return found[0]
    for place, period in _grids(n):
        same = words[place] == words[place + period]
        place, period = place[same], period[same]
        if not len(place):
            continue
        if ahead is None:
            ahead, back = CommonLengths(words), CommonLengths(words[::-1])
        after = ahead(place, place + period)
        # Read backwards, the word before place i is at n - i.
        before = back(n - place - period, n - place)
        length = before + after + period
        run = length >= np.maximum(FEWEST_WORDS, ROUNDS * period)
        found.append(np.column_stack([place - before, length, period])[run])
    runs = np.concatenate(found)
    # A stretch is found at several places, and for multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(text: bytes) -> tuple[np.ndarray, bytes]:
    """The runs of a text, and its words joined by spaces without the repeated rounds."""
    words = text.split()
    runs = find_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return runs, b" ".join(words)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, text) of each document: its runs by start and period, and the text with
    each run collapsed to its first round."""
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [collapse(t.as_py() or b"") for t in texts]
            rows = np.concatenate([runs for runs, _ in found]) if found else np.zeros((0, 3), np.int64)
            offsets = np.cumsum([0, *[len(runs) for runs, _ in found]])
            values = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(run_type))
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            text = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, text], ["doc_id", "runs", "text"])

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
              "runs array<struct<start: long, length: long, period: long>>, text string")
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run (ties: the first, then the shorter period), and digests of
    all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(documents).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
