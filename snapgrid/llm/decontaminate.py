"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names (capitalised words inside a sentence) and units after a
number turn into typed slots, everything else into lower-case words. A capitalised word that opens
a sentence may be a name or not, so windows are hashed with both readings of it. Where names
follow it, an item is also read with all of them as one name. Windows of a template are hashed and
joined with those of the benchmark. Windows of one item that match at the same distance belong
together. They count as the item when they cover enough of it and their slots are consistent:
wherever the item repeats a value, the document repeats its own value. So a question with other
figures is found, and a text with the same outline but unrelated figures is not. A copy with a few
changed values is found all the same: by most slots having the item's own values, by a long enough
piece that is verbatim, or by one twice as long that is consistent.

Null and empty texts hold nothing. An item shorter than a window is looked for as a whole; one
without words never matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from snapgrid.llm.bits import HashBits
from snapgrid.llm.store import stored
from snapgrid.llm.words import Texts, find_words, mix, text_slices
from snapgrid.sources.tables import read_table

WINDOW = 8
# Template words of an item that a document must hold in one piece: so many, or the whole item.
LEAST_WORDS = 13
# Readings of windows that are hashed at a time.
PART_READINGS = 1 << 17

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr hrs day days week weeks month months year years "
         "hour hours minute minutes second seconds meter meters metre metres mile miles gram grams liter liters litre litres "
         "percent dollar dollars cent cents euro euros pound pounds usd eur").split()

_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_NOT_WORD = np.ones(256, dtype=bool)
_NOT_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_STOP = np.isin(np.arange(256), list(b".!?:\n"))
_NUMBER, _NAME, _UNIT = (mix(np.array([k], dtype=np.uint64))[0] for k in (1, 2, 3))


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(find_words(next(text_slices(pa.array([" ".join(words)]))), lower=True, separator=_NOT_WORD).hash)


_UNIT_HASHES = _hashes(UNITS)


def templates(texts: Texts, joined: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The template words of each text: text, hash, for slots the value (0 for words), and for
    words that may also be a name its value (0 for others). Neighbouring slots of one type are one
    slot. ``joined`` says which sentence openings are one name with the names after them: none,
    the ``first`` of each text or ``all``."""
    words = find_words(texts, lower=True, separator=_NOT_WORD)
    if not len(words.text):
        return words.text, words.hash, words.hash, words.hash
    first = texts.data[words.begin]
    number = _DIGIT[first]
    # Upper-case letters: A to Z, and the accented ones that two bytes from C3 80 to C3 9E write.
    second = texts.data[np.minimum(words.begin + 1, len(texts.data) - 1)]
    upper = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    stops = np.concatenate(([0], np.cumsum(_STOP[texts.data])))
    opens = np.ones(len(first), dtype=bool)
    opens[1:] = (words.text[1:] != words.text[:-1]) | (stops[words.begin[1:]] > stops[words.end[:-1]])
    after_number = np.zeros(len(first), dtype=bool)
    after_number[1:] = number[:-1] & ~opens[1:]
    unit = after_number & np.isin(words.hash, _UNIT_HASHES)
    leads = np.zeros(len(first), dtype=bool)
    if joined:
        leads[:-1] = (upper & opens)[:-1] & (upper & ~opens & ~unit)[1:]
    if joined == "first":
        leads[1:] &= words.text[1:] != words.text[:-1]
    hashes = np.select([number, unit, upper & (~opens | leads)], [_NUMBER, _UNIT, _NAME], words.hash)
    slot = hashes != words.hash
    new = np.ones(len(first), dtype=bool)
    new[1:] = ~(slot[1:] & (hashes[1:] == hashes[:-1])) | (words.text[1:] != words.text[:-1]) | leads[1:]
    at = np.flatnonzero(new)
    place = np.arange(len(first)) - np.repeat(at, np.diff(np.r_[at, len(first)]))
    values = np.add.reduceat(np.where(slot, mix(words.hash + place.astype(np.uint64)), 0).astype(np.uint64), at)
    return words.text[at], hashes[at], values, np.where(upper & ~slot, mix(words.hash), 0).astype(np.uint64)[at]


def _readings(at: np.ndarray, size: int, hashes: np.ndarray, either: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that begin ``at`` these words, once for each reading: where each begins, its
    hash, and a bit for each word that is read as a name though it may be a plain one."""
    window, named = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=np.int64)
    for k in range(size):
        before, both = mix(window), np.flatnonzero(either[at + k])
        window = before + hashes[at + k]
        if len(both):
            window = np.concatenate((window, before[both] + _NAME))
            named = np.concatenate((named, named[both] | 1 << k))
            at = np.concatenate((at, at[both]))
    return at, mix(window + np.uint64(size)), named


def _windows(texts: Texts, sizes: list[int], joined: str = "") -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, Callable[[np.ndarray], list[np.ndarray]]]]:
    """For each size, in parts: the text, place in it and hash of each reading of each window that
    isn't all slots, and a function that gives the slot values of some of them."""
    text, hashes, values, names = templates(texts, joined)
    starts = np.searchsorted(text, np.arange(len(texts) + 1))
    either = names != 0
    words, open_ = (np.concatenate(([0], np.cumsum(flag))) for flag in (values == 0, either))
    for size in sizes:
        count = max(0, len(text) - size + 1)
        begin = np.flatnonzero((text[size - 1:][:count] == text[:count]) & (words[size:][:count] > words[:count]))
        # Each word with two readings doubles the readings of its windows; parts bound the memory.
        readings = np.cumsum(1 << (open_[begin + size] - open_[begin]))
        for part in np.split(begin, np.flatnonzero(np.diff(readings // PART_READINGS)) + 1):
            at, window, named = _readings(part, size, hashes, either)
            plain = words[at + size] - words[at] > np.bitwise_count(named)
            at, window, named = at[plain], window[plain], named[plain]

            def slots(kept: np.ndarray, at: np.ndarray = at, named: np.ndarray = named, size: int = size) -> list[np.ndarray]:
                bits = np.arange(size)
                return [np.where(n >> bits & 1, names[i:i + size], values[i:i + size]).view(np.int64) for i, n in zip(at[kept], named[kept])]

            yield size, text[at], at - starts[text[at]], window, slots


# The ways to join names that an item is read in, each with the one before it.
_LESS_JOINED = {"": "", "first": "", "all": "first"}
_SCHEMA = "place int, size int, window long, slots array<long>"


def _window_rows(rows: DataFrame, key: str, sizes: list[int], wanted: HashBits | None = None, joined: str = "") -> DataFrame:
    """(key, place, size, window, slots) for the windows of each text that ``wanted`` may hold;
    without it, those of a benchmark: full windows, or the whole text if it is shorter."""
    context = rows.sparkSession.sparkContext
    filter_ = context.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                length = None
                if filter_.value is None:
                    length, other = (np.bincount(templates(texts, way)[0], minlength=len(texts)) for way in (joined, _LESS_JOINED[joined]))
                    if joined:
                        length[length == other] = 0  # reads like the one before
                for size, text, place, window, slots in _windows(texts, sizes, joined):
                    kept = np.flatnonzero(filter_.value.holds(window) if length is None else (size == np.minimum(length[text], WINDOW)))
                    if len(kept):
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(key).take(pa.array(text[kept] + texts.first)), pa.array(place[kept], pa.int32()), pa.array(np.full(len(kept), size), pa.int32()),
                             pa.array(window[kept].view(np.int64)), pa.array(slots(kept), pa.list_(pa.int64()))], [key, "place", "size", "window", "slots"])

    return rows.select(key, "text").mapInArrow(find, f"{key} {rows.schema[key].dataType.simpleString()}, {_SCHEMA}")


def _longest(words: dict[int, tuple[int, int]], verbatim: bool) -> int:
    """The length of the longest run of neighbouring places whose slots have the item's own values
    or, if they needn't be ``verbatim``, one value for each of the item's."""
    longest = begin = 0
    last: int | None = None
    seen: dict[int, tuple[int, int]] = {}
    for place, (own, value) in sorted(words.items()):
        if last is None or place != last + 1:
            begin, seen = place, {}
        if own and verbatim and own != value:
            begin = place + 1
        elif own and not verbatim:
            # A run can't go back to where the item's value had another value.
            other, before = seen.get(own, (value, -1))
            if other != value:
                begin = max(begin, before + 1)
            seen[own] = value, place
        last = place
        longest = max(longest, place + 1 - begin)
    return longest


def _mostly_copied(windows: list | None) -> bool:
    """Whether matched windows whose slots aren't consistent are a copy with some changed values;
    true for null, which stands for consistent ones."""
    if windows is None:
        return True
    words: dict[int, tuple[int, int]] = {}
    for start, slots in windows:
        for place, (own, value) in enumerate(slots, start):
            # A word that is the same as a plain one needs no value.
            if place not in words or not own:
                words[place] = own, value
    kept = [own == value for own, value in words.values() if own]
    return 2 * sum(kept) >= len(kept) or _longest(words, True) >= LEAST_WORDS or _longest(words, False) >= 2 * LEAST_WORDS


def find_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, matched_words, verbatim) for each benchmark item that a document holds;
    ``verbatim`` says whether its slots have the item's own values."""
    readings = [_window_rows(benchmark, "item_id", list(range(1, WINDOW + 1)), joined=joined).withColumn("joined", F.lit(joined))
                for joined in _LESS_JOINED]
    items = stored(readings[0].union(readings[1]).union(readings[2]), "benchmark-windows")
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())
    found = _window_rows(documents, "doc_id", sizes, HashBits.collect(items, "window"))
    length = items.groupBy("item_id", "joined").agg((F.max("place") + F.max("size")).alias("item_words"))
    items = items.join(length, ["item_id", "joined"]).select("item_id", "joined", "item_words", "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    matched = found.join(items, "window").withColumn("distance", F.col("place") - F.col("item_place"))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda pair: pair["item_slots"] != 0)
    placed = F.struct("item_place", F.arrays_zip("item_slots", "slots").alias("slots"))
    together = matched.groupBy("doc_id", "item_id", "joined", "item_words", "distance").agg(
        (F.countDistinct("place") + F.first("size") - 1).alias("matched_words"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
        F.collect_set(placed).alias("windows"))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_slots")))
    enough = F.col("matched_words") >= F.least(F.lit(LEAST_WORDS), F.col("item_words"))
    verbatim = F.forall("pairs", lambda pair: pair["item_slots"] == pair["slots"])
    return together.where(enough).where(F.udf(_mostly_copied, BooleanType())(F.when(~consistent, F.col("windows")))).groupBy("doc_id", "item_id").agg(
        F.max("matched_words").alias("matched_words"), F.max(verbatim).alias("verbatim"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept. Texts decide, not ids: rows
    with a null id can go, and a clean row stays beside another one with its id."""
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("doc_id"), "text")
    found = stored(find_benchmark(rows.select("doc_id", "text"), benchmark).select("doc_id").distinct(), "contaminated")
    return rows.join(found, "doc_id", "left_anti").select("document.*")


def decontaminate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in the documents of a data folder."""
    return find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
