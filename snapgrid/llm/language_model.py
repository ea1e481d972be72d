"""Score texts with a two-word language model held in a log-frequency Bloom filter.

The filter holds words and word pairs with their counts. A count is rounded to a level, the
number of doublings, and a pair is entered once for each level up to its own; the highest level
found by repeated probes gives the count back. Levels stand for the mean logarithm of the
counts that they round. The probability of a word mixes its share after the word before it
with its share of all words.

The filter grows with what it holds, so every word and pair of the training texts is in it. A
small filter is broadcast. A larger one stays in parts on the executors: slices of texts send
each of their words and pairs once to the part that may hold it, and get the levels back.

The plain word score beside it is exact. The most frequent words' counts are broadcast, the
others are joined. Documents are held out of training by a checksum of their id; a null id is
never held out. Null texts are empty: they consist of the end that every text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.llm.store import stored
from snapgrid.llm.words import Texts, find_words, mix, text_slices
from snapgrid.sources.tables import read_table

FOLDS = 7
HELD_OUT_FOLD = 2
# The filter: segments of two to the power of so many bits, and at least so many bits per entry.
SEGMENT_BITS = 16
BITS_PER_ENTRY = 8
# The largest filter that is broadcast, and the largest part of a larger one, in bytes.
BROADCAST_BYTES = 1 << 27
PART_BYTES = 1 << 23
PROBES = 4
# Words whose exact counts are broadcast.
FREQUENT_WORDS = 200_000
LEVELS = 48
# How many words a word's own followers must outweigh before they count for more than half.
BACKGROUND = 1000.0
# Words that a task counts before it passes the counts on.
COUNTED_WORDS = 2_000_000

_END, _START = np.uint64(2), np.uint64(3)
_PAIR = np.uint64(1)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text and its end: text, hash, and hash of the pair with the word before
    (or the text's start). Word hashes are even, pair hashes odd."""
    words = find_words(texts, lower=True)
    count = words.per_text(len(texts))
    last = np.cumsum(count + 1) - 1
    text = np.repeat(np.arange(len(texts)), count + 1)
    word = np.full(len(text), _END, dtype=np.uint64)
    inside = np.ones(len(text), dtype=bool)
    inside[last] = False
    word[inside] = words.hash & ~_PAIR
    before = np.concatenate(([_START], word[:-1]))
    before[last[:-1] + 1] = _START
    return text, word, mix(mix(before) + word) | _PAIR


def count_ngrams(documents: DataFrame) -> DataFrame:
    """(ngram, count) of the words and pairs in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            ngram, found = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(ngram.view(np.int64)), pa.array(found)], ["ngram", "count"])

        for batch in batches:
            for texts in text_slices(batch.column("text")):
                held.extend(tokens(texts)[1:])
                if sum(map(len, held)) >= COUNTED_WORDS:
                    yield flush()
        if held:
            yield flush()

    return documents.select("text").mapInArrow(count, "ngram long, count long").groupBy("ngram").agg(F.sum("count").alias("count"))


def _places(ngram: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The bits of an n-gram at a level, one column for each probe, within its segment."""
    mixed = mix(ngram + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.stack([(mixed >> np.uint64(16 * k)) & np.uint64(0xFFFF) for k in range(PROBES)], axis=1).astype(np.int64)


class LogFrequencyFilter:
    """``bits``: a row of bytes for each segment from the segment ``first`` on. The leading
    ``width`` bits of an n-gram name its segment."""

    def __init__(self, bits: np.ndarray, width: int, first: int = 0):
        self.bits, self.width, self.first = bits, width, first

    def _holds(self, ngram: np.ndarray, level: np.ndarray) -> np.ndarray:
        segment = (ngram >> np.uint64(64 - self.width)).astype(np.int64)[:, None] - self.first
        place = _places(ngram, level)
        return ((self.bits[segment, place >> 3] >> (place & 7).astype(np.uint8)) & 1).all(axis=1)

    def levels(self, ngram: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 if it isn't held."""
        level = np.zeros(len(ngram), dtype=np.uint8)
        open_ = np.arange(len(ngram))
        while len(open_):
            open_ = open_[self._holds(ngram[open_], level[open_] + 1)]
            level[open_] += 1
            open_ = open_[level[open_] < LEVELS - 1]
        return level


def _segments(counts: DataFrame) -> tuple[DataFrame, int, np.ndarray]:
    """The filter over (ngram, count) as (segment, bits), each segment built by one task; how many
    leading bits of an n-gram name its segment; and the count that a level stands for, for words
    and for pairs."""
    levelled = counts.select("ngram", "count", (F.floor(F.log2("count") + 1e-9) + 1).cast("int").alias("level"))
    levels = levelled.groupBy((F.col("ngram") % 2 != 0).alias("pair"), "level").agg(
        F.count("*").alias("ngrams"), (F.sum(F.col("count") * F.ln("count")) / F.sum("count")).alias("mean")).collect()
    stands_for = np.zeros((2, LEVELS))
    for row in levels:
        stands_for[int(row["pair"]), row["level"]] = np.exp(row["mean"])
    entries = sum(row["ngrams"] * row["level"] for row in levels)
    width = max(1, (entries * BITS_PER_ENTRY - 1 >> SEGMENT_BITS).bit_length())

    def segment(key: tuple, table: pa.Table) -> pa.Table:
        level = table["level"].to_numpy()
        ngram = np.repeat(table["ngram"].to_numpy().view(np.uint64), level)
        below = np.arange(len(ngram)) - np.repeat(np.cumsum(level) - level, level) + 1
        bits = np.zeros(1 << SEGMENT_BITS, dtype=np.uint8)
        bits[_places(ngram, below).ravel()] = 1
        return pa.table({"segment": [key[0].as_py()], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    named = levelled.select(F.shiftrightunsigned("ngram", 64 - width).alias("segment"), "ngram", "level")
    return named.groupBy("segment").applyInArrow(segment, "segment long, bits binary"), width, stands_for


def _empty(segments: int) -> np.ndarray:
    return np.zeros((segments, 1 << (SEGMENT_BITS - 3)), dtype=np.uint8)


def _with_levels(slices: DataFrame, segments: DataFrame, width: int) -> DataFrame:
    """Add ``levels`` to ``slices`` (slice, doc_id, held_out, text; the last three are lists): for
    each part of the filter, the levels of the slice's distinct n-grams in it, in order."""
    part_width = max(0, width + SEGMENT_BITS - 3 - (PART_BYTES.bit_length() - 1))
    in_part = width - part_width

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, column in zip(batch.column("slice"), batch.column("text")):
                for texts in text_slices(column.values, 1 << 31):
                    ngram = np.unique(np.concatenate(tokens(texts)[1:]))
                    part = (ngram >> np.uint64(64 - width) >> np.uint64(in_part)).astype(np.int64)
                    begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                    asked = [x.tobytes() for x in np.split(ngram, begin[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(part[begin]), pa.array(np.full(len(begin), number.as_py())), pa.array(np.zeros(len(begin), dtype=np.int64)),
                                                      pa.array(asked, pa.binary())], ["part", "slice", "segment", "data"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, filter_ = None, None
        for batch in batches:
            found = []
            for part, number, segment, data in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                if part != current:
                    current, filter_ = part, LogFrequencyFilter(_empty(1 << in_part), width, part << in_part)
                if number < 0:
                    filter_.bits[segment - filter_.first] = np.frombuffer(data.as_buffer(), dtype=np.uint8)
                else:
                    found.append((number, part, filter_.levels(np.frombuffer(data.as_buffer(), dtype=np.uint64)).tobytes()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))], ["slice", "part", "levels"])

    # In each part, its segments come before the slices that ask.
    held = segments.select(F.shiftright("segment", in_part).alias("part"), F.lit(-1).cast("long").alias("slice"), "segment", F.col("bits").alias("data"))
    asked = slices.select("slice", "text").mapInArrow(ask, "part long, slice long, segment long, data binary")
    answers = held.union(asked).repartition("part").sortWithinPartitions("part", "slice").mapInArrow(answer, "slice long, part long, levels binary")
    levels = answers.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("part", "levels"))).alias("levels"))
    return slices.join(levels.select("slice", F.col("levels.levels").alias("levels")), "slice")


def score_documents(documents: DataFrame) -> DataFrame:
    """One row per document: whether it was held out of training, its words (end included), how
    many of them training has, the number of words in training, the plain word score and the
    model's ``score``, both the log10 probability of the text."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    ngrams = count_ngrams(documents.where(~held_out))
    counts = stored(ngrams, "ngram-counts")
    words = counts.where("ngram % 2 = 0")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = words.orderBy(F.desc("count"), "ngram").limit(FREQUENT_WORDS).toArrow().sort_by("ngram")
    context = documents.sparkSession.sparkContext
    segments, width, stands_for = _segments(counts)
    bits = None
    if 1 << (width + SEGMENT_BITS - 3) <= BROADCAST_BYTES:
        bits = _empty(1 << width)
        for row in segments.toLocalIterator():
            bits[row["segment"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    model = context.broadcast((bits, frequent["ngram"].to_numpy(), frequent["count"].to_numpy()))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def scores(texts: Texts, doc_id: pa.Array, held: pa.Array, row: int, levels: np.ndarray | None = None) -> pa.RecordBatch:
        """Rows for some texts, numbered from ``row`` on; ``levels`` are those of their distinct
        n-grams in order, if the filter isn't here."""
        bits, known, known_count = model.value
        text, word, pair = tokens(texts)
        n = len(texts)
        ngram, back = np.unique(np.concatenate((word, pair)), return_inverse=True)
        if levels is None:
            levels = LogFrequencyFilter(bits, width).levels(ngram)
        alone, together = np.split(stands_for[(ngram & _PAIR).astype(np.int64), levels][back], 2)
        share = (alone + 1) / (total + distinct + 1)
        # The count of the word before; a start is followed as often as texts end.
        seen = np.concatenate((alone[-1:], alone[:-1]))
        seen[np.concatenate(([True], text[1:] != text[:-1]))] = alone[-1]
        together = np.minimum(together, np.minimum(seen, alone))
        chance = np.log10((together + BACKGROUND * share) / (seen + BACKGROUND))

        signed = word.view(np.int64)
        at = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
        hit = known[at] == signed if len(known) else np.zeros(len(word), dtype=bool)
        plain = np.where(hit, np.log10(known_count[at] + 1.0), 0.0) if len(known) else np.zeros(len(word))
        rare = np.searchsorted(text[~hit], np.arange(n + 1))
        return pa.RecordBatch.from_arrays([
            pa.array(row + np.arange(n)), doc_id, held,
            pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text, hit, minlength=n).astype(np.int64)),
            pa.array(np.bincount(text, plain, minlength=n)), pa.array(np.bincount(text, chance, minlength=n)),
            pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(signed[~hit]))],
            ["row", "doc_id", "held_out", "n_tokens", "known", "plain", "score", "rare"])

    def each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Texts, pa.Array, pa.Array, pa.Array]]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                yield row, texts, *(batch.column(name).slice(texts.first, len(texts)) for name in ("doc_id", "held_out", "text"))
                row += len(texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, texts, doc_id, held, _ in each_slice(batches):
            yield scores(texts, doc_id, held, row)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, *columns in each_slice(batches):
            lists = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for column in columns]
            yield pa.RecordBatch.from_arrays([pa.array([row]), *lists], ["slice", "doc_id", "held_out", "text"])

    def score_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, held, text, levels in zip(*(batch.column(name) for name in ("slice", "doc_id", "held_out", "text", "levels"))):
                for texts in text_slices(text.values, 1 << 31):
                    yield scores(texts, doc_id.values, held.values, row.as_py(), np.frombuffer(b"".join(levels.as_py()), dtype=np.uint8))

    result = f"row long, doc_id {id_type}, held_out boolean, n_tokens long, known long, plain double, score double, rare array<long>"
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    if bits is not None:
        scored = stored(texts.mapInArrow(score, result), "text-scores")
    else:
        slices = stored(texts.mapInArrow(cut, f"slice long, doc_id array<{id_type}>, held_out array<boolean>, text array<string>"), "text-slices")
        scored = stored(_with_levels(slices, segments, width).mapInArrow(score_slices, result), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("ngram")).join(words, "ngram").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1.0)).alias("rare_plain"))
    plain = F.col("plain") + F.coalesce("rare_plain", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), plain.alias("base_score"), "score")


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of a data folder."""
    return score_documents(read_table(spark, folder, "documents"))
