"""Keep or drop documents by rule statistics and an isolation forest over them.

Each text gets counts that simple rules use: words, symbols, repeated lines and repeated
word sequences. Two fixed rules drop the plainly bad texts. For the rest, an isolation
forest cuts the space of statistics at random until few good texts are left in a part; a
text that few cuts set apart from the good ones has a short path and is unusual. The score
beyond which a text is dropped is calibrated on labelled rows.

Nulls count as empty texts. Without labelled rows of both kinds there is no threshold and
only the fixed rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgrid.llm.words import SEPARATOR, Texts, find_words, mix, sequence_hashes, text_slices
from snapgrid.sources.tables import read_table

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Labelled rows that fit the forest and its threshold, at most.
LABELLED_ROWS = 20_000

_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE = ("n_lines", "n_upper", "n_marks")
_COUNTS = T.StructType([T.StructField(name, T.LongType()) for name in (*_BASE, *_MORE)])

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_MARK = np.isin(np.arange(256), list(b"!?;:=_^~@\\/{}[]"))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SPACES = b" \t\n\v\f\r"


def _per_text(flags: np.ndarray, texts: Texts) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[texts.starts[1:]] - total[texts.starts[:-1]]


def _repeated_words(text: np.ndarray, words: np.ndarray, texts: int) -> np.ndarray:
    """Words of each text inside a window of words that the text holds more than once."""
    window = sequence_hashes(words, WINDOW_WORDS)
    whole = text[WINDOW_WORDS - 1:] == text[:len(window)]
    at = np.flatnonzero(whole)
    key = mix(window[at] ^ mix(text[at].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[again] += 1
    np.subtract.at(change, again + WINDOW_WORDS, 1)
    return np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=texts)


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it; and all its lines."""
    raw = texts.data.tobytes()
    out = np.zeros((2, len(texts)), dtype=np.int64)
    for i, (begin, end) in enumerate(zip(texts.starts[:-1], texts.starts[1:])):
        lines = raw[begin:end].split(b"\n")
        filled = [line for line in lines if line.strip(_SPACES)]
        out[:, i] = len(filled) - len(set(filled)), len(filled)
    return out


def count_statistics(column: pa.Array) -> pa.StructArray:
    """The rule statistics of each text of a column."""
    parts = []
    for texts in text_slices(column):
        words = find_words(texts)
        repeated, lines = _repeated_lines(texts)
        parts.append(np.stack([
            words.per_text(len(texts)),
            _per_text(_CHARACTER[texts.data] & ~SEPARATOR[texts.data], texts),
            _per_text(_SYMBOL[texts.data], texts),
            repeated,
            _repeated_words(words.text, words.hash, len(texts)),
            lines,
            _per_text(_UPPER[texts.data], texts),
            _per_text(_MARK[texts.data], texts),
        ]))
    counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(_COUNTS), 0))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], _COUNTS.names)


def with_statistics(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each document beside the rule statistics of its text."""
    def count(text: pa.Array) -> pa.Array:
        return count_statistics(text)

    found = F.arrow_udf(count, _COUNTS)(F.col("text")).alias("found")
    return documents.select(*columns, found).select(*columns, "found.*")


def fails_base() -> F.Column:
    """The fixed rules: too few words, or too many words in repeated sequences."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits: ratios, so that the length of a text alone is never unusual."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.stack([
        np.minimum(counts["word_chars"] / words / 20, 1),
        np.minimum(counts["n_symbols"] / words, 1),
        counts["n_upper"] / chars,
        np.minimum(counts["n_marks"] / words, 1),
    ], axis=1)


def _mean_path(rows: np.ndarray) -> np.ndarray:
    """Mean depth at which random splits set one of ``rows`` rows apart."""
    rows = np.asarray(rows, dtype=float)
    more = np.maximum(rows, 2)
    return np.where(rows < 2, 0.0, np.where(rows == 2, 1.0, 2 * (np.log(more - 1) + np.euler_gamma) - 2 * (more - 1) / more))


@dataclass
class IsolationForest:
    """Random splits of the unit cube, as arrays over all nodes of all trees. The left child
    of a node follows it; ``child`` is the way from there to the right one. A leaf has feature
    -1 and its path length."""

    roots: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    sample: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        limit = 4 * rows.shape[1]
        nodes, roots = [], []

        def grow(part: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> int:
            me = len(nodes)
            nodes.append([-1, 0.0, 0, depth + float(_mean_path(len(part)))])
            if depth < limit and len(part) > 1:
                feature = int(rng.integers(len(low)))
                split = rng.uniform(low[feature], high[feature])
                below = part[:, feature] <= split
                inner_high, inner_low = high.copy(), low.copy()
                inner_high[feature] = inner_low[feature] = split
                left = grow(part[below], low, inner_high, depth + 1)
                right = grow(part[~below], inner_low, high, depth + 1)
                nodes[me][:3] = feature, split, right - left
            return me

        width = rows.shape[1]
        for _ in range(trees):
            grown = len(nodes)
            grow(rows[rng.choice(len(rows), sample, replace=False)], np.zeros(width), np.ones(width), 0)
            roots.append(grown)
        feature, split, child, path = map(np.array, zip(*nodes))
        return cls(np.array(roots), feature, split, child, path, sample)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the higher, the fewer splits set the row apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := self.feature[at] >= 0).any():
                right = rows[every, self.feature[at]] > self.split[at]
                at = np.where(inner, at + 1 + np.where(right, self.child[at], 0), at)
            total += self.path[at]
        return 2.0 ** (-total / len(self.roots) / max(float(_mean_path(self.sample)), 1e-9))


def best_threshold(scores: np.ndarray, bad: np.ndarray) -> float:
    """The score above which calling rows bad makes the fewest errors."""
    order = np.argsort(-scores, kind="stable")
    gain = np.cumsum(np.where(bad[order], 1, -1))
    ends = np.flatnonzero(np.r_[scores[order][1:] != scores[order][:-1], True])
    best = ends[np.argmax(gain[ends])]
    below = scores[order][best + 1] if best + 1 < len(scores) else scores[order][best] - 1e-9
    return float((scores[order][best] + below) / 2)


def fit_forest(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[IsolationForest, float] | None:
    """A forest over good documents and its threshold, from at most ``rows`` labelled ones."""
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows))
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = with_statistics(known, "quality").where(~fails_base()).toPandas()
    values = features({c: found[c].to_numpy() for c in _COUNTS.names})
    order = np.lexsort(values.T)
    values, bad = values[order], found["quality"].to_numpy()[order] == 0
    if bad.all() or not bad.any():
        return None
    forest = IsolationForest.fit(values[~bad])
    return forest, best_threshold(forest.scores(values), bad)


def apply_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its rule statistics, ``base_failed``, ``kept`` and the forest's
    ``anomaly_score`` (null without a forest)."""
    model = fit_forest(documents, labels)
    counted = with_statistics(documents, "doc_id").withColumn("base_failed", fails_base())
    if model is None:
        score = F.lit(None).cast("double")
    else:
        forest, _ = model

        def unusual(counts: pa.Array) -> pa.Array:
            values = {c: counts.field(c).to_numpy(zero_copy_only=False) for c in _COUNTS.names}
            return pa.array(forest.scores(features(values)), pa.float64())

        score = F.arrow_udf(unusual, T.DoubleType())(F.struct(*_COUNTS.names))
    kept = ~F.col("base_failed")
    if model is not None:
        kept = kept & (F.col("anomaly_score") <= model[1])
    return counted.withColumn("anomaly_score", score).select("doc_id", *_BASE, "base_failed", kept.alias("kept"), "anomaly_score")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and the decision for every document of a data folder."""
    return apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
