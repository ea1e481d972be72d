"""Grade how toxic documents are by ordinal regression on their words.

A cumulative-link model gives ``P(grade > k) = sigmoid(w . x - t_k)``: the word weights ``w``
are shared by all grades and only the thresholds ``t_k`` differ, so they keep their order.
The expected severity is the sum of these probabilities.

Labels say only whether a document is toxic. The words that set toxic documents apart give
the toxic ones a grade: 1, 2 or 3 by how many such words they hold. Null texts are empty.
Without labelled rows of both kinds nothing is known to be toxic and all severities are 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgrid.llm.quality_rules import best_threshold
from snapgrid.llm.store import stored
from snapgrid.llm.words import find_words, text_slices
from snapgrid.sources.tables import read_table

# Labelled rows that fit the model, at most.
LABELLED_ROWS = 10_000
# Words with a weight in the model, at most, and how many standard errors each must lean.
WORDS = 1_000
LEAN = 3.0
GRADES = 3
# More repeats of a word within a text tell nothing more, in fitting and in scoring.
MOST_REPEATS = 20

# Words here are runs of letters: punctuation and digits separate them too.
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def letter_words(texts) -> tuple[np.ndarray, np.ndarray]:
    """The text of each run of letters, and its hash in lower case."""
    words = find_words(texts, lower=True, separator=_NOT_LETTER)
    return words.text, words.hash


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Word hashes in order, their weights, the thresholds between grades, and the expected
    severity from which a document counts as toxic."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    limit: float = np.inf

    def severity(self, evidence: np.ndarray) -> np.ndarray:
        return _sigmoid(evidence[:, None] - self.thresholds).sum(axis=1)

    def evidence(self, text: np.ndarray, words: np.ndarray, texts: int) -> np.ndarray:
        """``w . x`` for each text, ``x`` being ``log(1 + count)`` of each model word, counted up to ``MOST_REPEATS``."""
        row, column, value = _counted(text, words, self.words)
        return np.bincount(row, self.weights[column] * value, minlength=texts)


def _counted(text: np.ndarray, words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in ``known`` and ``log(1 + count)`` for the known words of each text."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    hit = known[at] == words
    pair, count = np.unique(text[hit] * len(known) + at[hit], return_counts=True)
    return pair // len(known), pair % len(known), np.log1p(np.minimum(count, MOST_REPEATS))


def telling_words(held: DataFrame, texts: int, toxic: int, most: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The words whose presence differs most between toxic and other texts, by hash, and how many
    standard errors their log odds lie from even. ``held`` has the ``words`` of each text and
    whether it is ``toxic``; of these texts, ``toxic`` are. Only the words chosen reach the driver."""
    counts = held.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("with"), F.count_if(~F.col("toxic")).alias("without"))
    with_, without = F.col("with") + 0.5, F.col("without") + 0.5
    odds = F.ln(with_ / (toxic + 1 - with_)) - F.ln(without / (texts - toxic + 1 - without))
    leaning = counts.select("word", (odds / F.sqrt(1 / with_ + 1 / without)).alias("lean"))
    best = leaning.orderBy(F.abs("lean").desc(), "word").limit(most).toArrow()
    words, lean = best["word"].to_numpy().view(np.uint64), best["lean"].to_numpy()
    kept = np.flatnonzero((np.abs(lean) >= LEAN) | (np.arange(len(lean)) == 0))
    kept = kept[np.argsort(words[kept])]
    return words[kept], lean[kept]


def severity_grades(text: np.ndarray, words: np.ndarray, toxic: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """0 for texts that aren't toxic; for the others 1 up to ``GRADES``, in equal parts by how
    often they hold one of the ``telling`` words."""
    hits = np.bincount(text[np.isin(words, telling)], minlength=len(toxic))
    cuts = np.quantile(hits[toxic], np.arange(1, GRADES) / GRADES)
    return np.where(toxic, 1 + (hits[:, None] > cuts).sum(axis=1), 0)


def fit_ordinal(row: np.ndarray, column: np.ndarray, value: np.ndarray, grade: np.ndarray, columns: int,
                steps: int = 400, rate: float = 0.3, shrink: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds of the cumulative-link model, by adaptive gradient
    steps on its likelihood over a sparse matrix of (row, column, value)."""
    levels = int(grade.max())
    weights = np.zeros(columns)
    above = np.array([(grade > k).mean() for k in range(levels)])
    thresholds = -np.log(above / (1 - above))
    seen = [np.full(columns, 1e-8), np.full(levels, 1e-8)]
    every = np.arange(len(grade))
    for _ in range(steps):
        score = np.bincount(row, weights[column] * value, minlength=len(grade))
        # over[k] = P(grade > k - 1): from 1 for the lowest grade down to 0 above the highest
        over = np.column_stack([np.ones(len(grade)), _sigmoid(score[:, None] - thresholds), np.zeros(len(grade))])
        slope = over * (1 - over)
        chance = np.maximum(over[every, grade] - over[every, grade + 1], 1e-12)
        low, high = slope[every, grade] / chance, slope[every, grade + 1] / chance
        by_score = (high - low) / len(grade)
        by_threshold = (np.bincount(grade, low, levels + 1)[1:] - np.bincount(grade, high, levels + 1)[:levels]) / len(grade)
        by_weight = np.bincount(column, by_score[row] * value, minlength=columns) + shrink * weights
        for what, slope_of, total in ((weights, by_weight, seen[0]), (thresholds, by_threshold, seen[1])):
            total += slope_of**2
            what -= rate * slope_of / np.sqrt(total)
        thresholds[:] = np.maximum.accumulate(thresholds + 1e-6 * np.arange(levels))
    return weights, thresholds


def fit_model(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> SeverityModel | None:
    """The model fitted on at most ``rows`` labelled documents; of their words, only those that the
    model sees reach the driver."""
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(rows))

    def distinct_words(column: pa.Array) -> pa.Array:
        out = []
        for texts in text_slices(column):
            text, words = letter_words(texts)
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            for begin, end in zip(ends[:-1], ends[1:]):
                found, count = np.unique(words[begin:end], return_counts=True)
                out.append(np.repeat(found, np.minimum(count, MOST_REPEATS)).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    held = stored(known.select("doc_id", (F.col("toxic") > 0).alias("toxic"), F.arrow_udf(distinct_words, T.ArrayType(T.LongType()))("text").alias("words")),
                  "labelled-words")
    texts, toxic_texts = held.agg(F.count("*"), F.count_if("toxic")).first()
    if toxic_texts in (0, texts):
        return None
    telling, lean = telling_words(held, texts, toxic_texts)
    if not len(telling):
        return None

    def known_words(column: pa.Array) -> pa.Array:
        words = column.flatten().to_numpy()
        used = np.isin(words.view(np.uint64), telling)
        ends = np.cumsum(np.r_[0, column.value_lengths().to_numpy()])
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(used)][ends], pa.int32()), pa.array(words[used]))

    found = held.select("doc_id", "toxic", F.arrow_udf(known_words, T.ArrayType(T.LongType()))("words").alias("words"))
    found = found.toArrow().sort_by([("doc_id", "ascending")])
    toxic = found["toxic"].to_numpy()
    lists = found["words"].combine_chunks()
    words = lists.flatten().to_numpy().view(np.uint64)
    text = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    grade = severity_grades(text, words, toxic, telling[lean > 0])
    row, column, value = _counted(text, words, telling)
    weights, thresholds = fit_ordinal(row, column, value, grade, len(telling))
    model = SeverityModel(telling, weights, thresholds)
    severity = model.severity(model.evidence(text, words, len(toxic)))
    model.limit = best_threshold(severity, toxic)
    return model


def expected_severity(model: SeverityModel | None) -> F.Column:
    """The expected severity of the column ``text``."""
    if model is None:
        return F.lit(0.0)

    def grade(column: pa.Array) -> pa.Array:
        parts = [model.severity(model.evidence(*letter_words(texts), len(texts))) for texts in text_slices(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return F.arrow_udf(grade, T.DoubleType())(F.col("text"))


def _limit(model: SeverityModel | None) -> float:
    return model.limit if model else float("inf")


def grade_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``expected_severity`` from 0 to 3 and whether it is ``toxic``."""
    model = fit_model(documents, labels)
    graded = documents.select("doc_id", expected_severity(model).alias("expected_severity"))
    return graded.withColumn("toxic", F.col("expected_severity") > _limit(model))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't toxic, all columns kept."""
    model = fit_model(documents, labels)
    return documents.where(expected_severity(model) <= _limit(model))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document of a data folder."""
    return grade_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
