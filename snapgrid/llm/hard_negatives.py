"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

The vectors are scaled to whole numbers, so scores are exact and ties are real. A first pass finds each anchor's
positives, its best rows of the same label; a second pass finds, for each positive, the best rows of
other labels whose scores lie within a window below the positive's.

* A block of anchors times a batch of rows is one tile. Strassen's recursion multiplies tiles with seven products of
  half-size tiles instead of eight, padded with zeros where a side is odd; all additions are of whole numbers.
* Each task keeps one small heap per anchor (second pass: per anchor and window) over all of its tiles. What doesn't beat
  the heap's last entry is dropped at once. Heaps of different tasks merge into the same result in any order.
* Anchors are sent to the tasks in parts of at most about ``ANCHORS`` rows, each with its own passes,
  so neither the driver nor a task holds more, however many anchors there are.

Rows with a null label, id or vector, or with a component that is null, not finite or 2**18 or more in size, take no part.
A shorter vector counts as ending in zeros. Repeated rows count once, and a row is never compared with rows of
its own id. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.store import stored

SCALE = 256
LARGEST = 2.0 ** 18
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these percentages of the positive's.
WINDOW = (50, 95)
ANCHORS = 1 << 14
ANCHOR_BLOCK = 256
ROW_BLOCK = 4096
# Sides of tiles that are multiplied directly.
LEAF = 32
_NONE = np.iinfo(np.int64).min


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two small tiles. Floating-point units are faster and exact as long as
    no sum can reach 2**53."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion."""
    rows, columns = a.shape[0], b.shape[1]
    if min(*a.shape, columns) <= LEAF:
        return _product(a, b)
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) for x in (a, b))
    (a11, a12), (a21, a22), (b11, b12), (b21, b22) = (np.hsplit(half, 2) for x in (a, b) for half in np.vsplit(x, 2))
    both, low, right = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    left, top = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    under, over = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[both + left - top + over, right + top], [low + left, both - low + right + under]])[:rows, :columns]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Scaled whole-number vectors as rows of at least ``width`` components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), dtype=np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * values).astype(np.int64)
    return out


class Heaps:
    """The best ``size`` (score, id) pairs of each of ``count`` queries; of equal scores, the smaller id."""

    def __init__(self, count: int, size: int):
        self.scores = np.full((count, size), _NONE)
        self.ids = np.zeros((count, size), dtype=np.int64)

    def add(self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer one row of scores to each query from ``first`` on; ``ids`` has no repeated row."""
        size = self.scores.shape[1]
        mine = slice(first, first + len(scores))
        allowed = allowed & (scores >= self.scores[mine, -1:])
        crowded = np.flatnonzero(allowed.sum(axis=1) > size)
        if len(crowded):
            some = np.where(allowed[crowded], scores[crowded], _NONE)
            allowed[crowded] &= some >= np.partition(some, -size, axis=1)[:, -size:].min(axis=1)[:, None]
        query, at = np.nonzero(allowed)
        if not len(query):
            return
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, size)])
        score = np.concatenate([scores[allowed], self.scores[mine][touched].ravel()])
        id_ = np.concatenate([ids[at], self.ids[mine][touched].ravel()])
        order = np.lexsort((id_, ~score, query))  # ~ turns the order around without overflow
        query, score, id_ = query[order], score[order], id_[order]
        new = np.ones(len(query), dtype=bool)
        new[1:] = (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (id_[1:] != id_[:-1]) | (score[1:] == _NONE)
        query, score, id_ = query[new], score[new], id_[new]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < size
        self.scores[first + query[kept], place[kept]] = score[kept]
        self.ids[first + query[kept], place[kept]] = id_[kept]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, place = np.nonzero(self.scores != _NONE)
        return query, self.scores[query, place], self.ids[query, place]


def _tiles(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple]:
    """(first anchor, scores, ids, labels) for each block of anchors and of rows, repeated rows left out."""
    for batch in batches:
        for start in range(0, len(batch), ROW_BLOCK):
            part = batch.slice(start, ROW_BLOCK)
            rows = _matrix(part.column("vector"), anchors.shape[1])
            ids, labels = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "label"))
            known, first = np.unique(ids, return_index=True)
            if len(known) < len(ids):
                _, first = np.unique(np.column_stack([ids, labels, rows]), axis=0, return_index=True)
            rows, ids, labels = rows[first].T, ids[first], labels[first]
            padded = np.pad(anchors, [(0, 0), (0, len(rows) - anchors.shape[1])])
            for at in range(0, len(anchors), ANCHOR_BLOCK):
                yield at, multiply(padded[at:at + ANCHOR_BLOCK], rows), ids, labels


def _merged(found: DataFrame, by: list[str], size: int) -> DataFrame:
    """The best entries over the heaps of all tasks, with their ``place`` from 0."""
    entry = F.struct((-F.col("score")).alias("below"), F.col("id"))
    best = found.groupBy(*by).agg(F.slice(F.array_sort(F.collect_set(entry)), 1, size).alias("best"))
    return best.select(*by, F.posexplode("best").alias("place", "entry")).select(
        *by, "place", F.col("entry.id").alias("id"), (-F.col("entry.below")).alias("score"))


def _part(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Positives and negatives of one part of the anchors."""
    context = rows.sparkSession.sparkContext
    table = anchors.toArrow().combine_chunks()
    vectors, (anchor_ids, anchor_labels) = table.column("vector").combine_chunks(), (
        table.column(c).to_numpy().astype(np.int64) for c in ("id", "label"))
    sent = context.broadcast((_matrix(vectors, 1), anchor_ids, anchor_labels))

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, own, label = sent.value
        heaps = Heaps(len(own), POSITIVES)
        for at, scores, ids, labels in _tiles(batches, matrix):
            mine = slice(at, at + len(scores))
            heaps.add(at, scores, (labels == label[mine, None]) & (ids != own[mine, None]), ids)
        query, score, id_ = heaps.entries()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, score, id_)], ["anchor", "score", "id"])

    found = stored(_merged(rows.mapInArrow(positives, "anchor long, score long, id long"), ["anchor"], POSITIVES), "positives")
    goals = np.full((len(anchor_ids), POSITIVES), _NONE)
    for row in found.select("anchor", "place", "score").toArrow().to_batches():
        anchor, place, score = (row.column(c).to_numpy() for c in range(3))
        goals[anchor, place] = score
    windows = context.broadcast(goals)

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, own, label = sent.value
        goal = windows.value
        low, high = -(-WINDOW[0] * goal // 100), WINDOW[1] * goal // 100
        heaps = [Heaps(len(own), NEGATIVES) for _ in range(POSITIVES)]
        for at, scores, ids, labels in _tiles(batches, matrix):
            mine = slice(at, at + len(scores))
            other = (labels != label[mine, None]) & (ids != own[mine, None])
            for place, heap in enumerate(heaps):
                inside = (scores >= low[mine, place, None]) & (scores <= high[mine, place, None]) & (goal[mine, place, None] != _NONE)
                heap.add(at, scores, other & inside, ids)
        for place, heap in enumerate(heaps):
            query, score, id_ = heap.entries()
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (query, np.full(len(query), place, np.int32), score, id_)], ["anchor", "positive", "score", "id"])

    near = _merged(rows.mapInArrow(negatives, "anchor long, positive int, score long, id long"), ["anchor", "positive"], NEGATIVES)
    names = rows.sparkSession.createDataFrame(pa.table({"anchor": np.arange(len(anchor_ids)), "anchor_id": anchor_ids}))
    matched = found.select("anchor", F.col("place").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(matched, ["anchor", "positive"]).join(names, "anchor").select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def mine_negatives(table: DataFrame, is_anchor: Column, id_: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``table``
    that ``is_anchor`` picks, each against all rows. An anchor without positives gives no row."""
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sound = F.forall(vector, lambda x: F.abs(x) < LARGEST) & F.col(id_).isNotNull() & F.col(label).isNotNull()
    rows = table.where(sound).select(F.col(id_).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                     F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    # Each row costs one product with every anchor, so the rows are spread over all tasks.
    rows = stored(rows.repartition(tasks), "vectors")
    anchors = rows.where("anchor").dropDuplicates(["id"])
    parts = math.ceil(anchors.count() / ANCHORS)
    rows = rows.select("id", "label", "vector")
    found = None
    for part in range(max(parts, 1)):
        mined = stored(_part(rows, anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))) == part)), "hard-negatives")
        found = mined if found is None else found.union(mined)
    return found
