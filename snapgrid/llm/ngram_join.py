"""Link documents whose sets of word shingles are similar, and group what is linked.

The overlaps of all documents are the product of the sparse document-by-shingle matrix with
itself. Only a part of it is ever formed, and none that matters is left out:

* Documents with equal sets are one row of the matrix.
* Shingles are put in one order for all documents, rare ones first. Two sets as similar as
  asked share several shingles within the first part of both; their number and the length of
  that part follow from the sizes. Sets with fewer such shingles in common with any others
  drop out, and common passages seldom count.
* A column with many rows would give all pairs among them. Its rows are first compared with
  one row only, in rounds with another such row each; what these links already group together
  needs no comparison any more. The pairs that are left between groups are compared in full, but
  those that meet in several wide columns only in the first of these.
* Each set has a short sketch of parities. Sketches that differ in more places than similar
  sets can differ in shingles end a pair inside the join, before it is written anywhere.
* The overlap of a pair is counted over blocks of columns. After each block, pairs that can't
  reach the overlap that their sizes ask for are dropped.

Words are compared with A-Z in lower case. A text with fewer words than a shingle has the
whole sequence as its only one. Null and empty texts have none and are linked with nothing.
Rows with equal texts are linked, also if their ids are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.llm.bits import HashBits, width_for
from snapgrid.llm.store import stored
from snapgrid.llm.words import Texts, find_words, mix, sequence_hashes, text_slices
from snapgrid.operators.graph import connected_components
from snapgrid.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
# Counters for how common shingles are. They only put the shingles in order: more counters
# make the order better and change no result.
COUNTER_BITS = 20
_PART = 1 << 14
# Pairs per row that may be compared in full; beyond it, rounds with one row per column go first.
PAIRS_PER_ROW = 4
COLUMN_BLOCKS = 4
# Pairs are compared in parts of about so many shingles, which bounds a task's memory.
PAIR_SHINGLES = 1 << 18
# Wide columns, of which a pair is compared in the first only.
WIDE_COLUMNS = 256
SKETCH_LONGS = 16
SKETCH = [f"sketch_{i}" for i in range(SKETCH_LONGS)]


def shingle_sets(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text and hash, in order of both."""
    words = find_words(texts, lower=True)
    full = sequence_hashes(words.hash, size)
    inside = words.text[size - 1:] == words.text[:len(full)]
    text, hashes = [words.text[:len(full)][inside]], [full[inside]]
    counts = words.per_text(len(texts))
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            text.append(short)
            hashes.append(mix(sequence_hashes(words.hash, n)[first[short]] + np.uint64(n)))
    text, hashes = np.concatenate(text), np.concatenate(hashes)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def set_ids(text: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and id of each text's set; equal sets have equal ids."""
    size = np.bincount(text, minlength=texts)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
    end = np.cumsum(size)
    return size, mix(total[end] - total[end - size] + size.astype(np.uint64)).view(np.int64)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def summarise(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, n_shingles, set_id) of each document, and how often shingles fall on each counter."""
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, part int, counts binary"

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(1 << COUNTER_BITS, dtype=np.int32)
        ids = pa.null()
        for batch in batches:
            ids = batch.schema.field("doc_id").type
            for texts in text_slices(batch.column("text")):
                text, hashes = shingle_sets(texts)
                np.add.at(common, _counter(hashes), 1)
                size, set_id = set_ids(text, hashes, len(texts))
                rows = len(size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, rows), pa.array(size), pa.array(set_id, mask=size == 0),
                     pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], ["doc_id", "n_shingles", "set_id", "part", "counts"])
        if ids != pa.null():
            parts = common.reshape(-1, _PART)
            empty = pa.nulls(len(parts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(parts), ids), empty, empty, pa.array(np.arange(len(parts)), pa.int32()),
                 pa.array([part.tobytes() for part in parts], pa.binary())], ["doc_id", "n_shingles", "set_id", "part", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), dtype=np.int32)
                sums[part] = sums.get(part, 0) + counts.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"])

    written = stored(documents.select("doc_id", "text").mapInArrow(summary, schema), "shingle-sets")
    sums = written.where("part is not null").select("part", "counts").repartition("part").mapInArrow(add_up, "part int, counts binary")
    common = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for row in sums.collect():
        common[row["part"] * _PART:][:_PART] = np.frombuffer(row["counts"], dtype=np.int64)
    return written.where("part is null").drop("part", "counts"), common


def _least_shared(size: np.ndarray) -> np.ndarray:
    return np.maximum(1, size // 10)


def _ceil_percent(size: np.ndarray, percent: int) -> np.ndarray:
    return (percent * size + 99) // 100


def leading(text: np.ndarray, hashes: np.ndarray, common: np.ndarray, texts: int, percent: int) -> np.ndarray:
    """Places of the shingles in the first part of each set, rare ones first.

    The overlap of similar sets is at least ``percent`` of the larger one. Of the set whose
    part ends first, everything in common lies in both parts or in its own rest. The rest is
    shorter than the overlap by ``_least_shared``, so the parts have as many in common.
    """
    size = np.bincount(text, minlength=texts)
    order = np.lexsort((hashes, common[_counter(hashes)], text))
    place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    return order[place < np.repeat(size - _ceil_percent(size, percent) + _least_shared(size), size)]


def sketches(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """``SKETCH_LONGS`` numbers per set, each of whose bits tells whether an odd number of
    shingles falls on it. A shingle that only one of two sets has changes one bit, so the
    bits that differ are never more than the shingles that differ."""
    out = np.zeros(texts * SKETCH_LONGS, dtype=np.int64)
    place = (mix(hashes) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64)
    np.bitwise_xor.at(out, text * SKETCH_LONGS + (place >> 6), np.int64(1) << (place & 63))
    return out.reshape(texts, SKETCH_LONGS)


def matrix_rows(documents: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """(set_id, n, keys, shingles, sketch_0, ...) for each distinct set with enough leading shingles that other
    texts lead with too. ``keys`` are those but for the last few, so that similar sets still have
    one in common; ``shingles`` is the whole set in order."""
    context = documents.sparkSession.sparkContext
    counts = context.broadcast(common)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                text, hashes = shingle_sets(texts)
                at = leading(text, hashes, counts.value, len(texts), percent)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64))], ["key"])

    texts_only = documents.select("text")
    found = texts_only.mapInArrow(leads, "key long").groupBy("key").count().where("count > 1")
    found = stored(found.select("key"), "shared-shingles")
    # The filter grows with the shared shingles. A full one would let every set pass, which then is written whole.
    shared = context.broadcast(HashBits.collect(found, "key", width_for(found.count())))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                text, hashes = shingle_sets(texts)
                size, set_id = set_ids(text, hashes, len(texts))
                at = leading(text, hashes, counts.value, len(texts), percent)
                at = at[shared.value.holds(hashes[at])]
                held = np.bincount(text[at], minlength=len(texts))
                spare = _least_shared(_ceil_percent(size, percent)) - 1
                place = np.arange(len(at)) - np.repeat(np.cumsum(held) - held, held)
                at = at[place < np.repeat(held - spare, held)]
                some, begin = np.unique(text[at], return_index=True)
                end = np.cumsum(size)[some]
                keys = pa.ListArray.from_arrays(pa.array(np.r_[begin, len(at)], pa.int32()), pa.array(hashes[at].view(np.int64)))
                sets = [hashes[b:e].view(np.int64) for b, e in zip(end - size[some], end)]
                sketch = [pa.array(part) for part in sketches(text, hashes, len(texts))[some].T]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_id[some]), pa.array(size[some]), keys, pa.array(sets, pa.list_(pa.int64())), *sketch],
                    ["set_id", "n", "keys", "shingles", *SKETCH])

    schema = ", ".join(["set_id long, n long, keys array<long>, shingles array<long>", *[f"{part} long" for part in SKETCH]])
    distinct = texts_only.mapInArrow(rows, schema).groupBy("set_id").agg(*[F.first(c).alias(c) for c in ("n", "keys", "shingles", *SKETCH)])
    distinct = stored(distinct, "shingle-rows")
    for table in (counts, shared):  # the rows are in files now, so no task asks for these again
        table.destroy()
    return distinct


def count_overlaps(a: pa.ListArray, b: pa.ListArray, percent: int) -> np.ndarray:
    """Which pairs of sets are similar enough. The overlaps are counted over blocks of columns,
    and pairs are dropped as soon as what is left of the smaller set can't make up the rest."""
    sizes = [x.value_lengths().to_numpy().astype(np.int64) for x in (a, b)]
    # overlap * 100 >= percent * union, with union = |a| + |b| - overlap
    needed = -(-percent * (sizes[0] + sizes[1]) // (100 + percent))
    overlap = np.zeros(len(a), dtype=np.int64)
    left = [size.copy() for size in sizes]
    pair = [np.repeat(np.arange(len(a)), size) for size in sizes]
    values = [x.flatten().to_numpy() for x in (a, b)]
    block = [(v.view(np.uint64) >> np.uint64(62)).astype(np.int8) for v in values]
    for k in range(COLUMN_BLOCKS):
        alive = overlap + np.minimum(*left) >= needed
        part = [(block[i] == k) & alive[pair[i]] for i in (0, 1)]
        at = np.concatenate([pair[i][part[i]] for i in (0, 1)])
        columns = np.concatenate([values[i][part[i]] for i in (0, 1)])
        order = np.lexsort((columns, at))
        at, columns = at[order], columns[order]
        both = (at[1:] == at[:-1]) & (columns[1:] == columns[:-1])
        overlap += np.bincount(at[1:][both], minlength=len(a))
        for i in (0, 1):
            left[i] -= np.bincount(pair[i][block[i] == k], minlength=len(a))
    return overlap >= needed


def _similar(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.cumsum(batch.column("left").value_lengths().to_numpy() + batch.column("right").value_lengths().to_numpy(), dtype=np.int64)
            bounds = np.flatnonzero(np.diff(shingles // PAIR_SHINGLES, prepend=-1, append=-1))
            for first, last in zip(bounds[:-1], bounds[1:]):
                part = batch.slice(first, last - first)
                kept = pa.array(count_overlaps(part.column("left"), part.column("right"), percent))
                yield part.select(["a", "b"]).filter(kept)

    left = rows.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = rows.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").distinct().join(left, "a").join(right, "b").mapInArrow(check, "a long, b long")


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes and sketches of a pair allow the similarity asked for."""
    n, m = F.col("n"), F.col("n_b")
    differing = reduce(add, [F.bit_count(F.col(part).bitwiseXOR(F.col(f"{part}_b"))) for part in SKETCH])
    # With d different shingles the overlap is (n + m - d) / 2 and the union (n + m + d) / 2.
    return (F.least(n, m) * 100 >= percent * F.greatest(n, m)) & (differing * (100 + percent) <= (n + m) * (100 - percent))


def _first_meeting(named: DataFrame, columns: DataFrame) -> tuple[DataFrame, Column]:
    """The rows with marks for the widest columns, and the condition that a pair (the other row's marks end in
    ``_b``) meets in no earlier one of them. The columns' names, ``WIDE_COLUMNS`` at most, go over the driver."""
    wide = [row["key"] for row in columns.orderBy(F.desc("all"), "key").limit(WIDE_COLUMNS).select("key").collect()]
    longs = range(-(-WIDE_COLUMNS // 64))

    def signed(bits: int) -> list[int]:
        return [int.from_bytes((bits >> 64 * i & (1 << 64) - 1).to_bytes(8), signed=True) for i in longs]

    # A column's own bit, and the bits of all columns before it.
    bits = [(key, *signed(1 << i), *signed((1 << i) - 1)) for i, key in enumerate(wide)]
    names = [f"{kind}_{i}" for kind in ("wide", "before") for i in longs]
    bits = named.sparkSession.createDataFrame(bits, ", ".join(["key long", *[f"{name} long" for name in names]]))
    held = named.join(F.broadcast(bits), "key").groupBy("set_id").agg(*[F.bit_or(f"wide_{i}").alias(f"wide_{i}") for i in longs])
    marked = named.join(F.broadcast(bits.select("key", *[f"before_{i}" for i in longs])), "key", "left").join(held, "set_id", "left")
    marked = marked.fillna(0, [f"wide_{i}" for i in longs]).fillna(-1, [f"before_{i}" for i in longs])
    return marked, reduce(and_, [F.col(f"wide_{i}").bitwiseAND(F.col(f"wide_{i}_b")).bitwiseAND(F.col(f"before_{i}")) == 0 for i in longs])


def link_sets(rows: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that are linked with another one."""
    cells = rows.select("set_id", "n", F.explode("keys").alias("key"))
    # Of columns with the same rows, one is enough.
    held = cells.groupBy("key").agg(F.count("*").alias("m"), *[F.bit_xor(F.xxhash64(F.lit(i), "set_id")).alias(f"rows_{i}") for i in (0, 1)])
    distinct = held.where("m > 1").groupBy("m", "rows_0", "rows_1").agg(F.min("key").alias("key")).select("key")
    cells = stored(cells.join(distinct, "key"), "shingle-cells")
    known = ("set_id", "n", "group", *SKETCH)
    links, groups, left_before, turn = None, None, None, 0
    while True:
        named = cells.withColumn("group", F.col("set_id")) if groups is None else cells.join(
            groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", F.coalesce("component", "set_id")).drop("component")
        per_group = named.groupBy("key", "group").agg(F.count("*").alias("m"))
        columns = per_group.groupBy("key").agg(F.sum("m").alias("all"), F.sum(F.col("m") * F.col("m")).alias("same"))
        open_ = columns.where("all * all > same")
        left, cell_count = open_.agg(F.sum((F.col("all") * F.col("all") - F.col("same")) / 2), F.sum("all")).first()
        if not left:
            break
        named = named.join(rows.select("set_id", *SKETCH), "set_id")
        full = left <= PAIRS_PER_ROW * cell_count or (left_before is not None and left > 0.9 * left_before)
        if full:
            named, first_meeting = _first_meeting(named.join(open_.select("key"), "key"), open_)
            other = named.select("key", *[F.col(c).alias(f"{c}_b") for c in named.columns if c != "key" and not c.startswith("before_")])
            pairs = named.join(other, "key").where((F.col("set_id") < F.col("set_id_b")) & (F.col("group") != F.col("group_b")) & first_meeting)
        else:
            # The row to compare with: the first of the column in an order that changes each round.
            first = F.min_by(F.struct(*known), F.xxhash64("set_id", F.lit(turn))).alias("first")
            heads = named.groupBy("key").agg(first, F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
            heads = heads.select("key", *[F.col(f"first.{c}").alias(f"{c}_b") for c in known])
            pairs = named.join(heads, "key").where(F.col("group") != F.col("group_b"))
        pairs = pairs.where(_may_be_similar(percent)).select(
            F.least("set_id", "set_id_b").alias("a"), F.greatest("set_id", "set_id_b").alias("b"))
        found = _similar(pairs, rows, percent)
        links = stored(found if links is None else links.union(found), "shingle-links")
        groups = connected_components(links, "a", "b")
        if full:
            break
        left_before, turn = left, turn + 1
    return groups if groups is not None else rows.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)


def group_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id that links
    lead to from it, its own included."""
    summaries, common = summarise(documents)
    groups = link_sets(matrix_rows(documents, common, percent), percent)
    sets = summaries.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    lowest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    known = named.join(lowest, "group").select("set_id", "component_id")
    return summaries.join(known, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest id of each group, all columns kept. A null id comes last. Of
    rows with equal ids and texts one stays; texts without words are no copies and all stay."""
    key = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = documents.select(F.struct("*").alias("document"), key.alias("doc_id"), "text")
    grouped = group_similar(rows.select("doc_id", "text"), percent).where("n_shingles > 0")
    grouped = grouped.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("kept"))
    copies = stored(grouped.select("doc_id", (F.col("kept") == F.col("doc_id")).alias("first"), "rows").where("not first or rows > 1"), "near-copies")
    alone = rows.join(copies.select("doc_id"), "doc_id", "left_anti").select("document")
    repeated = rows.join(copies.where("first").select("doc_id"), "doc_id").groupBy("doc_id").agg(F.first("document").alias("document"))
    return alone.union(repeated.select("document")).select("document.*")


def ngram_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents of a data folder."""
    return group_similar(read_table(spark, folder, "documents"))
