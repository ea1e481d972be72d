"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits: each is set where more than half of the text's shingle hashes have it.
Two fingerprints are linked when at most ``MOST_BITS`` = 4 bits differ.

* The bits are 8 segments on a ring. If 4 bits differ in all, then from some segment on every chain of
  consecutive segments keeps within its share of the differences: at most 0 in the
  first, 1 in the first two or three, 2 in the first four or five, and so on. Each way to keep these budgets
  leaves 4 segments without a difference, and those are a key. Only fingerprints that share a key
  are candidates; all others are settled without any comparison.
* In a key with few fingerprints, all pairs of them get the full count of differing bits.
* A crowded key comes from a large group of near copies, whose pairs would grow with the square of its
  size. Its fingerprints are not paired. Two of them differ in 4 bits or fewer exactly if
  some value lies within 2 bits of both, so each lists the values around it, and all that
  list the same value are linked with the smallest of them.

Equal fingerprints are one row of the search. Words are compared with A-Z in lower case; a text with
fewer words than a shingle has the whole sequence as its only one. Null and empty texts have
the fingerprint zero and are linked like any other. Columns other than doc_id and text are not read, repeated
rows are documents of their own, and a null id gives no group its name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.llm.store import stored
from snapgrid.operators.graph import connected_components
from snapgrid.sources.tables import read_table

SHINGLE_WORDS = 4
SEED = 42
MOST_BITS = 4
SEGMENTS = 8
# Fingerprints of one key that are still compared in pairs.
FEW = 16
# Long texts are read in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 20

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(text: memoryview, piece_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, A-Z in lower case, some at a time."""
    start = 0
    while start < len(text):
        cut = _SEPARATOR.search(text, start + piece_bytes)
        stop = cut.start() if cut else len(text)
        yield bytes(text[start:stop]).translate(_LOWER).split()
        start = stop


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begin = np.concatenate(([0], end[:-1] + 1))
    ranges = zip(begin[:len(words) - size + 1].tolist(), end[size - 1:].tolist())
    return np.fromiter((xxhash.xxh64_intdigest(joined[b:e], SEED) for b, e in ranges), np.uint64, len(words) - size + 1)


def fingerprint(text: memoryview, piece_bytes: int = PIECE_BYTES) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number."""
    ones, total, words = np.zeros(64, dtype=np.int64), 0, []
    for piece in word_pieces(text, piece_bytes):
        words = words[1 - SHINGLE_WORDS:] + piece if total else words + piece
        if len(words) >= SHINGLE_WORDS:
            hashes = _shingle_hashes(words, SHINGLE_WORDS)
            ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total and words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fp) of each document; ``fp`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [fingerprint(memoryview(t.as_buffer())) if t.is_valid else 0 for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fp long"
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def ring_keys(segments: int = SEGMENTS, most: int = MOST_BITS) -> list[tuple[int, ...]]:
    """The sets of segments without a difference that are left when, from some segment of the ring on,
    each chain of ``n`` segments has at most ``n * most / segments`` differing ones."""
    keys = set()
    for start in range(segments):
        for changed in combinations(range(segments), most):
            if all(sum(c < n for c in changed) <= n * most // segments for n in range(1, segments + 1)):
                keys.add(tuple(sorted((start + s) % segments for s in range(segments) if s not in changed)))
    return sorted(keys)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _keys(fp: Column) -> Column:
    """The (pattern, bits) keys of a fingerprint."""
    width = 64 // SEGMENTS
    masks = [sum((2 ** width - 1) << (width * s) for s in exact) for exact in ring_keys()]
    return F.array(*[F.struct(F.lit(i).alias("pattern"), fp.bitwiseAND(F.lit(_signed(m)).cast("long")).alias("bits")) for i, m in enumerate(masks)])


def _around(fp: Column) -> Column:
    """All values that differ from a fingerprint in at most half of ``MOST_BITS`` = 4 bits."""
    flips = [0, *[1 << i for i in range(64)], *[1 << i | 1 << j for i, j in combinations(range(64), 2)]]
    return F.transform(F.lit([_signed(f) for f in flips]).cast("array<long>"), lambda flip: fp.bitwiseXOR(flip))


def _spread(distinct: DataFrame) -> DataFrame:
    """The fingerprints dealt over all tasks, as each small row is about to become many."""
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By a hash of its own: rows that lie by fingerprint already would stay in the few tasks that hold them.
    return distinct.repartition(tasks, F.xxhash64("fp"))


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``MOST_BITS`` bits of each other, directly or
    over others."""
    keyed = _spread(distinct).select("fp", F.explode(_keys(F.col("fp"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Spark's size estimates leave out that rows are multiplied, so no side of these joins may be broadcast.
    candidates = stored(keyed.join(shared.hint("merge"), "key"), "fingerprint-keys")
    members = candidates.where(F.col("n") <= FEW).groupBy("key").agg(F.sort_array(F.collect_list("fp")).alias("fps"))
    pairs = members.select(F.posexplode("fps").alias("i", "a"), "fps").select("a", F.explode(F.expr("slice(fps, i + 2, size(fps))")).alias("b"))
    near = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)
    crowded = candidates.where(F.col("n") > FEW).select("fp").distinct()
    around = _spread(crowded).select("fp", F.explode(_around(F.col("fp"))).alias("value"))
    # Each value sends one link for each fingerprint around it but the smallest.
    least = around.groupBy("value").agg(F.min("fp").alias("a"), F.max("fp").alias("z")).where("a < z").select("value", "a")
    stars = around.join(least.hint("merge"), "value").select("a", F.col("fp").alias("b")).where("a < b")
    return near.union(stars).distinct()


def group_near_copies(documents: DataFrame) -> DataFrame:
    """One row per document: its fingerprint in hexadecimal digits and ``component_id``, the smallest
    id that links lead to from it, its own included."""
    found = stored(fingerprints(documents), "fingerprints")
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    links = stored(link_fingerprints(distinct.select("fp")), "fingerprint-links")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fp")
    named = distinct.join(groups, "fp", "left").where("component is not null or rows > 1").withColumn("group", F.coalesce("component", "fp"))
    lowest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    # Only fingerprints with company need a name; the other documents are their own group.
    names = stored(named.join(lowest, "group").select("fp", "component_id"), "fingerprint-groups")
    return found.join(names, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents of a data folder."""
    return group_near_copies(read_table(spark, folder, "documents"))
