"""Remove long passages that occur more than once in a corpus, byte by byte.

A byte goes if a string of ``SPAN`` bytes that covers it also starts anywhere else, in the same
document or in another. Texts count as UTF-8 bytes, and null texts are empty.

Each window of ``SPAN`` bytes has an anchor: the place in it with the smallest hash. Equal
windows have equal anchors, so only windows with the same anchor can be equal. Neighbouring
windows with one anchor form a run, and runs are what is shuffled:

* Runs whose whole content occurs twice are repeated from end to end.
* Runs that share only their anchor with others may be repeated in part. Their texts, once
  for each content, are indexed in pieces of bounded size: a run-compressed Burrows-Wheeler
  transform, with the text positions and match lengths sampled where its runs end. Between
  samples the length of the longest match falls by one per byte, so a single pass over the
  text streams the matching statistics and marks the windows that match elsewhere.
* An anchor with too many contents for one index is split first. Equal windows have the anchor
  at the same place, so the windows of a run are halved by that place, and each half is grouped
  by the bytes that all windows of such a half hold. This repeats for groups that are still too
  large; a half with a single window is equal to all others of its group, so it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.llm.store import stored
from snapgrid.llm.words import Texts, prefix_hashes, range_hashes, text_slices
from snapgrid.sources.tables import read_table

SPAN = 200
_ANCHOR = 32
# Texts of an index, in bytes, and contents of an anchor that go to one; both are bounded so
# that positions fit 21 bits.
PIECE_BYTES = 1 << 20
PIECE_CONTENTS = 2_500
_SEPARATOR = 0xFF  # never part of UTF-8


def window_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window's place in the text, number of
    windows, the anchor's place in the run, its hash and the hash of the content."""
    n = len(texts.data)
    if n < SPAN:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_hashes(texts.data)
    places = np.arange(n - _ANCHOR + 1)
    hashes = range_hashes(prefix, places, places + _ANCHOR)
    # The smallest hash, and of equal ones the last.
    best = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places.astype(np.uint64))
    wide, across = 1, SPAN - _ANCHOR + 1
    while wide < across:
        step = min(wide, across - wide)
        best = np.minimum(best[:-step], best[step:])
        wide += step
    anchor = (np.uint64(0xFFFFFFFF) - (best & np.uint64(0xFFFFFFFF))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.starts))[:len(anchor)]
    whole = np.arange(len(anchor)) + SPAN <= texts.starts[text + 1]
    change = np.ones(len(anchor) + 1, dtype=bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(change)
    begin, end = edges[:-1], edges[1:]
    begin, end = begin[whole[begin]], end[whole[begin]]
    content = range_hashes(prefix, begin, end - 1 + SPAN)
    return text[begin], begin - texts.starts[text[begin]], end - begin, anchor[begin] - begin, hashes[anchor[begin]], content


def _suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffixes of ``data`` in the order of their first 2 * SPAN bytes, by doubling prefixes."""
    bits, n = np.uint64(21), len(data)
    places = np.arange(n, dtype=np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for k in range(5):
        key[:n - k] |= data[k:].astype(np.uint64) << np.uint64(8 * (4 - k))
    key = key << bits | places
    depth = 5
    while True:
        key.sort()
        order = (key & np.uint64((1 << 21) - 1)).astype(np.int64)
        group = key >> bits
        new = np.concatenate(([False], group[1:] != group[:-1]))
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(new)
        if depth >= 2 * SPAN or new[1:].all():
            return order
        key = rank << np.uint64(42) | places
        key[:n - depth] |= rank[depth:] + np.uint64(1) << bits
        depth *= 2


def repeated_places(data: np.ndarray) -> np.ndarray:
    """For each place, whether the SPAN bytes from there also start elsewhere in ``data``."""
    order = _suffix_order(data)
    before = data[order - 1]
    # The transform changes its letter between these neighbours: the ends of its runs.
    ends = np.flatnonzero((before[1:] != before[:-1]) | (order[1:] == 0) | (order[:-1] == 0))
    a, b = order[ends], order[ends + 1]
    prefix = prefix_hashes(data)

    def equal(a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        fits = np.maximum(a, b) + length <= len(data)
        a, b = np.where(fits, a, 0), np.where(fits, b, 0)
        return fits & (range_hashes(prefix, a, a + length) == range_hashes(prefix, b, b + length))

    long = equal(a, b, SPAN)
    a, b = a[long], b[long]
    length = np.full(len(a), SPAN)
    step = 256
    while step:
        length += np.where(equal(a + length, b + length, step), step, 0)
        step //= 2
    reach = np.zeros(len(data), dtype=np.int64)
    np.maximum.at(reach, a, a + length)
    np.maximum.at(reach, b, b + length)
    return np.maximum.accumulate(reach) - np.arange(len(data)) >= SPAN


_PARTS = "anchor long, content long, first int, last int"


def _flagged(flags: np.ndarray, owner: np.ndarray, offset: np.ndarray, rows: pa.Table) -> pa.RecordBatch:
    """Runs of flagged windows as first and last offset within the content that owns them."""
    at = np.flatnonzero(flags)
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]])
    edges = np.flatnonzero(new)
    first, last = at[edges[:-1]], at[edges[1:] - 1]
    anchor, content, shift = (rows[c].to_numpy()[owner[first]] for c in ("anchor", "content", "shift"))
    return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(offset[first] + shift, pa.int32()),
                                       pa.array(offset[last] + shift, pa.int32())], ["anchor", "content", "first", "last"])


def _index_piece(rows: pa.Table) -> pa.RecordBatch:
    """The repeated windows of the contents in one piece."""
    texts = [np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in rows["bytes"]]
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.full(int((sizes + 1).sum()), _SEPARATOR, dtype=np.uint8)
    for start, text in zip(starts, texts):
        data[start:start + len(text)] = text
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    offset = np.arange(len(data)) - starts[owner]
    flags = repeated_places(data) & (offset + SPAN <= sizes[owner])
    return _flagged(flags, owner, offset, rows)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows that come in order of their group, in pieces that don't cut a group."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("bytes").nbytes
        while size > PIECE_BYTES:
            rows = pa.Table.from_batches(held).combine_chunks()
            group = rows["group"].to_numpy()
            ends = np.r_[np.flatnonzero(group[1:] != group[:-1]) + 1]
            used = np.cumsum([len(x.as_buffer()) for x in rows["bytes"]])
            inner = ends[used[ends - 1] <= PIECE_BYTES] if len(ends) else ends
            cut = int(inner[-1]) if len(inner) else int(ends[0]) if len(ends) else 0
            if not cut:
                break
            yield _index_piece(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
            size = int(used[-1] - used[cut - 1])
    if held:
        rows = pa.Table.from_batches(held)
        if len(rows):
            yield _index_piece(rows)


def _halves(runs: DataFrame) -> DataFrame:
    """Each run's windows with the anchor before the middle of ``low`` to ``high``, and the others; ``group``
    stands for the bytes common to all windows that such a half can have."""
    runs = runs.withColumns({"middle": F.expr("shiftright(low + high, 1)"), "nearest": F.expr(f"place - octet_length(bytes) + {SPAN}")})
    runs = runs.withColumn("skipped", F.expr("greatest(place - middle + 1, 0)"))
    far = F.expr(f"""if(place >= middle, struct(middle as low, high, shift, place,
        substring(bytes, 1, place - greatest(middle, nearest) + {SPAN}) as bytes), null)""")
    near = F.expr("""if(nearest < middle, struct(low, middle as high, shift + skipped as shift, place - skipped as place,
        substring(bytes, skipped + 1) as bytes), null)""")
    halves = runs.select("group", "anchor", "content", F.explode(F.array(far, near)).alias("half")).where("half is not null")
    halves = halves.select("group", "anchor", "content", "half.*")
    common = F.expr(f"substring(bytes, place - low + 1, {SPAN + 1} + low - high)")
    return halves.withColumns({"group": F.xxhash64("group", "low", common), "same": F.xxhash64("place", "bytes")})


def _split(runs: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split groups until none has over ``most`` different runs: the runs of the new groups, and the windows
    found to be repeated on the way."""
    small, found = [], []
    while True:
        halves = stored(_halves(runs), "run-halves")
        alike = halves.groupBy("group", "same").agg(
            F.count("*").alias("times"), F.min(F.struct("anchor", "content", "shift", "place", "low", "high", "bytes")).alias("example"))
        alike = stored(alike, "distinct-halves")
        again = halves.join(alike.where("times > 1").select("group", "same"), ["group", "same"])
        found.append(again.select("anchor", "content", F.col("shift").alias("first"), F.expr(f"shift + octet_length(bytes) - {SPAN}").alias("last")))
        # Equal halves are repeated from end to end; one of them is enough to find others that match it in part.
        sizes = alike.groupBy("group").agg(F.count("*").alias("contents")).where("contents > 1")
        runs = stored(alike.join(sizes, "group").select("group", "contents", "example.*"), "split-runs")
        small.append(runs.where(F.col("contents") <= most).select("group", "anchor", "content", "shift", "bytes"))
        runs = runs.where(F.col("contents") > most)
        if runs.isEmpty():
            return reduce(DataFrame.union, small), reduce(DataFrame.union, found)


def find_repeats(texts: DataFrame, piece_contents: int = PIECE_CONTENTS) -> DataFrame:
    """(key, begin, end) of byte ranges to remove from ``texts`` (key, text); they may overlap."""
    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                text, begin, windows, place, anchor, content = window_runs(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(text + part.first)), pa.array(begin, pa.int32()), pa.array(windows, pa.int32()),
                     pa.array(place, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["key", "begin", "windows", "place", "anchor", "content"])

    runs = stored(texts.mapInArrow(runs_of, "key long, begin int, windows int, place int, anchor long, content long"), "window-runs")
    often = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = stored(runs.join(often, "anchor"), "repeated-anchors")
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("runs"), F.min(F.struct("key", "begin", "windows", "place")).alias("example"))
    contents = stored(contents.select("anchor", "content", "runs", "example.*"), "run-contents")
    partly = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("runs").alias("least")).where("contents > 1 and least = 1")

    wanted = contents.join(partly.select("anchor", "contents"), "anchor").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "content", "contents", "begin", "windows", "place")).alias("wanted"))

    kinds = {"anchor": pa.int64(), "content": pa.int64(), "contents": pa.int64(), "place": pa.int32()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                data, rows = text.as_buffer(), wanted.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c] for row in rows], kind) for c, kind in kinds.items()]
                    + [pa.array([data[row["begin"]:row["begin"] + row["windows"] - 1 + SPAN].to_pybytes() for row in rows], pa.binary())],
                    [*kinds, "bytes"])

    # Equal rows have one key; one of their texts is enough.
    pieces = texts.join(wanted, "key").select("text", "wanted").mapInArrow(
        cut, "anchor long, content long, contents long, place int, bytes binary")
    pieces = stored(pieces.dropDuplicates(["anchor", "content"]), "run-texts").withColumns({"group": F.col("anchor"), "shift": F.lit(0)})
    indexed = pieces.where(F.col("contents") <= piece_contents).select("group", "anchor", "content", "shift", "bytes")
    crowded = pieces.where(F.col("contents") > piece_contents)
    repeated = []
    if not crowded.isEmpty():
        split, again = _split(crowded.withColumns({"low": F.lit(0), "high": F.lit(SPAN - _ANCHOR + 1)}), piece_contents)
        indexed = indexed.union(split)
        repeated.append(again)
    repeated.append(indexed.repartition("group").sortWithinPartitions("group").mapInArrow(_index, _PARTS))

    whole = contents.where("runs > 1").select("anchor", "content", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))
    single = contents.where("runs = 1").select("anchor", "content")
    found = whole.union(reduce(DataFrame.union, repeated).join(single, ["anchor", "content"], "left_semi"))
    return runs.join(found, ["anchor", "content"]).select(
        "key", (F.col("begin") + F.col("first")).alias("begin"), (F.col("begin") + F.col("last") + SPAN).alias("end"))


def _keep(data: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    """The bytes outside the ranges, and the number of separate stretches removed."""
    kept, at, spans = [], -1, 0
    for begin, end in sorted((r["begin"], r["end"]) for r in ranges):
        if begin > at:
            kept.append(data[max(at, 0):begin])
            spans += 1
        at = max(at, end)
    return b"".join(kept) + data[max(at, 0):], spans


def remove_repeats(documents: DataFrame, piece_contents: int = PIECE_CONTENTS) -> DataFrame:
    """One row per document: ``n_bytes``, bytes and stretches removed, and ``kept``, the bytes
    that stay (a cut may fall inside a character)."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    ranges = find_repeats(texts.select("key", "text"), piece_contents).distinct().groupBy("key").agg(
        F.collect_list(F.struct("begin", "end")).alias("ranges"))

    def remove(text: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [_keep(x.as_buffer().to_pybytes(), r.as_py() or []) for x, r in zip(text, ranges)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["kept", "spans"])

    done = texts.join(ranges, "key", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                                    F.arrow_udf(remove, "struct<kept:binary,spans:long>")("text", "ranges").alias("done"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("done.kept")).alias("n_removed"),
                       F.col("done.spans").alias("n_spans"), F.col("done.kept").alias("kept"))


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document of a data folder, with a digest of what stays."""
    done = remove_repeats(read_table(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
