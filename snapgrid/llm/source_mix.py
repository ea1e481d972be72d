"""Mix the documents of several sources to target shares of words, dealt over output shards.

A source's target is its weighted share of all words, but at most a few times its own size;
what exceeds that is shared among the others. Its documents lie in blocks, at random, of
about equal size. As many whole passes over the blocks as fit its target are taken, then
blocks until the rest is filled, the last one in part.

The blocks go to shards by a splitting tree: each node halves its number of blocks and draws
how many of each source go left from the multivariate hypergeometric distribution, so every
shard gets a fair mix while each source's total stays exact. A shard takes the next blocks
of each source, disjoint from those of the others, and its documents are ordered at random.

All draws are hashes of the seed and the rows, so reruns agree. A null text has no words; a
null source is a source of its own, last in order. Equal rows are taken alike or in turn.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from snapgrid.llm.store import stored
from snapgrid.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_TIMES = 3
SHARD_LEVELS = 6  # 64 shards
# A block has at least so many documents, so that the last one taken can be filled closely; and
# there are about so many blocks at most, whatever the size of the corpus.
BLOCK_DOCUMENTS = 200
BLOCKS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _unit(hash_: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(hash_, 11) / F.lit(float(1 << 53))


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """Each document's source, words and random draw, the document itself as ``document``."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return documents.select(F.struct("*").alias("document"), "doc_id", "source", size.alias("size"),
                            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_TIMES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), which has one row per source.

    The share per weight is the same for all sources below their limit. Sources reach their
    limits in the order of limit over weight, so the first that doesn't reach it sets the share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    ranked = ranked.withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = ranked.withColumn("share", left / F.sum("weight").over(onward)).withColumn("place", F.row_number().over(order))
    free = F.col("share") * F.col("weight") <= F.col("limit")
    share = F.min_by("share", F.when(free, F.col("place"))).over(everything)
    target = F.when(free, F.least(share * F.col("weight"), F.col("limit"))).otherwise(F.col("limit"))
    return shared.withColumn("target", target.cast("double")).drop("share", "place", "limit", "weight")


def _hypergeometric(pool: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``pool`` items are in a random set of ``drawn``.

    Inverts the distribution at ``chance``, over the counts within eight standard deviations.
    """
    mean = drawn * marked / F.greatest(pool, F.lit(1))
    spread = F.ceil(8 * F.sqrt(mean * (1 - marked / F.greatest(pool, F.lit(1))) + 1))
    low = F.greatest(F.lit(0), drawn - pool + marked, F.floor(mean) - spread).cast("long")
    high = F.least(marked, drawn, F.ceil(mean) + spread).cast("long")

    def following(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (drawn - k) / ((k + 1) * (pool - marked - drawn + k + 1))

    one, nothing = F.lit(1.0), F.lit(0.0)
    total = F.aggregate(
        F.sequence(low, high), F.struct(one.alias("weight"), nothing.alias("sum")),
        lambda state, k: F.struct(following(state["weight"], k).alias("weight"), (state["sum"] + state["weight"]).alias("sum")),
        lambda state: state["sum"])
    return F.aggregate(
        F.sequence(low, high), F.struct(one.alias("weight"), (total * chance).alias("left"), high.alias("count")),
        lambda state, k: F.struct(
            following(state["weight"], k).alias("weight"), (state["left"] - state["weight"]).alias("left"),
            F.when((state["left"] >= 0) & (state["left"] < state["weight"]), k).otherwise(state["count"]).alias("count")),
        lambda state: state["count"])


def split_blocks(quotas: DataFrame, levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """Deal ``quotas`` (source_no, blocks) over ``2 ** levels`` shards: (shard, source_no, blocks)."""
    part = F.struct("source_no", F.col("blocks").cast("long").alias("blocks"))
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(part)).alias("parts"))
    nodes = nodes.select(F.lit(0).alias("shard"), F.lit(0).alias("level"), "parts")

    pool = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["blocks"])
    # An odd block goes to either side at random.
    half = F.floor((F.col("pool") + F.pmod(F.xxhash64(F.lit(seed), "level", "shard"), F.lit(2))) / 2).cast("long")
    start = F.struct(F.col("pool").alias("pool"), half.alias("need"), F.array().cast("array<bigint>").alias("left"))

    def draw(state: Column, p: Column) -> Column:
        """Draw one source's blocks for the left side, from what the sources before it left."""
        chance = _unit(F.xxhash64(F.lit(seed), "level", "shard", p["source_no"]))
        drawn = F.array(_hypergeometric(state["pool"], p["blocks"], state["need"], chance))
        return F.transform(drawn, lambda n: F.struct(
            (state["pool"] - p["blocks"]).alias("pool"), (state["need"] - n).alias("need"),
            F.concat(state["left"], F.array(n)).alias("left")))[0]

    left = F.aggregate("parts", start, draw, lambda state: state["left"])
    sides = F.array(*[
        F.struct((F.col("shard") * 2 + side).alias("shard"), (F.col("level") + 1).alias("level"), parts.alias("parts"))
        for side, parts in enumerate((
            F.zip_with("parts", "left", lambda p, n: F.struct(p["source_no"].alias("source_no"), n.alias("blocks"))),
            F.zip_with("parts", "left", lambda p, n: F.struct(p["source_no"].alias("source_no"), (p["blocks"] - n).alias("blocks")))))])
    for _ in range(levels):
        nodes = nodes.withColumn("pool", pool).withColumn("left", left).select(F.inline(sides))
    return nodes.select("shard", F.explode("parts").alias("part")).select("shard", "part.*")


@dataclass
class MixPlan:
    """``sources``: a row per source with its target, whole passes, blocks, the block where the
    last pass ends, and the running number of blocks dealt up to each shard. ``partial``: the
    draws taken from those last blocks."""

    sources: DataFrame
    partial: DataFrame


def _block(draw: Column, blocks: Column) -> Column:
    return F.floor(_unit(draw) * blocks).cast("long")


def plan_mix(sized: DataFrame, weights: Sequence[float], most: float, levels: int, seed: int) -> MixPlan:
    """Plan the mix of ``sized`` (source, size, draw)."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sizes, weights, most)
    size, target = F.col("source_size"), F.col("target")
    passes = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("long")
    sources = stored(targets.select(
        "*", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"), passes.alias("passes"),
        F.greatest(F.lit(1), F.least(F.ceil(BLOCKS * size / F.sum(size).over(Window.partitionBy())),
                                     F.floor(F.col("documents") / BLOCK_DOCUMENTS))).cast("long").alias("blocks"),
    ).withColumn("rest", target - F.col("passes") * size), "mix-sources")

    placed = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "source_no", "rest", "size", "draw", _block(F.col("draw"), F.col("blocks")).alias("block"))
    filled = placed.groupBy("source_no", "rest", "block").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source_no").orderBy("block"))
    # The last pass ends in the first block that doesn't fit the rest.
    ends = filled.withColumn("upto", upto).where(F.col("upto") > F.col("rest")).groupBy("source_no").agg(
        F.min("block").alias("last_block"), F.min_by(F.col("rest") - F.col("upto") + F.col("words"), "block").alias("room"))
    ends = stored(ends, "mix-ends")

    inside = placed.join(ends, "source_no").where(F.col("block") == F.col("last_block"))
    in_turn = Window.partitionBy("source_no").orderBy("draw", "size")
    whole = Window.partitionBy("source_no")
    inside = inside.withColumn("upto", F.sum("size").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    fits = F.col("upto") <= F.col("room")
    inside = inside.withColumn("gap", F.col("room") - F.coalesce(F.max(F.when(fits, F.col("upto"))).over(whole), F.lit(0)))
    # One more document closes the gap that the next in turn was too long for.
    miss = F.abs(F.col("gap") - F.col("size"))
    filler = F.min_by("draw", F.when(~fits & (miss < F.col("gap")), F.struct(miss, "draw"))).over(whole)
    partial = stored(inside.select("source_no", "draw", fits.alias("fits"), filler.alias("filler"))
                     .where("fits or draw = filler").select("source_no", "draw").distinct(), "mix-partial")

    known = sources.join(ends, "source_no", "left")
    quotas = known.select("source_no", (F.col("passes") * F.col("blocks") + F.coalesce(F.col("last_block") + 1, F.lit(0))).alias("blocks"))
    dealt = split_blocks(quotas, levels, seed)
    running = dealt.withColumn("upto", F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard")))
    shards = running.groupBy("source_no").agg(F.sort_array(F.collect_list("upto")).alias("dealt"))
    return MixPlan(stored(known.join(shards, "source_no").drop("rest", "room", "documents"), "mix-plan"), partial)


def apply_plan(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """Add the source's columns, ``taken`` and ``shards``, the shard of each copy taken."""
    known = plan.sources.withColumnRenamed("source", "name")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("block", _block(F.col("draw"), F.col("blocks")))
    rows = rows.join(plan.partial.withColumn("partly", F.lit(True)), ["source_no", "draw"], "left")
    once_more = (F.col("block") < F.col("last_block")) | ((F.col("block") == F.col("last_block")) & F.col("partly").isNotNull())
    copies = F.col("passes") + F.coalesce(once_more, F.lit(False)).cast("long")
    rows = rows.withColumn("copies", copies)
    slots = F.when(F.col("copies") > 0, F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).otherwise(F.array().cast("array<bigint>"))
    shards = F.transform(slots, lambda i: F.size(F.filter("dealt", lambda upto: upto <= i * F.col("blocks") + F.col("block"))))
    return rows.withColumn("taken", F.col("copies") * F.col("size")).withColumn("shards", shards)


def mix_report(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_TIMES,
               levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """One row per document: its words, its source's words and target, the words taken from it
    (repeats counted) and the shards they go to."""
    sized = stored(_sized(documents, seed).drop("document"), "mix-sizes")
    rows = apply_plan(sized, plan_mix(sized, weights, most, levels, seed))
    return rows.select("doc_id", "size", "source_size", "target", "taken", "shards")


def mix_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_TIMES,
                  levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """The documents taken, once for each copy, with their ``shard``; ordered by shard and at
    random within it. A column of the documents that is named ``shard`` is replaced."""
    sized = _sized(documents, seed)
    plan = plan_mix(stored(sized.drop("document"), "mix-sizes"), weights, most, levels, seed)
    rows = apply_plan(sized, plan).select("document", "draw", F.posexplode("shards").alias("copy", "shard"))
    mixed = rows.withColumn("place", F.xxhash64(F.lit(seed), "draw", "copy"))
    mixed = mixed.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
    return mixed.select(*[F.col("document")[c].alias(c) for c in documents.columns if c != "shard"], "shard")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix takes of every document of a data folder."""
    return mix_report(read_table(spark, folder, "documents"))
