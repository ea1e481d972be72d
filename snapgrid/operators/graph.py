"""Connected components by star contraction.

Each round links every node's larger neighbours to its smallest neighbour, then does the same
for its smaller neighbours. Long chains shorten by a constant factor in each round, so the
rounds grow with the logarithm of the longest chain, not with its length. Links are aggregated
with partial minima, never gathered per node, and every round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.session import scratch_path, shuffles_released


def _written(links: DataFrame) -> DataFrame:
    path = scratch_path(links.sparkSession, "links")
    with shuffles_released(links.sparkSession):
        links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _only_stars(links: DataFrame) -> bool:
    """Whether each larger end has one link and is no link's smaller end. The smaller ends are then the
    components' smallest nodes."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up")).union(links.select("low", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return not ends.where("up > 0 and links > 1").agg(F.count("*")).first()[0]


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for each node that a link ties to another one; a component is named
    after its smallest node. Links with a null end are ignored."""
    a, b = F.col(left), F.col(right)
    star = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    star = _written(star)
    while not _only_stars(star):
        both = star.select(F.col("high").alias("node"), F.col("low").alias("other")).union(star.select("low", "high"))
        lowest = both.groupBy("node").agg(F.min("other").alias("least"))
        lowest = lowest.select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
                                                  F.col("least").alias("low"))
        star = _written(small.union(lowest).distinct())
    return star.select(F.col("high").alias("node"), F.col("low").alias("component")).union(star.select("low", "low").distinct())


def bipartite_components(links: DataFrame, entity: str, member: str) -> DataFrame:
    """Label each entity of ``links`` (entity, member) with the smallest entity of its
    component: (entity, component). Entities that share a member are connected; each is linked
    to the member's smallest entity, so no pairs of entities are emitted."""
    known = links.select(F.col(entity).alias("entity"), F.col(member).alias("member")).where("entity is not null").distinct()
    first = known.where("member is not null").groupBy("member").agg(F.min("entity").alias("first"))
    found = connected_components(known.join(first, "member"), "entity", "first")
    labelled = known.select("entity").distinct().join(found, F.col("entity") == F.col("node"), "left")
    return labelled.select(F.col("entity").alias(entity), F.coalesce("component", "entity").alias("component"))
