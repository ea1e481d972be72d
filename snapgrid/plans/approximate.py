"""Approximate and sampled measures for dashboards and audits.

All sketches are mergeable aggregates (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so
they run partially before the shuffle and a hot procedure or facility costs
one small sketch per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions import cap_class
from snapgrid.plans.facts import production_facts
from snapgrid.sources.tables import SourceTables

# Exact counts that the estimates approximate; tests hold the estimates to them.
EXACT_DISTINCT_PAIRS_SQL = """
SELECT cod_cnes, count(DISTINCT (cod_proced, cod_cbo))::DOUBLE AS exact_pairs
FROM production_extract WHERE cod_cbo IS NOT NULL GROUP BY cod_cnes
"""

EXACT_DISTINCT_PROFESSIONALS_SQL = """
SELECT competencia, count(DISTINCT cns)::DOUBLE AS exact_professionals
FROM staff_links GROUP BY competencia
"""

# Buckets of the hash used for sampling; a fact is drawn when its bucket is below
# fraction * SAMPLE_BUCKETS.
SAMPLE_BUCKETS = 1_000_000


def approx_quantity_quantiles(production: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per procedure: exact fact count and approximate median and 90th percentile of the
    claimed quantity (rank error at most facts / accuracy)."""
    facts = production_facts(production, ["qtd_apresentada"])
    per_proc = facts.groupBy("cod_proced").agg(
        F.count(F.lit(1)).alias("facts"),
        F.percentile_approx("qtd_apresentada", [0.5, 0.9], accuracy).alias("__q"),
    )
    return per_proc.select("cod_proced", "facts", F.col("__q")[0].cast("int").alias("p50"),
                           F.col("__q")[1].cast("int").alias("p90"))


def heavy_hitter_pairs(production: DataFrame, share: float = 0.01) -> DataFrame:
    """(procedure, occupation) pairs holding at least ``share`` of all facts.

    Pair counts are one partially aggregated pass over the facts; the counts
    are exact, which meets any error allowance. The small per-pair table is
    checkpointed so that the total and the filter read it once.
    """
    facts = production_facts(production, []).where(F.col("cod_cbo").isNotNull())
    pairs = facts.groupBy("cod_proced", "cod_cbo").agg(F.count(F.lit(1)).alias("__n")).checkpoint()
    total = pairs.agg(F.sum("__n")).first()[0] or 0
    return pairs.where(F.col("__n") >= F.lit(share * total)).select(
        "cod_proced", "cod_cbo", F.col("__n").cast("double").alias("approx_facts"))


def approx_distinct_pairs_per_facility(production: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (procedure, occupation) pairs per facility."""
    lines = production.where(F.col("cod_cbo").isNotNull())
    pair = F.concat_ws("|", "cod_proced", "cod_cbo")
    return lines.groupBy("cod_cnes").agg(F.approx_count_distinct(pair, rsd).cast("double").alias("approx_pairs"))


def sample_draw(seed: int, fraction: float, *cols) -> F.Column:
    """Deterministic Bernoulli draw from a seeded hash of ``cols``: the same seed and row
    give the same answer on any partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(SAMPLE_BUCKETS))
    return bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def rejection_audit_sample(production: DataFrame, fraction: float = 0.01, seed: int = 20240601) -> DataFrame:
    """Reproducible ``fraction`` sample of rejected facts, drawn independently per fact."""
    facts = production_facts(production, []).where(F.col("situacao") != "")
    drawn = facts.where(sample_draw(seed, fraction, F.col("source_file"), F.col("line_no")))
    return drawn.select("source_file", "line_no", "cod_cnes", "competencia", "cod_proced", "cod_cbo",
                        "situacao", cap_class("situacao").alias("cap_class"))


def approx_quantity_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantity_quantiles(SourceTables(spark, folder).production)


def heavy_hitter_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_pairs(SourceTables(spark, folder).production)


def approx_distinct_pairs_per_facility_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_pairs_per_facility(SourceTables(spark, folder).production)


def rejection_audit_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return rejection_audit_sample(SourceTables(spark, folder).production)
