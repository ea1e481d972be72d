"""Reports over the facility registry history and its coverage by the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.operators.joins import nest_many
from snapgrid.operators.temporal import change_runs, month_gaps
from snapgrid.plans.facts import production_facts, staff_rows
from snapgrid.sources.tables import SourceTables
from snapgrid.sources.warehouse import publish

TRACKED = ["nome_fantasia", "tipo_estabelecimento", "nivel_atencao", "status"]


def facility_change_history(snapshots: DataFrame) -> DataFrame:
    """Versioned facility records with validity intervals, one per run of unchanged attributes."""
    return change_runs(snapshots, ["cod_cnes"], "competencia", TRACKED)


def facility_snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Runs of missing months between each facility's first and last snapshot."""
    return month_gaps(snapshots, ["cod_cnes"], "competencia")


def facility_month_coverage(snapshots: DataFrame, staff: DataFrame, production: DataFrame) -> DataFrame:
    """Per (facility, month) seen anywhere: which tables have it and how many lines.

    The three tables are tagged and unioned, then grouped once: one shuffle,
    partially aggregated on every side.
    """
    def tagged(df: DataFrame, snap: int, st: int, prod: int) -> DataFrame:
        return df.select("cod_cnes", "competencia", F.lit(snap).alias("__snap"),
                         F.lit(st).alias("__staff"), F.lit(prod).alias("__prod"))

    lines = tagged(snapshots, 1, 0, 0).unionByName(tagged(staff, 0, 1, 0)).unionByName(tagged(production, 0, 0, 1))
    per_pair = lines.groupBy("cod_cnes", "competencia").agg(
        F.sum("__snap").alias("__s"), F.sum("__staff").cast("bigint").alias("staff_lines"),
        F.sum("__prod").cast("bigint").alias("production_lines"),
    )
    return per_pair.select(
        "cod_cnes", "competencia", (F.col("__s") > 0).alias("has_snapshot"),
        (F.col("staff_lines") > 0).alias("has_staff"), (F.col("production_lines") > 0).alias("has_production"),
        "staff_lines", "production_lines",
    )


def facility_nested_records(snapshots: DataFrame, staff: DataFrame, production: DataFrame) -> DataFrame:
    """One record per snapshot with its same-month staff and facts as sorted nested lists."""
    snaps = snapshots.select("cod_cnes", "competencia", "nome_fantasia").dropDuplicates(["cod_cnes", "competencia"])
    people = staff_rows(staff, typed_hours=False)
    facts = production_facts(production, ["qtd_aprovada"])
    with_staff = nest_many(snaps, people, ["cod_cnes", "competencia"], "staff",
                           ["cns", "cod_cbo", "profissional_nome"])
    return nest_many(with_staff, facts, ["cod_cnes", "competencia"], "facts",
                     ["cod_proced", "cod_cbo", "situacao", "qtd_aprovada"])


def facility_change_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the versioned facility table and return what is stored."""
    return publish(spark, facility_change_history(SourceTables(spark, folder).snapshots), "facility-versions")


def facility_snapshot_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_snapshot_gaps(SourceTables(spark, folder).snapshots)


def facility_month_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return facility_month_coverage(t.snapshots, t.staff, t.production)


def facility_nested_records_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return facility_nested_records(t.snapshots, t.staff, t.production)
