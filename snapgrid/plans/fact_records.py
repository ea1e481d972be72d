"""Facts with their exact-month facility record attached (the to-one relation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapgrid.operators.joins import nest_one
from snapgrid.plans.facts import production_facts
from snapgrid.sources.tables import SourceTables

FACILITY_FIELDS = ["nome_fantasia", "tipo_estabelecimento", "nivel_atencao", "status"]


def fact_facility_records(production: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each fact with ``facility``: its facility's snapshot of exactly the same month as a
    nested record, null when that month has no snapshot."""
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada"])
    snaps = snapshots.select("cod_cnes", "competencia", *FACILITY_FIELDS).dropDuplicates(["cod_cnes", "competencia"])
    joined = nest_one(facts, snaps, ["cod_cnes", "competencia"], ["cod_cnes", "competencia"], "facility",
                      FACILITY_FIELDS)
    return joined.select("source_file", "line_no", "cod_cnes", "competencia", "cod_proced", "cod_cbo",
                         "qtd_apresentada", "qtd_aprovada", "situacao", "facility")


def fact_facility_records_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return fact_facility_records(t.production, t.snapshots)
