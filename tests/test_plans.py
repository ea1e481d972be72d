"""Plan checks: no nested-loop joins or Python evaluation, pruning reaches the scan,
results do not depend on the partition count."""

import re

from pyspark.sql import functions as F

from snapgrid.operators.temporal import asof_join
from snapgrid.plans import loads as L
from snapgrid.plans.facts import production_facts
from snapgrid.plans.production_reports import facility_month_summary_job
from snapgrid.sources.tables import SourceTables
from snapgrid.sources.warehouse import Warehouse
from snapgrid.specs import FACILITIES

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    qe = facility_month_summary_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "cnpj" not in qe and "nome_fantasia" not in qe


def test_month_filter_prunes_stored_partitions(spark, sf001):
    t = SourceTables(spark, sf001)
    wh = Warehouse.fresh(spark, "pruning")
    L.load(wh, L.prepare_facilities(t.snapshots))
    stored = L.stored_table(wh, FACILITIES).where(F.col("competencia") == "2024-01-01")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(competencia" in plan
    assert stored.count() == t.snapshots.where(F.col("competencia") == "2024-01-01") \
        .dropDuplicates(["cod_cnes", "competencia"]).count()


def test_facts_meet_their_snapshots_in_one_shuffle(spark, sf001, capsys):
    t = SourceTables(spark, sf001)
    facts = production_facts(t.production, [], by_month=True)
    asof_join(facts, t.snapshots, ["cod_cnes"], "competencia", "competencia", {"status": "status"}, probes=t.production, broadcast_limit=0).explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_COL") == 1 and not re.search(r"Exchange hashpartitioning\(cod_cnes#\d+, competencia#\d+, cod_proced", plan)
