"""Estimates within their stated error, and the anomaly flags against reference SQL."""

import math

from pyspark.sql import functions as F

from snapgrid.plans import anomalies, approximate as ap
from snapgrid.plans.facts import production_facts
from snapgrid.plans.oracles import oracle_queries
from snapgrid.sources.tables import SourceTables
from tests.compare import assert_same_rows


def test_anomaly_flags_match_sql(spark, odd):
    assert_same_rows(anomalies.production_anomaly_flags_job(spark, odd), odd,
                     oracle_queries()["production_anomaly_flags"])


def test_quantiles_within_rank_error(spark, odd):
    t = SourceTables(spark, odd)
    facts = production_facts(t.production, ["qtd_apresentada"])
    values = {}
    for r in facts.select("cod_proced", "qtd_apresentada").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in ap.approx_quantity_quantiles_job(spark, odd).collect():
        vals = sorted(values[r["cod_proced"]])
        n = len(vals)
        assert r["facts"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_exact_threshold(spark, odd):
    t = SourceTables(spark, odd)
    facts = production_facts(t.production, []).where(F.col("cod_cbo").isNotNull())
    counts = {(r[0], r[1]): r[2] for r in facts.groupBy("cod_proced", "cod_cbo").count().collect()}
    n = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in ap.heavy_hitter_pairs_job(spark, odd).collect()}
    must = {k for k, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for k, v in got.items():
        assert counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n
