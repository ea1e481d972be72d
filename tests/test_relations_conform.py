"""All sixteen relation links resolve; CSV text conforms and loads like the typed table."""

import pytest
from pyspark.sql import functions as F
from snapgrid.operators.integrity import orphan_preflight
from snapgrid.plans.relations import links, resolve
from snapgrid.sources.tables import SourceTables
from snapgrid.specs import SPECS


def _tables(t):
    raw = {
        "occupations": t.occupations, "procedures": t.procedures, "short_names": t.short_names,
        "primary_care_occupations": t.aps_list, "facilities": t.snapshots, "rules": t.rules,
        "staff": t.staff, "production": t.production,
    }
    return {name: df.dropDuplicates(list(SPECS[name].key)) if name not in ("staff", "production") else df
            for name, df in raw.items()}


def test_sixteen_links_resolve(spark, sf001):
    tables = _tables(SourceTables(spark, sf001))
    all_links = links()
    assert len(all_links) == 16
    for link in all_links:
        out = resolve(link, tables)
        if link.many:
            parent = tables[link.parent]
            assert out.count() == parent.count()
            listed = out.select(F.sum(F.size(link.child))).first()[0]
            cond = F.lit(True)
            for c in link.child_columns:
                cond = cond & F.col(c).isNotNull()
            child = tables[link.child].where(cond)
            matched = child.join(parent.select(*[F.col(p).alias(c) for p, c in zip(link.parent_columns, link.child_columns)]).distinct(),
                                 list(link.child_columns), "left_semi").count()
            assert listed == matched
        else:
            assert out.count() == tables[link.child].count()
            assert link.parent in out.columns


def test_orphan_preflight_lists_missing_exact_months(spark, sf001):
    t = SourceTables(spark, sf001)
    orphans = orphan_preflight(t.production, t.snapshots, ["cod_cnes", "competencia"])
    keys = {(r[0], r[1]) for r in t.snapshots.select("cod_cnes", "competencia").collect()}
    used = {(r[0], r[1]) for r in t.production.select("cod_cnes", "competencia").distinct().collect()}
    assert {(r[0], r[1]) for r in orphans.collect()} == used - keys


def test_fact_records_attach_exact_month_only(spark, odd):
    from snapgrid.plans.fact_records import fact_facility_records_job
    from snapgrid.plans.facts import production_facts
    t = SourceTables(spark, odd)
    out = fact_facility_records_job(spark, odd)
    assert out.count() == production_facts(t.production, []).count()
    known = t.snapshots.select("cod_cnes", "competencia").distinct()
    with_record = out.where(F.col("facility").isNotNull())
    assert with_record.count() == out.join(known, ["cod_cnes", "competencia"], "left_semi").count()
    sample = with_record.select("cod_cnes", "competencia", "facility.nome_fantasia").limit(20).collect()
    names = {(r[0], r[1]): r[2] for r in t.snapshots.select("cod_cnes", "competencia", "nome_fantasia").collect()}
    assert all(names[(r[0], r[1])] == r[2] for r in sample)
