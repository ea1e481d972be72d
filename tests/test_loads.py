"""Loads against their reference SQL, plus the idempotency and id laws."""

import pytest
from pyspark.sql import functions as F

from snapgrid.plans import loads as L
from snapgrid.plans.oracles import oracle_queries
from snapgrid.sources.tables import SourceTables
from snapgrid.sources.warehouse import Warehouse
from snapgrid.specs import PRODUCTION

SQL = oracle_queries()

JOBS = {
    "load_occupations": L.load_occupations_job,
    "load_procedures": L.load_procedures_job,
    "load_short_names": L.load_short_names_job,
    "load_aps_occupations": L.load_aps_occupations_job,
    "load_facility_snapshots": L.load_facility_snapshots_job,
    "load_care_rules": L.load_care_rules_job,
    "load_staff_links": L.load_staff_links_job,
    "load_production": L.load_production_job,
    "assign_fact_ids": L.assign_fact_ids_job,
    "monthly_incremental_load": L.monthly_incremental_load_job,
}


def test_second_load_inserts_nothing_and_ids_continue(spark, sf001):
    t = SourceTables(spark, sf001)
    wh = Warehouse.fresh(spark, "twice")
    prepared = lambda df: L.prepare_production(df, t.snapshots, t.procedures, t.occupations)
    early = t.production.where(F.col("competencia") < "2022-01-01")
    first = L.load(wh, prepared(early))
    assert first["rows_read"] == first["rows_inserted"] + first["rows_skipped"] + first["rows_invalid"]
    again = L.load(wh, prepared(early))
    assert again["rows_inserted"] == 0
    rest = L.load(wh, prepared(t.production))
    stored = L.stored_table(wh, PRODUCTION)
    ids = stored.agg(F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id")).first()
    total = first["rows_inserted"] + rest["rows_inserted"]
    assert tuple(ids) == (total, total, 1, total)
    late_ids = stored.where(F.col("competencia") >= "2022-01-01").agg(F.min("id")).first()[0]
    assert late_ids > first["rows_inserted"]


def test_initial_load_stops_at_first_failing_table(spark, odd):
    out = {r["table_name"]: r for r in L.warehouse_initial_load_job(spark, odd).collect()}
    steps = [out[n] for n in L.STEPS]
    failed = [r for r in steps if r["status"] == "failed"]
    assert len(failed) <= 1
    if failed:
        after = [r for r in steps if r["step"] > failed[0]["step"]]
        assert all(r["status"] == "not_run" and r["rows_read"] is None for r in after)
        assert failed[0]["rows_inserted"] == 0 and failed[0]["rows_invalid"] > 0
    for r in steps:
        if r["status"] == "loaded":
            assert r["rows_read"] == r["rows_inserted"] + r["rows_skipped"] + r["rows_invalid"]
            assert r["rows_invalid"] == 0


def test_incremental_month_resumes_after_partial_write(spark, sf001):
    t = SourceTables(spark, sf001)
    from snapgrid.plans.production_reports import batch_month
    month = t.production.agg(F.max(batch_month(F.col("source_file")))).first()[0]
    prepared = lambda df: L.prepare_production(df, t.snapshots, t.procedures, t.occupations)
    earlier = t.production.where(batch_month(F.col("source_file")) < F.lit(month))
    this = t.production.where(batch_month(F.col("source_file")) == F.lit(month))
    cols = PRODUCTION.column_names + ["is_glosada"]
    outcomes = []
    for partial in (False, True):
        wh = Warehouse.fresh(spark, "resume")
        L.load(wh, prepared(earlier))
        if partial:
            L.load(wh, prepared(this.where(F.col("line_no") <= 20)))
        L.incremental_month(spark, t, wh, month)
        rerun = L.incremental_month(spark, t, wh, month)
        assert rerun["rows_inserted"] == 0
        rows = [tuple(r) for r in L.stored_table(wh, PRODUCTION).select(*cols).collect()]
        outcomes.append(sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r)))
    assert outcomes[0] == outcomes[1]


def test_sliced_append_bounds_file_rows(spark, sf001, tmp_path):
    t = SourceTables(spark, sf001)
    from snapgrid.sources.warehouse import sliced
    facts = t.production.select("cod_cnes", "competencia", "cod_proced").where(F.col("competencia") < "2020-01-01")
    out = sliced(facts, ["competencia"], ["cod_cnes"], rows_per_file=20)
    per_task = out.groupBy(F.spark_partition_id().alias("p"), "competencia").count().collect()
    biggest = facts.groupBy("competencia").count().agg(F.max("count")).first()[0]
    assert max(r["count"] for r in per_task) < biggest
    assert out.count() == facts.count()


def test_text_input_quarantines_malformed_values(spark, sf001):
    t = SourceTables(spark, sf001)
    snap = t.snapshots.where(F.col("nome_fantasia").isNotNull()).select("cod_cnes", "competencia").first()
    proc = t.procedures.first()["cod_proced"]
    occ = t.occupations.first()["cod_cbo"]
    day = snap["competencia"].isoformat()
    # Made-up text lines: good, unit suffix, malformed quantity, overflowing money, bad date.
    lines = [
        ("f.csv", "1", snap["cod_cnes"], day, proc, occ, "10", "10", "1.005", "", None),
        ("f.csv", "2", snap["cod_cnes"], day, proc, occ, "40h", "12.7", None, None, "X"),
        ("f.csv", "3", snap["cod_cnes"], day, proc, occ, "abc", "1", None, None, "Y"),
        ("f.csv", "4", snap["cod_cnes"], day, proc, occ, "1", "1", "10000000000", None, "Z"),
        ("f.csv", "5", snap["cod_cnes"], "2024-13-01", proc, occ, "1", "1", None, None, "W"),
    ]
    cols = ["source_file", "line_no", "cod_cnes", "competencia", "cod_proced", "cod_cbo", "qtd_apresentada",
            "qtd_aprovada", "val_apresentado", "val_aprovado", "situacao"]
    raw = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in cols)) \
        .withColumn("line_no", F.col("line_no").cast("bigint"))
    wh = Warehouse.fresh(spark, "text-load")
    report = L.load(wh, L.prepare_production(raw, t.snapshots, t.procedures, t.occupations))
    assert (report["rows_inserted"], report["rows_invalid"]) == (2, 3)
    stored = {r["situacao"]: r for r in L.stored_table(wh, PRODUCTION).collect()}
    assert str(stored[""]["val_apresentado"]) == "1.01" and stored[""]["val_aprovado"] is None
    assert (stored["X"]["qtd_apresentada"], stored["X"]["qtd_aprovada"]) == (40, 12)
    reasons = {r["line_no"]: r["reason"] for r in spark.read.parquet(wh.path("production__quarantine")).collect()}
    assert reasons == {3: "malformed_qtd_apresentada", 4: "malformed_val_apresentado", 5: "malformed_competencia"}


def test_staff_report_by_file_adds_up_to_the_load(spark, odd):
    t = SourceTables(spark, odd)
    by_file = L.staff_load_report_job(spark, odd).collect()
    report = L.load(Warehouse.fresh(spark, "staff-totals"), L.prepare_staff(t.staff, t.snapshots, t.occupations))
    totals = {k: sum(r[k] for r in by_file)
              for k in ("lines_read", "lines_inserted", "lines_skipped", "lines_quarantined")}
    assert totals == {"lines_read": report["rows_read"], "lines_inserted": report["rows_inserted"],
                      "lines_skipped": report["rows_skipped"], "lines_quarantined": report["rows_invalid"]}
    raw = {r["source_file"]: r["count"] for r in t.staff.groupBy("source_file").count().collect()}
    assert {r["source_file"]: r["lines_read"] for r in by_file} == raw
    for r in by_file:
        assert sum(r["quarantine_reasons"].values()) == r["lines_quarantined"]
        assert r["lines_skipped"] >= 0
    assert report["rows_skipped"] > 0 and report["rows_invalid"] > 0


def test_supplied_ids_are_kept_and_reruns_quarantine_nothing_new(spark, sf001):
    t = SourceTables(spark, sf001)
    snap = t.snapshots.where(F.col("nome_fantasia").isNotNull()).select("cod_cnes", "competencia").first()
    proc, occ = t.procedures.first()["cod_proced"], t.occupations.first()["cod_cbo"]
    columns = ("source_file string, line_no bigint, cod_cnes string, competencia date, cod_proced string, cod_cbo string, "
               "qtd_apresentada int, qtd_aprovada int, situacao string, id bigint")

    def run(wh, *lines):
        rows = [("f.csv", n, snap["cod_cnes"], snap["competencia"], proc, occ, quantity, 1, status, id_)
                for n, (status, quantity, id_) in enumerate(lines)]
        return L.load(wh, L.prepare_production(spark.createDataFrame(rows, columns), t.snapshots, t.procedures, t.occupations))

    wh = Warehouse.fresh(spark, "supplied-ids")
    lines = [("A", 1, None), ("B", 1, 2), ("C", 1, None), ("D", None, None), ("D", None, None)]
    assert run(wh, *lines)["rows_inserted"] == 3
    assert run(wh, *lines)["rows_inserted"] == 0
    ids = {r["situacao"]: r["id"] for r in L.stored_table(wh, PRODUCTION).collect()}
    assert ids == {"A": 3, "B": 2, "C": 4}
    assert spark.read.parquet(wh.path("production__quarantine")).count() == 2
    with pytest.raises(ValueError, match="id 2"):
        run(wh, ("E", 1, 2))


def test_hours_too_large_to_store_are_quarantined(spark, sf001):
    t = SourceTables(spark, sf001)
    snap = t.snapshots.where(F.col("nome_fantasia").isNotNull()).first()
    one = t.staff.limit(1).withColumn("cod_cnes", F.lit(snap["cod_cnes"])).withColumn("competencia", F.lit(snap["competencia"]))
    one = one.withColumn("cod_cbo", F.lit(t.occupations.first()["cod_cbo"])).withColumn("ch_outros", F.lit("99999999999"))
    wh = Warehouse.fresh(spark, "large-hours")
    assert L.load(wh, L.prepare_staff(one, t.snapshots, t.occupations))["rows_invalid"] == 1
    assert spark.read.parquet(wh.path("staff__quarantine")).first()["reason"] == "malformed_ch_outros"
