"""Quality bars of the learned helpers, and the duplicate matcher on made-up records."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from snapgrid.plans import models as M
from snapgrid.plans.facts import production_facts
from snapgrid.plans.production_reports import unmapped_pairs
from snapgrid.sources.tables import SourceTables


def _auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n1, n0 = pos.sum(), len(labels) - pos.sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_risk_model_auc_and_coverage(spark, sf01):
    t = SourceTables(spark, sf01)
    scored = M.rejection_risk_model_job(spark, sf01)
    facts = production_facts(t.production, []).where(F.col("competencia") >= "2025-01-01") \
        .select("source_file", "line_no", (F.col("situacao") != "").cast("int").alias("y"))
    joined = facts.join(scored, ["source_file", "line_no"], "left").toPandas()
    assert joined["probability"].notna().all()
    assert joined["probability"].between(0, 1).all()
    assert _auc(joined["y"].to_numpy(), joined["probability"].to_numpy()) >= 0.65


def test_forecast_beats_naive(spark, sf01):
    t = SourceTables(spark, sf01)
    fc = M.production_forecast_job(spark, sf01)
    monthly = M._monthly(t.production).withColumnRenamed("m", "competencia")
    naive = M._candidates(M._monthly(t.production), M.FIRST_TARGET).select("cod_cnes", "naive")
    ev = fc.join(monthly, ["cod_cnes", "competencia"], "left").fillna(0.0, ["x"]).join(naive, "cod_cnes")
    row = ev.agg(F.sum(F.abs(F.col("forecast") - F.col("x"))).alias("model"),
                 F.sum(F.abs(F.col("naive") - F.col("x"))).alias("naive"), F.min("forecast").alias("low")).first()
    assert row["model"] <= row["naive"] and row["low"] >= 0
    months = {r[0] for r in fc.select("competencia").distinct().collect()}
    assert months == {dt.date(2026, 7, 1), dt.date(2026, 8, 1), dt.date(2026, 9, 1)}


def test_suggestions_cover_every_unmapped_pair(spark, odd):
    t = SourceTables(spark, odd)
    got = M.rule_level_suggestion_job(spark, odd)
    assert got.where(F.col("suggested_level").isNull()).count() == 0
    missing = unmapped_pairs(t.production, t.rules).select("cod_proced", "cod_cbo")
    assert missing.join(got, ["cod_proced", "cod_cbo"], "left_anti").count() == 0


def test_clusters_cover_every_facility(spark, odd):
    t = SourceTables(spark, odd)
    got = M.facility_procedure_clusters_job(spark, odd)
    assert got.count() == t.production.select("cod_cnes").distinct().count()
    assert got.select("cod_cnes").distinct().count() == got.count()


def test_duplicate_matching_links_to_block_representative(spark):
    # Made-up staff records for the test.
    rows = [
        ("f.csv", 1, "0000001", dt.date(2024, 1, 1), "ANA  SOUZA", "111", "225125"),
        ("f.csv", 2, "0000001", dt.date(2024, 2, 1), "ANA SOUZA", "111", "225125"),
        ("f.csv", 3, "0000001", dt.date(2024, 3, 1), "ANA SOUSA", "222", "225125"),
        ("f.csv", 4, "0000001", dt.date(2024, 3, 1), "BRUNO LIMA", "333", "225125"),
        ("f.csv", 5, "0000002", dt.date(2024, 3, 1), "ANA SOUSA", "444", "225125"),
    ]
    staff = spark.createDataFrame(rows, "source_file string, line_no long, cod_cnes string, competencia date, "
                                        "profissional_nome string, cns string, cod_cbo string")
    got = {(r["cns"], r["matched_cns"]) for r in M.duplicate_professional_matching(staff).collect()}
    assert got == {("222", "111")}


def test_duplicate_matching_finds_all_similar_names(spark):
    # Made-up staff records for the test.
    names = [("1", "111", "MARIA CASTILHO"), ("1", "111", "MARIA CASTILHO"), ("1", "222", "MARIA CASTRO"), ("1", "333", "MARIA CASTROS"),
             ("2", "444", "NARIA CASTRO"), ("2", "555", "MARIA CASTILHO"), ("2", "666", None), ("2", "777", "")]
    staff = spark.createDataFrame([(f, c, n, "225125" if f == "1" else "223505") for f, c, n in names], "cod_cnes string, cns string, profissional_nome string, cod_cbo string")
    pairs = lambda found: {(r["cns"], r["matched_cns"], r["name_distance"]) for r in found.collect()}
    assert pairs(M.duplicate_professional_matching(staff)) == {("333", "222", 1)}
    assert pairs(M.duplicate_professional_matching(staff, across_facilities=True)) == {
        ("333", "222", 1), ("444", "222", 1), ("444", "333", 2), ("555", "111", 0)}


def test_forms_of_names_are_not_broadcast(spark, capsys):
    names = spark.range(50).select(F.concat(F.lit("PERSON "), "id").alias("name"))
    M.similar_names(names).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rejection_rates_are_stored_before_they_meet_the_facts(spark):
    train = spark.createDataFrame([("1", "a", "x", 1.0), ("2", "a", "x", 0.0)], "cod_cnes string, cod_proced string, cod_cbo string, label double")
    rates = M.target_encodings(train)
    assert all(rates[name].inputFiles() for name in M.ENCODED_KEYS)
    assert rates["proc"].collect() == [("a", 0.5)]
