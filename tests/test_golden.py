"""Golden cases: every cascade step, the as-of table, loading edge cases, planted defects.
All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from snapgrid.functions import  rejection_flag
from snapgrid.operators.dedup import first_per_key
from snapgrid.operators.integrity import duplicate_keys, missing_parents, orphan_preflight
from snapgrid.operators.loading import append_if_absent, assign_ids
from snapgrid.operators.temporal import asof_join, change_runs, month_gaps

L0 = "AMBULATORIAL - 01 ATENCAO BASICA"
L1 = "AMBULATORIAL - 01 ATENCAO BASICA, AMBULATORIAL - 02 MEDIA COMPLEXIDADE"
L2 = "AMBULATORIAL - 02 MEDIA COMPLEXIDADE"
L3 = "AMBULATORIAL - 02 MEDIA COMPLEXIDADE, HOSPITALAR - 05 MEDIA COMPLEXIDADE"
L4 = "- 00 NAO SE APLICA"


def test_asof_and_preflight_table(spark):
    snaps = spark.createDataFrame(
        [("A", dt.date(2024, 2, 1), "old"), ("A", dt.date(2024, 5, 1), None)],
        "cod_cnes string, competencia date, tipo string")
    facts = spark.createDataFrame(
        [("A", dt.date(2024, m, 1)) for m in (1, 2, 3, 5)] + [("B", dt.date(2024, 5, 1))],
        "cod_cnes string, competencia date")
    got = {(r[0], r[1].month): r[2] for r in asof_join(facts, snaps, ["cod_cnes"], "competencia", "competencia",
                                                      {"tipo": "tipo"}).collect()}
    assert got == {("A", 2): "old", ("A", 3): "old", ("A", 5): None}
    orphans = {(r[0], r[1].month) for r in orphan_preflight(facts, snaps, ["cod_cnes", "competencia"]).collect()}
    assert orphans == {("A", 1), ("A", 3), ("B", 5)}


def test_change_runs_and_gaps(spark):
    rows = [("A", dt.date(2024, m, 1), v) for m, v in ((1, "x"), (2, "x"), (4, "y"), (5, "x"), (9, None), (10, None))]
    df = spark.createDataFrame(rows, "cod_cnes string, competencia date, v string")
    runs = sorted((r["version"], r["valid_from"].month, r["valid_to"].month if r["valid_to"] else None,
                   r["snapshots"], r["v"]) for r in change_runs(df, ["cod_cnes"], "competencia", ["v"]).collect())
    assert runs == [(1, 1, 4, 2, "x"), (2, 4, 5, 1, "y"), (3, 5, 9, 1, "x"), (4, 9, None, 2, None)]
    gaps = sorted((r[1].month, r[2].month, r[3]) for r in month_gaps(df, ["cod_cnes"], "competencia").collect())
    assert gaps == [(3, 3, 1), (6, 8, 3)]


def test_loading_edge_cases(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("X",)], "s string")
    assert [r[0] for r in df.select(rejection_flag("s")).collect()] == [False, False, True, True]
    incoming = spark.createDataFrame(
        [("k1", "", "f", 1, 10), ("k1", "", "f", 2, 20), ("k1", "R", "f", 3, 30), ("k2", "", "f", 1, 40),
         (None, "", "f", 5, 50), (None, "", "f", 6, 60)],
        "k string, s string, source_file string, line_no long, v int")
    stored = spark.createDataFrame([("k2", "", 99)], "k string, s string, v int")
    got = sorted((r["k"] or "-", r["s"], r["v"]) for r in
                 append_if_absent(incoming, stored, ["k", "s"], ["source_file", "line_no"]).collect())
    # First line wins; a stored key is never replaced; another situacao is another fact;
    # keys with a null part never conflict.
    assert got == [("-", "", 50), ("-", "", 60), ("k1", "", 10), ("k1", "R", 30)]


def test_first_per_key_keeps_null_keys_apart(spark):
    df = spark.createDataFrame([(None, "a", 1), (None, "a", 1), (None, "b", 2), ("x", "c", 3), ("x", "d", 4)],
                               "k string, f string, n long")
    got = sorted((r["k"] or "-", r["f"]) for r in first_per_key(df, ["k"], ["f", "n"], null_keys_merge=False).collect())
    assert got == [("-", "a"), ("-", "b"), ("x", "c")]


def test_planted_constraint_defects(spark):
    parent = spark.createDataFrame([("001",), ("002",)], "cod string")
    child = spark.createDataFrame([("001", 1), ("003", 2), (None, 3), ("001", 4)], "cod string, n int")
    assert [r["n"] for r in missing_parents(child, parent, ["cod"], ["cod"]).collect()] == [2]
    dups = duplicate_keys(child.select("cod"), ["cod"]).collect()
    assert [(r["cod"], r["occurrences"], r["distinct_rows"]) for r in dups] == [("001", 2, 1)]
    clean = duplicate_keys(parent, ["cod"])
    assert clean.count() == 0


def test_assign_ids_continue_and_keep(spark):
    rows = [(None, f"k{i:03d}") for i in range(50)] + [(7, "kept")]
    df = spark.createDataFrame(rows, "id long, k string").repartition(5)
    out = {r["k"]: r["id"] for r in assign_ids(df, ["k"], 100, partitions=4).collect()}
    assert out["kept"] == 7
    assert [out[f"k{i:03d}"] for i in range(50)] == list(range(101, 151))
