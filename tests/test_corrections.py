"""Skipped corrections, production without staff, team shares and the monthly list.
The hand-written rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from snapgrid.plans import corrections, monthly_list, production_staffing
from snapgrid.plans.oracles import oracle_queries
from tests.compare import assert_same_rows

SQL = oracle_queries()
JOBS = {
    "skipped_corrections": corrections.skipped_corrections_job,
    "rule_revision_impact": corrections.rule_revision_impact_job,
    "production_without_professional": production_staffing.production_without_professional_job,
    "team_production": production_staffing.team_production_job,
    "monthly_list_classification": monthly_list.monthly_list_classification_job,
}
PRODUCTION = ("source_file string, line_no bigint, cod_cnes string, competencia date, cod_proced string, cod_cbo string, "
              "qtd_apresentada int, qtd_aprovada int, val_apresentado decimal(12,2), val_aprovado decimal(12,2), situacao string")
STAFF = "source_file string, line_no bigint, cod_cnes string, competencia date, cod_cbo string, cns string, equipe_ine string, equipe_tipo string"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, SQL[name])


def month(m):
    return dt.date(2024, m, 1)


def facts(spark, *rows):
    """Lines from (file, line, facility, month, procedure, occupation, claimed, approved, money approved, reason)."""
    return spark.createDataFrame([(f, n, c, month(m), p, o, q, a, None, v, s) for f, n, c, m, p, o, q, a, v, s in rows], PRODUCTION)


def test_only_other_figures_are_corrections(spark):
    money = Decimal("1.50")
    lines = [("a", 1, "A", 1, "p", "o", 5, 5, None, None), ("b", 1, "A", 1, "p", "o", 7, 4, money, ""),
             ("b", 2, "B", 1, "p", "o", 5, 5, money, None), ("c", 1, "B", 1, "p", "o", 5, 5, money, None),
             ("a", 2, "C", 1, "p", "o", 5, 5, None, "R"), ("b", 3, "C", 1, "p", "o", 9, 9, None, "R"), ("c", 2, "C", 1, "p", "o", 5, 5, None, "R"),
             ("a", 3, "D", 1, "p", None, 1, 1, None, None), ("b", 4, "D", 1, "p", None, 2, 2, None, None)]
    once = corrections.skipped_corrections(facts(spark, *lines)).collect()
    # B was sent again unchanged, C went back to its first figures, D has no occupation.
    assert [tuple(r) for r in once] == [("A", month(1), "p", "o", "", 2, "a", 1, "b", 1, 2, -1, None, None)]
    assert corrections.skipped_corrections(facts(spark, *lines, *lines)).collect() == once


def test_occupations_that_nobody_held(spark):
    production = facts(spark, ("a", 1, "A", 3, "p", "doc", 5, 4, None, "R"), ("a", 2, "A", 3, "q", "doc", 1, 1, None, None),
                       ("a", 3, "A", 3, "p", "nurse", 1, 1, None, None), ("a", 4, "A", 1, "p", "doc", 2, 2, None, None),
                       ("a", 5, "B", 3, "p", "doc", 2, 2, None, None), ("a", 6, "A", 3, "p", None, 2, 2, None, None))
    held = [("A", 1, "nurse"), ("A", 2, "doc"), ("A", 3, "nurse"), ("A", 4, "doc")]
    staff = spark.createDataFrame([("s", i, c, month(m), o, "1", None, None) for i, (c, m, o) in enumerate(held)], STAFF)
    for people in (staff, staff.union(staff)):
        got = sorted(tuple(r) for r in production_staffing.production_without_professional(production, people).collect())
        assert got == [("A", month(1), "doc", 1, 0, 2, 2, True, None), ("A", month(3), "doc", 2, 1, 6, 5, True, month(2)),
                       ("B", month(3), "doc", 1, 0, 2, 2, False, None)]


def test_shares_of_teams(spark):
    production = facts(spark, ("a", 1, "A", 1, "p", "doc", 9, 6, None, None), ("a", 2, "A", 1, "q", "cook", 2, 2, None, None))
    people = [("doc", "1", "T"), ("doc", "2", "T"), ("doc", "3", None), ("nurse", "4", "U")]
    staff = spark.createDataFrame([("s", i, "A", month(1), o, p, t, None) for i, (o, p, t) in enumerate(people)], STAFF)
    got = {r["equipe_ine"]: tuple(r)[3:] for r in production_staffing.team_production(production, staff).collect()}
    assert got == {"T": (2, 1, 6.0, 4.0), "": (1, 2, 5.0, 4.0), "U": (1, 0, 0.0, 0.0)}


def test_monthly_list_decides_contextual_rules_only(spark):
    production = facts(spark, *[("a", 10 * m + i, "A", m, p, "doc", 1, 1, None, None)
                                for m in (1, 2) for i, p in enumerate(("context", "urgent", "none"))])
    snapshots = spark.createDataFrame([("A", month(1), "HOSPITALAR")], "cod_cnes string, competencia date, nivel_atencao string")
    rules = spark.createDataFrame([(1, "context", "doc", "x", None, "CONTEXTUAL"), (2, "urgent", "doc", "x", None, "URGENCIA")],
                                  "line_no bigint, cod_proced string, cod_cbo string, natureza string, especialidade string, nivel_atencao string")
    fixed = spark.createDataFrame([("other",)], "cod_cbo string")
    monthly = spark.createDataFrame([(month(1), "doc")], "competencia date, cod_cbo string")
    rows = monthly_list.monthly_list_classification(production, snapshots, rules, fixed, monthly).collect()
    got = {(r["cod_proced"], r["competencia"].month): (r["nivel_fixo"], r["nivel_mensal"]) for r in rows}
    assert got == {("context", 1): ("ESPECIALIZADA", "APS"), ("context", 2): ("ESPECIALIZADA", "ESPECIALIZADA"),
                   ("urgent", 1): ("URGENCIA",) * 2, ("urgent", 2): ("URGENCIA",) * 2,
                   ("none", 1): ("HOSPITALAR",) * 2, ("none", 2): ("HOSPITALAR",) * 2}


def test_the_monthly_list_is_published(spark, sf001):
    monthly_list.monthly_list_classification_job(spark, sf001)
    assert spark.sql("select count(*) from monthly_primary_care_list where professionals > 0").first()[0] > 0


def test_rule_revisions_with_and_without_production(spark):
    rule = "Consulta"
    rows = [(1, "p", "doc", rule, None, "CONTEXTUAL"), (2, "p", "doc", rule, None, "URGENCIA"), (3, "p", "doc", rule, None, "wrong"),
            (4, "q", "doc", rule, None, "APS"), (5, "q", "doc", rule, "", "APS"), (6, "r", "doc", rule, None, "APS"), (7, "r", "doc", rule, "TFD", "APS")]
    rules = spark.createDataFrame(rows, "line_no bigint, cod_proced string, cod_cbo string, natureza string, especialidade string, nivel_atencao string")
    procedures = spark.createDataFrame([(c, c) for c in "pqr"], "cod_proced string, descricao string")
    occupations = spark.createDataFrame([("doc", "doc")], "cod_cbo string, descricao string")
    production = facts(spark, ("a", 1, "A", 1, "p", "doc", 5, 4, None, None), ("b", 1, "A", 1, "p", "doc", 9, 9, None, None))
    got = sorted(tuple(r) for r in corrections.rule_revision_impact(rules, procedures, occupations, occupations, production).collect())
    # Line 3 is not valid, and line 5 only writes a missing specialty in another way.
    assert got == [("p", "doc", 1, 2, "APS", "URGENCIA", 1, 4), ("r", "doc", 6, 7, "APS", "APS", 0, 0)]
