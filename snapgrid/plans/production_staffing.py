"""Production beside the people who could have done it: missing occupations, shares of teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions import rejection_flag
from snapgrid.operators.joins import membership_flag
from snapgrid.operators.temporal import latest_before
from snapgrid.plans.facts import production_facts, staff_rows
from snapgrid.sources.tables import SourceTables

PAIR = ["cod_cnes", "competencia"]
OCCUPIED = [*PAIR, "cod_cbo"]


def production_without_professional(production: DataFrame, staff: DataFrame) -> DataFrame:
    """Per facility, month and occupation with production that nobody at the facility could have
    done: its volume, whether the month has any staff lines at all (a missing
    person or a missing extract), and the last earlier month in which the occupation was staffed."""
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada"]).where("cod_cbo is not null")
    claimed = facts.groupBy(*OCCUPIED).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(rejection_flag("situacao")).alias("rejected_facts"),
        F.sum("qtd_apresentada").cast("bigint").alias("qtd_apresentada_total"),
        F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_total"))
    staffed = staff.select(*OCCUPIED).distinct()
    alone = membership_flag(claimed.join(staffed, OCCUPIED, "left_anti"), staffed, PAIR, "has_staff_lines")
    return latest_before(alone, staffed, ["cod_cnes", "cod_cbo"], "competencia", "last_staffed").select(
        *OCCUPIED, "facts", "rejected_facts", "qtd_apresentada_total", "qtd_aprovada_total", "has_staff_lines", "last_staffed")


def team_production(production: DataFrame, staff: DataFrame) -> DataFrame:
    """Per facility, month and team ('' for people without one): members, facts that the team has a
    share of, and the quantities shared out to it.

    The quantities of an occupation are shared equally among the facility's staff lines of that
    occupation and month; those of an occupation that nobody holds go to ''. All facts of an
    occupation are shared alike, so production is summed per occupation before it
    meets the teams, and no fact is repeated for each member."""
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada"])
    claimed = facts.groupBy(*OCCUPIED).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("qtd_apresentada").alias("apresentada"), F.sum("qtd_aprovada").alias("aprovada"))
    people = staff_rows(staff, typed_hours=False).withColumn("equipe_ine", F.coalesce("equipe_ine", F.lit("")))
    lines = people.groupBy(*OCCUPIED, "equipe_ine").agg(F.count(F.lit(1)).alias("lines"))
    held = lines.groupBy(*OCCUPIED).agg(F.sum("lines").alias("all_lines"))
    shares = claimed.join(lines.join(held, OCCUPIED), OCCUPIED, "left")
    part = F.coalesce(F.col("lines") / F.col("all_lines"), F.lit(1.0))
    shares = shares.groupBy(*PAIR, F.coalesce("equipe_ine", F.lit("")).alias("equipe_ine")).agg(
        F.sum("facts").alias("facts"), F.sum(F.col("apresentada") * part).alias("qtd_apresentada"),
        F.sum(F.col("aprovada") * part).alias("qtd_aprovada"))
    members = people.groupBy(*PAIR, "equipe_ine").agg(F.count_distinct("cns").alias("members"))
    team = [*PAIR, "equipe_ine"]
    return members.join(shares, team, "full").select(
        *team, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("members", "facts")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("qtd_apresentada", "qtd_aprovada")])


def production_without_professional_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return production_without_professional(t.production, t.staff)


def team_production_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return team_production(t.production, t.staff)
