"""Bring a stored table of classified production up to date after new facts, registry snapshots and rules.

Only what an arrival can change is computed again: the facility months that have new lines or now
take a new snapshot, and the pairs of procedure and occupation whose first rule is new. A fact's
key holds all four columns, so the lines that compete for a fact are always looked at together.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.operators.joins import counted_broadcast
from snapgrid.operators.temporal import asof_join
from snapgrid.plans.facts import LINE_ORDER
from snapgrid.plans.views import CLASSIFIED_COLUMNS, classified_production, first_rule_per_pair
from snapgrid.session import setting
from snapgrid.sources.monthly import MonthlyTable
from snapgrid.sources.warehouse import publish

FACILITY_MONTH = ["cod_cnes", "competencia"]
PAIR = ["cod_proced", "cod_cbo"]
FACILITY_SHOWN = ("nome_fantasia", "tipo_estabelecimento", "nivel_atencao")
# Stored rows are sorted by month where they are read, so a task should read few of them.
SPLIT = "16m"


class Sources(NamedTuple):
    """The tables that classified production is made of."""

    production: DataFrame
    snapshots: DataFrame
    short_names: DataFrame
    procedures: DataFrame
    occupations: DataFrame
    rules: DataFrame
    aps_list: DataFrame


def build_classified(spark: SparkSession, root: str, sources: Sources) -> MonthlyTable:
    """Store the classified production of ``sources`` under ``root``."""
    rows = classified_production(*sources, in_months=True)
    table = MonthlyTable(spark, root, rows.schema)
    table.replace(rows)
    return table


def months_touched(sources: Sources, production: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(cod_cnes, competencia) with new lines, or where the new snapshots change what the table shows of the facility."""
    months = sources.production.select(*FACILITY_MONTH).distinct()
    earlier = sources.snapshots.join(snapshots.select(*FACILITY_MONTH).distinct(), FACILITY_MONTH, "left_anti")
    for rows, name in ((earlier, "before"), (sources.snapshots, "after")):
        columns = {c: f"__{name}_{c}" for c in (*FACILITY_SHOWN, "found")}  # "found" tells empty attributes from no snapshot
        months = asof_join(months, rows.withColumn("found", F.lit(True)), ["cod_cnes"], "competencia", "competencia", columns, how="left")
        months = months.withColumn(name, F.struct(*columns.values())).drop(*columns.values())
    moved = months.where(~F.col("before").eqNullSafe(F.col("after"))).select(*FACILITY_MONTH)
    return production.select(*FACILITY_MONTH).union(moved).distinct()


def refresh_classified(table: MonthlyTable, sources: Sources, production: DataFrame, snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Update ``table`` after the given lines arrived, which ``sources`` hold already, and return the
    facts whose row was added, removed or changed, with their care level before and after.
    The same update again changes nothing and returns no rows."""
    spark = table.spark
    months = publish(spark, months_touched(sources, production, snapshots), "months-touched")
    pairs = first_rule_per_pair(sources.rules).select(*PAIR, "line_no").join(rules.select(*PAIR, "line_no").distinct(), [*PAIR, "line_no"], "left_semi")
    pairs = publish(spark, pairs.select(*PAIR), "rules-touched")

    def touched(rows: DataFrame, wanted: bool = True) -> DataFrame:
        marked = rows.join(counted_broadcast(months).withColumn("__month", F.lit(True)), FACILITY_MONTH, "left")
        marked = marked.join(counted_broadcast(pairs).withColumn("__rule", F.lit(True)), PAIR, "left")
        return marked.where(F.coalesce(F.expr("__month or __rule"), F.lit(False)) == wanted).select(*rows.columns)

    def side(rows: DataFrame, new: bool) -> DataFrame:
        row = F.struct(*[c for c in CLASSIFIED_COLUMNS if c not in LINE_ORDER])
        return rows.select(*LINE_ORDER, row.alias("row"), F.lit(new).alias("new"))

    def only(new: bool) -> Column:
        return F.min(F.when(F.col("new") == new, F.col("row")))

    again = classified_production(*sources._replace(production=touched(sources.production)))
    both = side(touched(table.read()), False).union(side(again, True)).groupBy(*LINE_ORDER).agg(only(False).alias("before"), only(True).alias("after"))
    both = publish(spark, both, "classified-again")
    changes = both.where(~F.col("before").eqNullSafe(F.col("after")))

    month = F.coalesce("after.competencia", "before.competencia").alias("competencia")
    stale = changes.select(month).distinct()
    again = both.where("after is not null").select(*LINE_ORDER, "after.*").hint("rebalance", "competencia")
    rows = touched(table.read(), False).unionByName(again).join(F.broadcast(stale), "competencia", "left_semi")  # bounded by the calendar
    with setting(spark, "spark.sql.files.maxPartitionBytes", SPLIT):
        table.replace(rows, stale)

    change = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed").otherwise("changed")
    return changes.select(
        *LINE_ORDER, change.alias("change"), F.coalesce("after.cod_cnes", "before.cod_cnes").alias("cod_cnes"), month,
        F.col("before.nivel_atencao_efetivo").alias("nivel_antes"), F.col("after.nivel_atencao_efetivo").alias("nivel_depois"))
