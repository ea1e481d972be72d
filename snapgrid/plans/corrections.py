"""Corrections that insert-only loads skip: facts and rules that were sent again with other values.

A load keeps the first line of a key and never updates it. These reports compare that line with
the newest one, so that a person can decide what to correct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions import status_sentinel
from snapgrid.operators.joins import membership_flag, sized_broadcast
from snapgrid.plans.facts import FACT_KEY, LINE_ORDER, production_facts
from snapgrid.plans.loads import prepare_rules, valid_lines
from snapgrid.sources.tables import SourceTables

FIGURES = ["qtd_apresentada", "qtd_aprovada", "val_apresentado", "val_aprovado"]


def first_and_last(lines: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str], *more: Column) -> DataFrame:
    """Per key the first and the last line by ``order``, as the structs ``kept`` and ``newest``, where
    the two differ in one of the ``values`` (null equals null). ``more`` aggregates of the key's lines
    come along."""
    line = F.struct(*order, *values)
    ends = lines.groupBy(*key).agg(F.min(line).alias("kept"), F.max(line).alias("newest"), *more)
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"kept.{c}").eqNullSafe(F.col(f"newest.{c}"))
    return ends.where(~same)


def skipped_corrections(production: DataFrame) -> DataFrame:
    """Facts whose newest line carries other figures than the stored first line, with the change
    that the newest line would make. Lines with a null key part are left out; a file that
    was delivered twice unchanged adds nothing."""
    lines = production.select(*LINE_ORDER, *FACT_KEY, *FIGURES).withColumn("situacao", status_sentinel("situacao")).dropna(subset=FACT_KEY)
    # The lines of a fact are brought together once, and compared and counted there.
    changed = first_and_last(lines.repartition(*FACT_KEY), FACT_KEY, LINE_ORDER, FIGURES, F.count_distinct(*LINE_ORDER).alias("lines"))

    def change(c: str) -> Column:
        kind = "bigint" if c.startswith("qtd_") else "decimal(13,2)"
        return (F.col(f"newest.{c}").cast(kind) - F.col(f"kept.{c}").cast(kind)).cast(kind).alias(f"{c}_change")

    return changed.select(
        *FACT_KEY, "lines", F.col("kept.source_file").alias("kept_file"), F.col("kept.line_no").alias("kept_line"),
        F.col("newest.source_file").alias("newest_file"), F.col("newest.line_no").alias("newest_line"), *map(change, FIGURES))


def rule_revision_impact(rules: DataFrame, procedures: DataFrame, occupations: DataFrame, aps_list: DataFrame,
                         production: DataFrame) -> DataFrame:
    """Pairs whose newest valid rule differs from the stored first one, with the care level under
    each and the production that the correction would reclassify. Pairs without production stay.

    A contextual rule counts as the level that the primary-care list gives the pair's occupation.
    Production is narrowed to the changed pairs before it is deduplicated; the pair is part of
    a fact's key, so this changes no result."""
    pair = ["cod_proced", "cod_cbo"]
    valid = valid_lines(prepare_rules(rules, procedures, occupations))
    changed = first_and_last(valid, pair, ["line_no"], ["natureza", "especialidade", "nivel_atencao"])
    listed = membership_flag(changed, aps_list, "cod_cbo", "__listed")

    def level(line: str) -> Column:
        given = F.col(f"{line}.nivel_atencao")
        in_context = F.when(F.col("__listed"), F.lit("APS")).otherwise(F.lit("ESPECIALIZADA"))
        return F.when(given == "CONTEXTUAL", in_context).otherwise(given).alias(f"{line}_level")

    touched = production.join(sized_broadcast(changed.select(*pair)), pair, "left_semi")
    volume = production_facts(touched, ["qtd_aprovada"]).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("__facts"), F.sum("qtd_aprovada").alias("__total"))
    return listed.join(volume, pair, "left").select(
        *pair, F.col("kept.line_no").alias("kept_line"), F.col("newest.line_no").alias("newest_line"),
        level("kept"), level("newest"), F.coalesce("__facts", F.lit(0)).cast("bigint").alias("facts"),
        F.coalesce("__total", F.lit(0)).cast("bigint").alias("qtd_aprovada_total"))


def skipped_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    return skipped_corrections(SourceTables(spark, folder).production)


def rule_revision_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return rule_revision_impact(t.rules, t.procedures, t.occupations, t.aps_list, t.production)
