"""Filling gaps in the stored registry, so that lines of months without a snapshot can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions import blanks_to_null
from snapgrid.operators.integrity import orphan_preflight
from snapgrid.operators.temporal import asof_join
from snapgrid.plans.loads import load, load_setting_aside, prepare_facilities, stored_table
from snapgrid.sources.tables import SourceTables
from snapgrid.sources.warehouse import Warehouse
from snapgrid.specs import FACILITIES, PRODUCTION, STAFF

PAIR = ["cod_cnes", "competencia"]


def carried_snapshots(lines: DataFrame, facilities: DataFrame) -> DataFrame:
    """The (facility, month) pairs of ``lines`` without a stored snapshot, each with the attributes of the
    facility's latest earlier one and its month in ``copied_from``; nulls where there is none."""
    orphans = orphan_preflight(blanks_to_null(lines.select(*PAIR)), facilities, PAIR)
    attributes = {c: c for c in FACILITIES.column_names if c not in PAIR}
    return asof_join(orphans, facilities, ["cod_cnes"], "competencia", "competencia", attributes, how="left", snapshot_as="copied_from")


def backfill_snapshots(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the carried snapshots to the stored registry; returns each pair with ``copied_from``.

    Stored snapshots stay as they are, and as-of lookups find the same attributes with the copies as
    without. Pairs that a copy has filled are no orphans any more, so a second run adds none."""
    carried = carried_snapshots(lines, stored_table(wh, FACILITIES)).checkpoint()
    load(wh, prepare_facilities(carried.where("copied_from is not null").select(*FACILITIES.column_names)))
    return carried.select(*PAIR, "copied_from")


def orphan_snapshot_backfill(spark: SparkSession, t: SourceTables, wh: Warehouse) -> DataFrame:
    """Load the registry, fill its gaps, then load staff and production: per pair that had no snapshot,
    where its copy came from and how many rows it let in. Lines of pairs that stay orphans go to quarantine."""
    load_setting_aside(spark, t, wh, ("occupations", "procedures", "facilities"))
    pairs = backfill_snapshots(wh, t.staff.select(*PAIR).union(t.production.select(*PAIR)))
    load_setting_aside(spark, t, wh, ("staff", "production"))
    for spec, name in ((STAFF, "staff_rows"), (PRODUCTION, "production_rows")):
        rows = stored_table(wh, spec).groupBy(*PAIR).agg(F.count(F.lit(1)).alias(name))
        pairs = pairs.join(rows, PAIR, "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return pairs


def orphan_snapshot_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_snapshot_backfill(spark, SourceTables(spark, folder), Warehouse.fresh(spark, "backfill"))
