"""Serving the warehouse through SQL views, and closing months from raw reports into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions.text import blank_to_null
from snapgrid.operators.joins import membership_flag, sized_broadcast
from snapgrid.operators.loading import quarantine_reason
from snapgrid.plans.cleaning import clean_production_reports, failed_report_batches, parse_report_rows
from snapgrid.plans.loads import (
    Prepared, load, load_setting_aside, prepare_production, report_frame, stored_table,
)
from snapgrid.plans.views import (
    STORED_CLASSIFIED, STORED_REJECTED, classify_facts, facility_directory, public_projection, reject_facts,
)
from snapgrid.sources.tables import SourceTables
from snapgrid.sources.warehouse import Warehouse
from snapgrid.specs import (
    FACILITIES, FACT_KEY, OCCUPATIONS, PRIMARY_CARE_OCCUPATIONS, PROCEDURES, PRODUCTION, RULES, SHORT_NAMES,
)

VIEW_NAMES = ("facility_directory", "classified_production", "rejected_claims")
# Tables behind the views, in load order.
SERVED = ("occupations", "procedures", "short_names", "primary_care_occupations", "facilities", "rules", "production")


def publish_stored_views(spark: SparkSession, wh: Warehouse) -> None:
    """Create or replace the three views over the stored tables. Money columns never reach them."""
    snapshots, names, procedures, occupations, rules, listed = (
        stored_table(wh, s) for s in (FACILITIES, SHORT_NAMES, PROCEDURES, OCCUPATIONS, RULES, PRIMARY_CARE_OCCUPATIONS))
    facts = public_projection(stored_table(wh, PRODUCTION), PRODUCTION)
    catalogs = (snapshots, names, procedures, occupations)
    facility_directory(snapshots, names).createOrReplaceTempView("facility_directory")
    classify_facts(facts, *catalogs, rules, listed, STORED_CLASSIFIED).createOrReplaceTempView("classified_production")
    reject_facts(facts, *catalogs, STORED_REJECTED).createOrReplaceTempView("rejected_claims")


def served_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A new warehouse holding what the loads store of a data folder, ready to be served."""
    wh = Warehouse.fresh(spark, label)
    load_setting_aside(spark, SourceTables(spark, folder), wh, SERVED)
    return wh


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load a data folder into a warehouse, publish the three views over it, and answer a row count
    of each through SQL so that every view is exercised."""
    publish_stored_views(spark, served_warehouse(spark, folder, "views"))
    return spark.sql(" UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in VIEW_NAMES))


def _report_facts(wh: Warehouse, facts: DataFrame) -> Prepared:
    return prepare_production(facts, *(stored_table(wh, s) for s in (FACILITIES, PROCEDURES, OCCUPATIONS)))


def close_months(spark: SparkSession, wh: Warehouse, report_rows: DataFrame) -> int:
    """Clean raw monthly reports, add their facts to the warehouse and publish the views again.

    Failed batches are kept with their reason, faulty facts go to quarantine, and facts that
    are stored already keep their values and ids. Returns the highest id given before, so the
    facts just added are those above it; a second run adds none."""
    facts, failed = clean_production_reports(report_rows)
    wh.append(failed, "failed_report_batches")
    before = stored_table(wh, PRODUCTION).agg(F.max("id")).first()[0] or 0
    wh.append(report_frame(spark, [load(wh, _report_facts(wh, facts))]), "load_report")
    publish_stored_views(spark, wh)
    return before


def monthly_close_job(spark: SparkSession, folder: str) -> DataFrame:
    """Close the months of a folder's raw reports; the published view's rows of the facts added."""
    wh = served_warehouse(spark, folder, "monthly-close")
    before = close_months(spark, wh, SourceTables(spark, folder).report_rows)
    return spark.table("classified_production").where(F.col("id") > before)


def report_line_trace(wh: Warehouse, report_rows: DataFrame, before: int) -> DataFrame:
    """Every raw report line with the stored fact that it became part of, or the reason why it didn't.

    ``wh`` has closed these reports, and ``before`` is the highest id from before that. The outcome is
    the first that applies: facility_twice, mixed_months, missing_value, unknown_code, no_snapshot,
    already_stored, added."""
    parsed = parse_report_rows(report_rows)
    failed = failed_report_batches(parsed)
    for reason in ("facility_in_two_files", "mixed_months"):
        parsed = membership_flag(parsed, failed.where(F.col("reason") == reason), "batch_month", reason)
    # Facts carry the keys as the load reads them, where empty text is missing.
    p = _report_facts(wh, clean_production_reports(report_rows)[0])
    facts = p.rows.select(*FACT_KEY, quarantine_reason(p.checks).alias("__reason"))
    facts = facts.join(stored_table(wh, PRODUCTION).select(*FACT_KEY, "id"), list(FACT_KEY), "left")
    lines, facts = parsed.alias("l"), facts.alias("f")
    key = [(F.col(f"l.{c}") if c in ("competencia", "situacao") else blank_to_null(F.col(f"l.{c}"))).eqNullSafe(F.col(f"f.{c}")) for c in FACT_KEY]
    reason = F.col("__reason")
    outcome = (F.when(F.col("facility_in_two_files"), "facility_twice").when(F.col("mixed_months"), "mixed_months")
               .when(reason.startswith("unknown_"), "unknown_code").when(reason == "no_snapshot_for_month", "no_snapshot")
               .when(reason.isNotNull(), "missing_value").when(F.col("id") > before, "added").otherwise("already_stored"))
    traced = lines.join(sized_broadcast(facts), key, "left").select(
        "source_file", "line_no", *[F.col(f"l.{c}").alias(c) for c in FACT_KEY], "qtd_apresentada", "qtd_aprovada",
        outcome.alias("outcome"), "id")
    return traced.withColumn("id", F.when(F.col("outcome").isin("already_stored", "added"), F.col("id")))


def report_line_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    wh, reports = served_warehouse(spark, folder, "line-trace"), SourceTables(spark, folder).report_rows
    return report_line_trace(wh, reports, close_months(spark, wh, reports))
