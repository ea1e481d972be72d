"""Constraint-checked, idempotent loads of the eight warehouse tables.

Every load follows one path: conform the extract (empty text to null,
typing), tag each line with the first failing check, quarantine those
lines, keep the first valid line per natural key, skip keys already
stored, and append the rest (partitioned by month for temporal tables).
Appends only add keys that are absent, so a rerun, or a rerun after a stop
that left part of a batch written, ends in the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions import blanks_to_null, parse_int_prefix, rejection_flag, status_sentinel
from snapgrid.functions.numbers import has_no_leading_int
from snapgrid.operators.conform import type_checks, typed_conform
from snapgrid.operators.dedup import LINES_PER_PART
from snapgrid.operators.integrity import orphan_preflight, with_reference_flag
from snapgrid.operators.joins import counted_broadcast
from snapgrid.operators.loading import append_if_absent, assign_ids, new_in_ranges, quarantine_reason
from snapgrid.plans.production_reports import batch_file_profile, batch_month
from snapgrid.sources.tables import SourceTables
from snapgrid.sources.warehouse import Warehouse, publish, spec_schema
from snapgrid.specs import (
    CARE_LEVELS, FACILITIES, HOURS_COLUMNS, NATUREZA_VALUES, OCCUPATIONS, PRIMARY_CARE_OCCUPATIONS,
    PROCEDURES, PRODUCTION, RULES, SHORT_NAMES, STAFF, TableSpec,
)

LINE_ORDER = ["source_file", "line_no"]
FACT_ID_ORDER = ["competencia", "cod_cnes", "cod_proced", "cod_cbo", "situacao"]
REPORT_SCHEMA = ("table_name string, rows_read bigint, rows_inserted bigint, "
                 "rows_skipped bigint, rows_invalid bigint, status string")


@dataclass
class Prepared:
    """A conformed extract with its checks, file order and output columns."""
    spec: TableSpec
    rows: DataFrame
    checks: list
    order: list
    columns: list


def _required(columns) -> list:
    return [(f"missing_{c}", F.col(c).isNull()) for c in columns]


def _reference(df: DataFrame, parent: DataFrame, cols, parent_cols, reason: str, checks: list) -> DataFrame:
    flag = f"__{reason}"
    df = with_reference_flag(df, parent, cols, parent_cols, flag)
    checks.append((reason, F.col(flag)))
    return df


def _lines_of(raw: DataFrame) -> list:
    """The columns that give a line's place in its files, where the extract has them."""
    return [c for c in LINE_ORDER if c in raw.columns]


def prepare_catalog(spec: TableSpec, raw: DataFrame) -> Prepared:
    order = [*_lines_of(raw), *spec.column_names]
    return Prepared(spec, blanks_to_null(raw.select(*order)), _required(spec.required), order, spec.column_names)


def prepare_aps(raw: DataFrame, occupations: DataFrame) -> Prepared:
    p = prepare_catalog(PRIMARY_CARE_OCCUPATIONS, raw)
    p.rows = _reference(p.rows, blanks_to_null(occupations.select("cod_cbo")), ["cod_cbo"], ["cod_cbo"],
                        "unknown_cod_cbo", p.checks)
    return p


def prepare_facilities(raw: DataFrame) -> Prepared:
    spec = FACILITIES
    rows = blanks_to_null(typed_conform(raw, spec, keep=LINE_ORDER, flag_types=True))
    checks = type_checks(rows) + _required(spec.required)
    return Prepared(spec, rows, checks, [*_lines_of(raw), *spec.column_names], spec.column_names)


def prepare_rules(raw: DataFrame, procedures: DataFrame, occupations: DataFrame) -> Prepared:
    spec = RULES
    rows = blanks_to_null(typed_conform(raw, spec, flag_types=True))
    checks = type_checks(rows) + _required(spec.required)
    rows = _reference(rows, blanks_to_null(procedures.select("cod_proced")), ["cod_proced"], ["cod_proced"],
                      "unknown_cod_proced", checks)
    rows = _reference(rows, blanks_to_null(occupations.select("cod_cbo")), ["cod_cbo"], ["cod_cbo"],
                      "unknown_cod_cbo", checks)
    checks.append(("natureza_outside_list", F.col("natureza").isNotNull() & ~F.col("natureza").isin(*NATUREZA_VALUES)))
    checks.append(("nivel_atencao_outside_list",
                   F.col("nivel_atencao").isNotNull() & ~F.col("nivel_atencao").isin(*CARE_LEVELS)))
    return Prepared(spec, rows, checks, ["line_no"], spec.column_names)


def _named_snapshots(snapshots: DataFrame) -> DataFrame:
    """(facility, month) pairs that have a snapshot with a trade name."""
    named = blanks_to_null(snapshots.select("cod_cnes", "competencia", "nome_fantasia"))
    return named.where(F.col("nome_fantasia").isNotNull()).select("cod_cnes", "competencia")


def _snapshot_reference(df: DataFrame, snapshots: DataFrame, checks: list) -> DataFrame:
    """Flag the lines of a facility month without a snapshot. These months are found first: they are few beside the
    lines and the registry, which would both have to be shuffled to meet."""
    pair, flag = ["cod_cnes", "competencia"], "__no_snapshot_for_month"
    missing = publish(df.sparkSession, orphan_preflight(df, _named_snapshots(snapshots), pair), "months-without-snapshot")
    checks.append(("no_snapshot_for_month", F.col(flag)))
    flagged = df.join(counted_broadcast(missing).withColumn(flag, F.lit(True)), pair, "left")
    return flagged.select(*df.columns, F.coalesce(flag, F.lit(False)).alias(flag))


def prepare_staff(raw: DataFrame, snapshots: DataFrame, occupations: DataFrame) -> Prepared:
    spec = STAFF
    rows = blanks_to_null(typed_conform(raw, spec, keep=LINE_ORDER, flag_types=True, skip=HOURS_COLUMNS))
    checks = type_checks(rows) + _required(spec.required)
    for c in HOURS_COLUMNS:
        rows = rows.withColumn(f"__malformed_{c}", has_no_leading_int(c))
        checks.append((f"malformed_{c}", F.col(f"__malformed_{c}")))
    rows = _reference(rows, blanks_to_null(occupations.select("cod_cbo")), ["cod_cbo"], ["cod_cbo"],
                      "unknown_cod_cbo", checks)
    rows = _snapshot_reference(rows, snapshots, checks)
    for c in HOURS_COLUMNS:
        rows = rows.withColumn(c, parse_int_prefix(c))
    return Prepared(spec, rows, checks, LINE_ORDER, spec.column_names)


def prepare_production(raw: DataFrame, snapshots: DataFrame, procedures: DataFrame,
                       occupations: DataFrame) -> Prepared:
    spec = PRODUCTION
    text = [c for c in spec.column_names if spec.type_of(c) == "string" and c != "situacao"]
    supplied = [c for c in raw.columns if c == "id"]
    rows = blanks_to_null(typed_conform(raw, spec, keep=[*LINE_ORDER, *supplied], flag_types=True), text)
    rows = rows.withColumn("situacao", status_sentinel("situacao"))
    checks = type_checks(rows) + _required(spec.required)
    if supplied:
        number = F.col("id").try_cast("bigint")
        rows = rows.withColumn("__malformed_id", F.col("id").isNotNull() & number.isNull()).withColumn("id", number)
        checks.append(("malformed_id", F.col("__malformed_id")))
    rows = _reference(rows, blanks_to_null(procedures.select("cod_proced")), ["cod_proced"], ["cod_proced"],
                      "unknown_cod_proced", checks)
    rows = _reference(rows, blanks_to_null(occupations.select("cod_cbo")), ["cod_cbo"], ["cod_cbo"],
                      "unknown_cod_cbo", checks)
    rows = _snapshot_reference(rows, snapshots, checks)
    rows = rows.withColumn("is_glosada", rejection_flag("situacao"))
    return Prepared(spec, rows, checks, _lines_of(raw) or spec.column_names, spec.column_names + ["is_glosada", *supplied])


def valid_lines(p: Prepared) -> DataFrame:
    """The lines of a conformed extract that pass all of its checks."""
    tagged = p.rows.withColumn("__reason", quarantine_reason(p.checks))
    return tagged.where(F.col("__reason").isNull()).select(*dict.fromkeys(p.order + p.columns))


def _stored_schema(spec: TableSpec):
    extra = [("is_glosada", "boolean"), ("id", "bigint")] if spec is PRODUCTION else []
    return spec_schema(spec, extra)


def stored_table(wh: Warehouse, spec: TableSpec) -> DataFrame:
    return wh.read(spec.name, _stored_schema(spec))


def _require_free_ids(fresh: DataFrame, stored: DataFrame) -> None:
    """Stop a load whose supplied ids repeat or belong to stored facts already."""
    supplied = fresh.where(F.col("id").isNotNull()).select("id")
    taken = supplied.groupBy("id").count().where("count > 1").select("id").union(supplied.join(stored.select("id"), "id", "left_semi"))
    clash = taken.first()
    if clash:
        raise ValueError(f"production id {clash['id']} is supplied for more than one fact")


def load(wh: Warehouse, p: Prepared, *, fail_on_invalid: bool = False) -> dict:
    """Run one table load into ``wh``; returns its report as a dict.

    The tagged extract is written once, so counting, quarantining and
    inserting all read the same materialised lines. Lines quarantined by an earlier run
    are not quarantined again.
    """
    spec = p.spec
    tagged = publish(wh.spark, p.rows.withColumn("__reason", quarantine_reason(p.checks)), "tagged-lines")
    counts = tagged.agg(F.count(F.lit(1)).alias("n"), F.count("__reason").alias("bad")).first()
    read, invalid = int(counts["n"]), int(counts["bad"])
    bad = tagged.where(F.col("__reason").isNotNull())
    if invalid:
        bad = bad.drop(*[c for c in bad.columns if c.startswith("__") and c != "__reason"]).withColumnRenamed("__reason", "reason")
        table = f"{spec.name}__quarantine"
        known = wh.read(table, bad.schema)
        # Comparing brings all faulty lines together, so the first load of a table goes without.
        wh.append(bad if known.isEmpty() else bad.exceptAll(known), table)
    valid = tagged.where(F.col("__reason").isNull()).select(*dict.fromkeys(p.order + p.columns))
    if fail_on_invalid and invalid:
        keys = valid.select(*spec.key).distinct().count()
        return _report(spec.name, read, 0, read - invalid - keys, invalid, "failed")
    stored = stored_table(wh, spec)
    if spec.partition_by:
        months = [r[0] for r in valid.select("competencia").distinct().collect()]
        stored = stored.where(F.col("competencia").isin(months))
    numbered = spec is PRODUCTION and "id" not in p.columns
    # Materialised before the append, so the write never re-reads the table it extends.
    if numbered:
        parts = -(-(read - invalid) // LINES_PER_PART) or 1
        fresh = new_in_ranges(valid, stored, spec.key, p.order, FACT_ID_ORDER, parts).select(*p.columns)
        top = stored_table(wh, spec).agg(F.max("id")).first()[0] or 0
        fresh = assign_ids(fresh.withColumn("id", F.lit(None).cast("bigint")), FACT_ID_ORDER, int(top), in_ranges=True)
    else:
        fresh = publish(wh.spark, append_if_absent(valid, stored, spec.key, p.order).select(*p.columns), "new-rows")
    if spec is PRODUCTION and not numbered:
        facts = stored_table(wh, spec)
        top = facts.agg(F.max("id")).first()[0] or 0
        _require_free_ids(fresh, facts)
        fresh = assign_ids(fresh, FACT_ID_ORDER, int(top))
    given = [c for c in spec.column_names if c not in LINE_ORDER]
    inserted, *filled = fresh.agg(F.count(F.lit(1)), *[F.count(c) for c in given]).first()
    if inserted:
        wh.append(fresh, spec.name, spec.partition_by, sort_by=[c for c in spec.key if c != "competencia"], in_order=numbered)
    return _report(spec.name, read, inserted, read - invalid - inserted, invalid, "loaded") | {"values_inserted": sum(filled)}


def load_by_file(p: Prepared, stored: DataFrame) -> DataFrame:
    """What a load of ``p`` into ``stored`` does to each extract file.

    One row per source_file: lines read, inserted, skipped (a later line of a key
    already taken from this extract or already stored, such as a professional's
    second team at one facility) and quarantined, with the quarantined lines per
    failing check. Two partial-then-final aggregations, so a file holding most of
    the lines is still counted in parallel.
    """
    tagged = p.rows.withColumn("__reason", quarantine_reason(p.checks)).checkpoint()
    valid = tagged.where(F.col("__reason").isNull()).select(*dict.fromkeys(p.order + p.columns))
    fresh = append_if_absent(valid, stored, p.spec.key, p.order)
    outcomes = tagged.select("source_file", F.col("__reason").alias("reason"), F.lit(False).alias("inserted")) \
        .unionByName(fresh.select("source_file", F.lit(None).cast("string").alias("reason"),
                                  F.lit(True).alias("inserted")))
    per = outcomes.groupBy("source_file", "reason", "inserted").agg(F.count(F.lit(1)).alias("n"))
    quarantined = F.col("reason").isNotNull()
    out = per.groupBy("source_file").agg(
        F.sum(F.when(~F.col("inserted"), F.col("n")).otherwise(0)).alias("lines_read"),
        F.sum(F.when(F.col("inserted"), F.col("n")).otherwise(0)).alias("lines_inserted"),
        F.sum(F.when(quarantined, F.col("n")).otherwise(0)).alias("lines_quarantined"),
        F.map_from_entries(F.collect_list(F.when(quarantined, F.struct("reason", "n")))).alias("quarantine_reasons"),
    )
    return out.select(
        "source_file", "lines_read", "lines_inserted",
        (F.col("lines_read") - F.col("lines_inserted") - F.col("lines_quarantined")).alias("lines_skipped"),
        "lines_quarantined", "quarantine_reasons",
    )


def _report(table, read, inserted, skipped, invalid, status) -> dict:
    return dict(table_name=table, rows_read=read, rows_inserted=inserted, rows_skipped=skipped,
                rows_invalid=invalid, status=status)


def report_frame(spark: SparkSession, reports: list) -> DataFrame:
    return spark.createDataFrame([tuple(r[k] for k in ("table_name", "rows_read", "rows_inserted", "rows_skipped",
                                                        "rows_invalid", "status")) for r in reports], REPORT_SCHEMA)


def _stored_output(wh: Warehouse, spec: TableSpec, columns) -> DataFrame:
    return stored_table(wh, spec).select(*columns)


def keep_profiles(wh: Warehouse, lines: DataFrame) -> None:
    """Profile the batch files that are about to be loaded, and keep the profiles beside the load report."""
    wh.append(batch_file_profile(lines), "batch_profile")


def _single_load(spark: SparkSession, p: Prepared, label: str) -> DataFrame:
    wh = Warehouse.fresh(spark, label)
    report = load(wh, p)
    wh.append(report_frame(spark, [report]), "load_report")
    return _stored_output(wh, p.spec, p.columns)


def load_occupations_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single_load(spark, prepare_catalog(OCCUPATIONS, SourceTables(spark, folder).occupations), "occupations")


def load_procedures_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single_load(spark, prepare_catalog(PROCEDURES, SourceTables(spark, folder).procedures), "procedures")


def load_short_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single_load(spark, prepare_catalog(SHORT_NAMES, SourceTables(spark, folder).short_names), "short-names")


def load_aps_occupations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return _single_load(spark, prepare_aps(t.aps_list, t.occupations), "aps-list")


def load_facility_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single_load(spark, prepare_facilities(SourceTables(spark, folder).snapshots), "facilities")


def load_care_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return _single_load(spark, prepare_rules(t.rules, t.procedures, t.occupations), "rules")


def load_staff_links_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return _single_load(spark, prepare_staff(t.staff, t.snapshots, t.occupations), "staff")


def staff_load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff extract file, the outcome of a first load of the staff links."""
    t = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "staff-by-file")
    return load_by_file(prepare_staff(t.staff, t.snapshots, t.occupations), stored_table(wh, STAFF))


def load_batch(wh: Warehouse, t: SourceTables, lines: DataFrame) -> dict:
    """Load production lines; their files' profiles and the load report are kept in the warehouse."""
    keep_profiles(wh, lines)
    report = load(wh, prepare_production(lines, t.snapshots, t.procedures, t.occupations))
    wh.append(report_frame(lines.sparkSession, [report]), "load_report")
    return report


def load_production_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "production")
    load_batch(wh, t, t.production)
    return _stored_output(wh, PRODUCTION, PRODUCTION.column_names + ["is_glosada"])


def assign_fact_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load production into an empty store; each stored fact carries its surrogate id."""
    t = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "fact-ids")
    load(wh, prepare_production(t.production, t.snapshots, t.procedures, t.occupations))
    return stored_table(wh, PRODUCTION).select("id", "cod_cnes", "competencia", "cod_proced", "cod_cbo", "situacao")


STEPS = ("occupations", "procedures", "short_names", "primary_care_occupations",
         "facilities", "rules", "staff", "production")


def prepared_table(name: str, t: SourceTables, wh: Warehouse) -> Prepared:
    """The extract of one table, its references checked against the tables stored so far."""
    occupations, procedures, facilities = (stored_table(wh, s) for s in (OCCUPATIONS, PROCEDURES, FACILITIES))
    return {
        "occupations": lambda: prepare_catalog(OCCUPATIONS, t.occupations),
        "procedures": lambda: prepare_catalog(PROCEDURES, t.procedures),
        "short_names": lambda: prepare_catalog(SHORT_NAMES, t.short_names),
        "primary_care_occupations": lambda: prepare_aps(t.aps_list, occupations),
        "facilities": lambda: prepare_facilities(t.snapshots),
        "rules": lambda: prepare_rules(t.rules, procedures, occupations),
        "staff": lambda: prepare_staff(t.staff, facilities, occupations),
        "production": lambda: prepare_production(t.production, facilities, procedures, occupations),
    }[name]()


def initial_load(spark: SparkSession, t: SourceTables, wh: Warehouse) -> DataFrame:
    """All eight tables in dependency order; the first table with an invalid line fails
    (nothing of it is written) and every later table is not run."""
    rows, stopped = [], False
    for step, name in enumerate(STEPS, start=1):
        if stopped:
            rows.append((name, step, "not_run", None, None, None, None))
            continue
        r = load(wh, prepared_table(name, t, wh), fail_on_invalid=True)
        stopped = r["status"] == "failed"
        rows.append((name, step, r["status"], r["rows_read"], r["rows_inserted"], r["rows_skipped"], r["rows_invalid"]))
    schema = ("table_name string, step int, status string, rows_read bigint, rows_inserted bigint, "
              "rows_skipped bigint, rows_invalid bigint")
    return spark.createDataFrame(rows, schema)


ORPHANS = "orphan_facility_months"


def load_setting_aside(spark: SparkSession, t: SourceTables, wh: Warehouse, tables=STEPS) -> DataFrame:
    """The given tables in dependency order, with faulty lines set aside in quarantine instead of stopping
    the load, so that it reaches the production facts.

    Before staff and production load, the (facility, month) pairs that they use without a
    stored snapshot are added to the table of orphans. Production batches keep their profiles. One row per
    table says what became of its lines and how many values were stored."""
    reports = []
    for name in tables:
        p = prepared_table(name, t, wh)
        if name in ("staff", "production"):
            pair = ["cod_cnes", "competencia"]
            orphans = orphan_preflight(p.rows, stored_table(wh, FACILITIES), pair)
            known = wh.read(ORPHANS, orphans.schema)
            wh.append(orphans.join(known, pair, "left_anti").checkpoint(), ORPHANS)
        if name == "production":
            keep_profiles(wh, t.production)
        reports.append(load(wh, p))
    wh.append(report_frame(spark, reports), "load_report")
    rows = [tuple(r[k] for k in ("table_name", "rows_read", "rows_invalid", "rows_skipped", "rows_inserted", "values_inserted")) for r in reports]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_quarantined bigint, rows_skipped bigint, "
                                       "rows_inserted bigint, values_inserted bigint")


def warehouse_initial_load_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "initial-load")
    return initial_load(spark, SourceTables(spark, folder), wh)


def batch_files(production: DataFrame) -> DataFrame:
    """The names of the batch files. They are stored, or else Spark would work out the month of every line's file again."""
    return production.select("source_file").distinct().checkpoint()


def lines_of_batches(production: DataFrame, wanted) -> DataFrame:
    """The lines of the batch files whose month in the name is ``wanted``. Only names of files go over the driver."""
    files = batch_files(production).where(wanted(batch_month(F.col("source_file")))).collect()
    return production.where(F.col("source_file").isin([row["source_file"] for row in files]))


def incremental_month(spark: SparkSession, t: SourceTables, wh: Warehouse, month) -> dict:
    """Append the lines of batch files named for ``month`` to the stored fact table."""
    return load_batch(wh, t, lines_of_batches(t.production, lambda batch: batch == F.lit(month)))


def monthly_incremental_load_job(spark: SparkSession, folder: str, month=None) -> DataFrame:
    """Store every earlier batch, then append batch ``month`` (default: the latest batch)."""
    t = SourceTables(spark, folder)
    if month is None:
        month = batch_files(t.production).agg(F.max(batch_month(F.col("source_file")))).first()[0]
    wh = Warehouse.fresh(spark, "incremental")
    load_batch(wh, t, lines_of_batches(t.production, lambda batch: batch < F.lit(month)))
    incremental_month(spark, t, wh, month)
    return _stored_output(wh, PRODUCTION, PRODUCTION.column_names + ["is_glosada"])
