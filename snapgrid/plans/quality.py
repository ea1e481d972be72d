"""Data-quality jobs: orphan months, duplicate keys, the constraint audit, delete checks
and the batch guard on raw report files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions import blanks_to_null
from snapgrid.functions.numbers import has_no_leading_int
from snapgrid.operators.integrity import (
    count_flags, domain_flags, duplicate_keys, referencing_counts, with_reference_flag, without_parent,
)
from snapgrid.sources.tables import SourceTables
from snapgrid.specs import CARE_LEVELS, HOURS_COLUMNS, NATUREZA_VALUES

PAIR = ["cod_cnes", "competencia"]


def orphan_facility_months(production: DataFrame, staff: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(facility, month) pairs of production or staff lines without an exact snapshot."""

    def orphans(lines: DataFrame, source: str) -> DataFrame:
        per_pair = lines.where(F.col("cod_cnes").isNotNull() & F.col("competencia").isNotNull()) \
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("lines"))
        return without_parent(per_pair, snapshots, PAIR).select(F.lit(source).alias("source"), *PAIR, "lines")

    return orphans(production, "production").unionByName(orphans(staff, "staff"))


def _key_text(parts) -> F.Column:
    rendered = [F.date_format(p, "yyyy-MM-dd") if d else F.col(p) for p, d in parts]
    return F.concat_ws("|", *rendered)


UNIQUE_KEYS = {
    "occupation_catalog": [("cod_cbo", False)],
    "procedure_catalog": [("cod_proced", False)],
    "facility_short_names": [("cod_cnes", False)],
    "aps_occupation_list": [("cod_cbo", False)],
    "care_rules": [("cod_proced", False), ("cod_cbo", False)],
    "facility_snapshots": [("cod_cnes", False), ("competencia", True)],
    "staff_links": [("cod_cnes", False), ("cod_cbo", False), ("cns", False), ("competencia", True)],
    "production_extract": [("cod_cnes", False), ("cod_proced", False), ("cod_cbo", False),
                           ("competencia", True), ("__situacao", False)],
}


def check_unique_keys(tables: SourceTables) -> DataFrame:
    """Natural-key values seen on two or more lines of each source table."""
    parts = []
    for name, key in UNIQUE_KEYS.items():
        df = tables.table(name)
        if name == "production_extract":
            df = df.withColumn("__situacao", F.coalesce("situacao", F.lit("")))
        dups = duplicate_keys(df, [c for c, _ in key])
        parts.append(dups.select(F.lit(name).alias("table_name"), _key_text(key).alias("key_value"),
                                 "occurrences", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


REQUIRED = {
    "occupation_catalog": ["cod_cbo", "descricao"],
    "procedure_catalog": ["cod_proced", "descricao"],
    "facility_short_names": ["cod_cnes", "nome_curto"],
    "aps_occupation_list": ["cod_cbo"],
    "care_rules": ["cod_proced", "cod_cbo", "natureza", "nivel_atencao"],
    "facility_snapshots": ["cod_cnes", "competencia", "nome_fantasia"],
    "staff_links": ["cod_cnes", "competencia", "profissional_nome", "cns", "cod_cbo"],
    "production_extract": ["cod_cnes", "competencia", "cod_proced", "cod_cbo", "qtd_apresentada", "qtd_aprovada"],
}

CATALOG_REFERENCES = {
    "aps_occupation_list": ["cod_cbo"],
    "care_rules": ["cod_proced", "cod_cbo"],
    "staff_links": ["cod_cbo"],
    "production_extract": ["cod_proced", "cod_cbo"],
}


def data_quality_audit(tables: SourceTables) -> DataFrame:
    """Violations of required values, closed lists, references and hours formats, per table."""
    catalogs = {
        "cod_cbo": blanks_to_null(tables.occupations.select("cod_cbo")),
        "cod_proced": blanks_to_null(tables.procedures.select("cod_proced")),
    }
    snapshot_pairs = blanks_to_null(tables.snapshots.select(*PAIR))
    parts = []
    for name, required in REQUIRED.items():
        df = blanks_to_null(tables.table(name))
        flags = {("not_null", c): F.col(c).isNull() for c in required}
        if name == "care_rules":
            domains = domain_flags({"natureza": NATUREZA_VALUES, "nivel_atencao": CARE_LEVELS})
            flags.update({("domain", c): cond for c, cond in domains.items()})
        for c in CATALOG_REFERENCES.get(name, []):
            df = with_reference_flag(df, catalogs[c], [c], [c], f"__fk_{c}")
            flags[("foreign_key", c)] = F.col(f"__fk_{c}")
        if name in ("staff_links", "production_extract"):
            df = with_reference_flag(df, snapshot_pairs, PAIR, PAIR, "__fk_pair")
            flags[("foreign_key", "cod_cnes,competencia")] = F.col("__fk_pair")
        if name == "staff_links":
            flags.update({("type", c): has_no_leading_int(c) for c in HOURS_COLUMNS})
        named = {f"{check}\u0001{col}": cond for (check, col), cond in flags.items()}
        counts = count_flags(df, named)
        parts.append(counts.select(
            F.lit(name).alias("table_name"),
            F.split("check", "\u0001").getItem(0).alias("check_name"),
            F.split("check", "\u0001").getItem(1).alias("column_name"),
            "violations",
        ))
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


def restrict_delete_check(tables: SourceTables) -> DataFrame:
    """Catalog codes and facility snapshots that other rows still refer to."""
    occ = referencing_counts(tables.occupations, ["cod_cbo"], [
        (tables.rules, ["cod_cbo"]), (tables.aps_list, ["cod_cbo"]),
        (tables.staff, ["cod_cbo"]), (tables.production, ["cod_cbo"]),
    ]).select(F.lit("occupation").alias("parent"), F.col("cod_cbo").alias("parent_key"),
              "referencing_rows", "deletable")
    proc = referencing_counts(tables.procedures, ["cod_proced"], [
        (tables.rules, ["cod_proced"]), (tables.production, ["cod_proced"]),
    ]).select(F.lit("procedure").alias("parent"), F.col("cod_proced").alias("parent_key"),
              "referencing_rows", "deletable")
    fac = referencing_counts(tables.snapshots, PAIR, [
        (tables.staff, PAIR), (tables.production, PAIR),
    ]).select(F.lit("facility").alias("parent"),
              F.concat_ws("|", "cod_cnes", F.date_format("competencia", "yyyy-MM-dd")).alias("parent_key"),
              "referencing_rows", "deletable")
    return occ.unionByName(proc).unionByName(fac)


def report_batch_month(source_file) -> F.Column:
    """The yyyyMM text after the last underscore of a report file name."""
    return F.regexp_extract(source_file, r"_([0-9]{6})[^_]*$", 1)


def guard_duplicate_source(report_rows: DataFrame) -> DataFrame:
    """Facilities whose report for one batch month arrives in two or more files."""
    rows = report_rows.select(report_batch_month(F.col("source_file")).alias("batch_month"),
                              F.trim("cnes").alias("cod_cnes"), "source_file")
    per_fac = rows.groupBy("batch_month", "cod_cnes").agg(
        F.countDistinct("source_file").alias("files"), F.count(F.lit(1)).alias("lines"))
    return per_fac.where(F.col("files") >= 2)


def orphan_facility_months_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return orphan_facility_months(t.production, t.staff, t.snapshots)


def check_unique_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique_keys(SourceTables(spark, folder))


def data_quality_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return data_quality_audit(SourceTables(spark, folder))


def restrict_delete_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return restrict_delete_check(SourceTables(spark, folder))


def guard_duplicate_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return guard_duplicate_source(SourceTables(spark, folder).report_rows)
