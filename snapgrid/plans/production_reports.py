"""Reports over production facts: monthly summaries, rejections, rankings and trends.

All start from :func:`production_facts`, so a fact counts once however often
its line was sent. Aggregations group by their report keys directly (partial
aggregation before every shuffle); windows only run over already aggregated
(facility, month) or (month, procedure) rows, whose number is bounded by the
calendar and the catalogs rather than by the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapgrid.functions import cap_class, months_between_starts
from snapgrid.operators.dedup import brought_together
from snapgrid.operators.joins import catalog_enrich, membership_flag, sized_broadcast
from snapgrid.operators.temporal import asof_join
from snapgrid.plans.facts import hours_total, production_facts, staff_rows
from snapgrid.plans.views import classified_production, facility_directory
from snapgrid.sources.tables import SourceTables

LEVEL_COLUMNS = {
    "aps": "APS",
    "especializada": "ESPECIALIZADA",
    "urgencia": "URGENCIA",
    "hospitalar": "HOSPITALAR",
    "apoio_diagnostico": "APOIO_DIAGNOSTICO",
    "vigilancia": "VIGILANCIA",
    "tfd": "TFD",
    "nao_classificado": "NÃO CLASSIFICADO",
}


def _rejected() -> F.Column:
    return F.col("situacao") != ""


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _ratio(num, den) -> F.Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _rule_pairs(rules: DataFrame) -> DataFrame:
    return rules.select("cod_proced", "cod_cbo").where(F.col("cod_cbo").isNotNull()).distinct()


def facility_month_summary(production: DataFrame) -> DataFrame:
    """Per facility and month: facts, rejected facts, distinct procedures, quantities and money."""
    # Distinct procedures are counted where their facts are already.
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada", "val_apresentado", "val_aprovado"],
                             together=["cod_cnes", "competencia", "cod_proced"])
    return facts.groupBy("cod_cnes", "competencia").agg(
        F.count(F.lit(1)).alias("facts"),
        _count_if(_rejected()).alias("rejected_facts"),
        F.countDistinct("cod_proced").alias("procedures"),
        F.sum("qtd_apresentada").cast("bigint").alias("qtd_apresentada_total"),
        F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_total"),
        F.sum("val_apresentado").cast("decimal(22,2)").alias("val_apresentado_total"),
        F.sum("val_aprovado").cast("decimal(22,2)").alias("val_aprovado_total"),
    )


def rejections_by_cap(production: DataFrame) -> DataFrame:
    """Per month and rejection class (physical cap, financial cap, other): facts, rejected
    quantity and money, and the share of the month's claimed quantity."""
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada", "val_apresentado", "val_aprovado"])
    tagged = facts.withColumn("cap_class", F.when(_rejected(), cap_class("situacao")))
    both = F.col("val_apresentado").isNotNull() & F.col("val_aprovado").isNotNull()
    per_class = tagged.groupBy("competencia", "cap_class").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum(F.col("qtd_apresentada") - F.col("qtd_aprovada")).cast("bigint").alias("qtd_rejeitada"),
        F.sum(F.when(both, F.col("val_apresentado") - F.col("val_aprovado"))).alias("val_rejeitado"),
        F.sum("qtd_apresentada").alias("__claimed"),
    )
    # The month window runs over at most four rows per month.
    month_claimed = F.sum("__claimed").over(Window.partitionBy("competencia"))
    return per_class.select(
        "competencia", "cap_class", "facts", "qtd_rejeitada",
        F.col("val_rejeitado").cast("decimal(22,2)").alias("val_rejeitado"),
        _ratio(F.col("qtd_rejeitada"), month_claimed).alias("share"),
    ).where(F.col("cap_class").isNotNull())


def unmapped_pairs(production: DataFrame, rules: DataFrame) -> DataFrame:
    """(procedure, occupation) pairs in production with no rule line, with volume figures."""
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada"]).where(F.col("cod_cbo").isNotNull())
    missing = facts.join(sized_broadcast(_rule_pairs(rules)), ["cod_proced", "cod_cbo"], "left_anti")
    return missing.groupBy("cod_proced", "cod_cbo").agg(
        F.count(F.lit(1)).alias("facts"),
        _count_if(_rejected()).alias("rejected_facts"),
        F.sum("qtd_apresentada").cast("bigint").alias("qtd_apresentada_total"),
        F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_total"),
        F.countDistinct("cod_cnes").alias("facilities"),
        F.min("competencia").alias("first_month"),
        F.max("competencia").alias("last_month"),
    )


def unmapped_pairs_trend(production: DataFrame, rules: DataFrame) -> DataFrame:
    """Per month: facts, facts without a rule and their shares of facts and claimed quantity."""
    facts = production_facts(production, ["qtd_apresentada"])
    flagged = membership_flag(facts, _rule_pairs(rules), ["cod_proced", "cod_cbo"], "__mapped")
    monthly = flagged.groupBy("competencia").agg(
        F.count(F.lit(1)).alias("facts"),
        _count_if(~F.col("__mapped")).alias("unmapped_facts"),
        F.sum("qtd_apresentada").alias("__qtd"),
        F.sum(F.when(~F.col("__mapped"), F.col("qtd_apresentada")).otherwise(0)).alias("__qtd_unmapped"),
    )
    return monthly.select(
        "competencia", "facts", "unmapped_facts",
        _ratio(F.col("unmapped_facts"), F.col("facts")).alias("unmapped_share"),
        _ratio(F.col("__qtd_unmapped"), F.col("__qtd")).alias("qtd_share"),
    )


def _monthly_rejection(production: DataFrame) -> DataFrame:
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada"])
    return facts.groupBy("cod_cnes", "competencia").agg(
        F.sum(F.when(_rejected(), F.col("qtd_apresentada") - F.col("qtd_aprovada")).otherwise(0)).alias("__rej"),
        F.sum("qtd_apresentada").alias("__claimed"),
    )


def rejection_rate_trend(production: DataFrame) -> DataFrame:
    """Per facility and month: rejected share of claimed quantity and its change from the
    facility's previous month with production."""
    monthly = _monthly_rejection(production).withColumn("rate", _ratio(F.col("__rej"), F.col("__claimed")))
    w = Window.partitionBy("cod_cnes").orderBy("competencia")
    with_prev = monthly.withColumn("prev_rate", F.lag("rate").over(w))
    return with_prev.select(
        "cod_cnes", "competencia", "rate", "prev_rate",
        (F.col("rate") - F.col("prev_rate")).alias("delta"),
    )


def top_rejected_procedures(production: DataFrame, procedures: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` procedures with the most rejected quantity in each month."""
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada"]).where(_rejected())
    per_proc = facts.groupBy("competencia", "cod_proced").agg(
        F.sum(F.col("qtd_apresentada") - F.col("qtd_aprovada")).cast("bigint").alias("qtd_rejeitada")
    ).where(F.col("qtd_rejeitada") > 0)
    w = Window.partitionBy("competencia").orderBy(F.desc("qtd_rejeitada"), F.asc("cod_proced"))
    top = per_proc.withColumn("rank_in_month", F.row_number().over(w).cast("int")).where(F.col("rank_in_month") <= k)
    named = catalog_enrich(top, procedures, "cod_proced", {"descricao": "descricao"})
    return named.select("competencia", "rank_in_month", "cod_proced", "descricao", "qtd_rejeitada")


def top_facilities_by_month(production: DataFrame, snapshots: DataFrame, short_names: DataFrame,
                            k: int = 5) -> DataFrame:
    """The ``k`` facilities with the most approved quantity each month, with display names."""
    facts = production_facts(production, ["qtd_aprovada"])
    per_fac = facts.groupBy("competencia", "cod_cnes").agg(F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_total"))
    w = Window.partitionBy("competencia").orderBy(F.desc("qtd_aprovada_total"), F.asc("cod_cnes"))
    top = per_fac.withColumn("rank_in_month", F.row_number().over(w).cast("int")).where(F.col("rank_in_month") <= k)
    names = facility_directory(snapshots, short_names).select("cod_cnes", "nome_exibicao")
    named = top.join(names, "cod_cnes", "left")
    return named.select("competencia", "rank_in_month", "cod_cnes", "nome_exibicao", "qtd_aprovada_total")


def _monthly_approved(production: DataFrame) -> DataFrame:
    facts = production_facts(production, ["qtd_aprovada"])
    return facts.groupBy("cod_cnes", "competencia").agg(
        F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_month")
    )


def year_to_date_production(production: DataFrame) -> DataFrame:
    """Per facility and month: approved quantity and its running total within the year."""
    monthly = _monthly_approved(production)
    w = (Window.partitionBy("cod_cnes", F.year("competencia")).orderBy("competencia")
         .rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select("cod_cnes", "competencia", "qtd_aprovada_month",
                          F.sum("qtd_aprovada_month").over(w).cast("bigint").alias("qtd_aprovada_ytd"))


def rolling_three_month_production(production: DataFrame) -> DataFrame:
    """Per facility and month: approved quantity and its three-calendar-month moving average."""
    monthly = _monthly_approved(production)
    idx = F.year("competencia") * 12 + F.month("competencia")
    w = Window.partitionBy("cod_cnes").orderBy(idx).rangeBetween(-2, 0)
    return monthly.select("cod_cnes", "competencia", "qtd_aprovada_month",
                          (F.sum("qtd_aprovada_month").over(w) / F.lit(3.0)).alias("avg_3m"))


def care_level_pivot(classified: DataFrame) -> DataFrame:
    """Per facility and year: approved quantity per effective care level, as columns."""
    level = F.col("nivel_atencao_efetivo")
    known = list(LEVEL_COLUMNS.values())
    aggs = [F.sum(F.when(level == v, F.col("qtd_aprovada")).otherwise(0)).cast("bigint").alias(n)
            for n, v in LEVEL_COLUMNS.items()]
    aggs.append(F.sum(F.when(~level.isin(*known) | level.isNull(), F.col("qtd_aprovada")).otherwise(0)).cast("bigint").alias("outros"))
    aggs.append(F.sum("qtd_aprovada").cast("bigint").alias("total"))
    return classified.groupBy("cod_cnes", F.year("competencia").cast("int").alias("year")).agg(*aggs)


def monthly_care_level_totals(classified: DataFrame) -> DataFrame:
    """Per month and effective care level: facts, rejected facts, quantities and facilities."""
    return classified.groupBy("competencia", "nivel_atencao_efetivo").agg(
        F.count(F.lit(1)).alias("facts"),
        _count_if(F.col("is_glosada")).alias("rejected_facts"),
        F.sum("qtd_apresentada").cast("bigint").alias("qtd_apresentada_total"),
        F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_total"),
        F.countDistinct("cod_cnes").alias("facilities"),
    )


def rule_coverage_by_facility(production: DataFrame, rules: DataFrame) -> DataFrame:
    """Per facility and year: share of approved quantity whose pair has an explicit rule."""
    facts = production_facts(production, ["qtd_aprovada"])
    flagged = membership_flag(facts, _rule_pairs(rules), ["cod_proced", "cod_cbo"], "__covered")
    per_year = flagged.groupBy("cod_cnes", F.year("competencia").cast("int").alias("year")).agg(
        F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_total"),
        F.sum(F.when(F.col("__covered"), F.col("qtd_aprovada")).otherwise(0)).cast("bigint").alias("qtd_aprovada_covered"),
    )
    return per_year.withColumn("covered_share", _ratio(F.col("qtd_aprovada_covered"), F.col("qtd_aprovada_total")))


def procedure_rejection_rates(production: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per procedure: facts, rejected facts, rejection rate and lift over the overall rate."""
    facts = production_facts(production, [])
    # The per-procedure table is small; it is materialised once so that the overall
    # rate (two numbers for the driver) and the output both read it.
    per_proc = facts.groupBy("cod_proced").agg(
        F.count(F.lit(1)).alias("facts"), _count_if(_rejected()).alias("rejected_facts"),
    ).checkpoint()
    totals = per_proc.agg(F.sum("rejected_facts"), F.sum("facts")).first()
    overall = (totals[0] / totals[1]) if totals[1] else None
    rated = per_proc.withColumn("rate", _ratio(F.col("rejected_facts"), F.col("facts")))
    lift = F.col("rate") / F.lit(overall) if overall else F.lit(None).cast("double")
    rated = rated.withColumn("lift", lift)
    named = catalog_enrich(rated, procedures, "cod_proced", {"descricao": "descricao"})
    return named.select("cod_proced", "descricao", "facts", "rejected_facts", "rate", "lift")


def production_after_deactivation(production: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Production in months when the facility's as-of registry record says it is deactivated."""
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada"])
    dated = asof_join(facts, snapshots, ["cod_cnes"], "competencia", "competencia",
                      {"status": "__status"}, snapshot_as="snapshot_month")
    off = dated.where(F.upper(F.trim("__status")) == "DESATIVADO")
    return off.groupBy("cod_cnes", "competencia").agg(
        F.first("snapshot_month").alias("snapshot_month"),
        F.count(F.lit(1)).alias("facts"),
        F.sum("qtd_apresentada").cast("bigint").alias("qtd_apresentada_total"),
        F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_total"),
    )


def same_month_production_staff(production: DataFrame, staff: DataFrame) -> DataFrame:
    """Facility-month production totals beside that month's staff head count and hours.

    Staff are aggregated to (facility, month) before the join, so facts never
    fan out across staff rows; both sides arrive hash-partitioned on the key.
    """
    facts = production_facts(production, ["qtd_apresentada", "qtd_aprovada"])
    prod = facts.groupBy("cod_cnes", "competencia").agg(
        F.sum("qtd_apresentada").cast("bigint").alias("qtd_apresentada_total"),
        F.sum("qtd_aprovada").cast("bigint").alias("qtd_aprovada_total"),
    )
    people = staff_rows(staff).groupBy("cod_cnes", "competencia").agg(
        F.countDistinct("cns").alias("__staff"),
        F.sum(hours_total()).cast("bigint").alias("__hours"),
    )
    joined = prod.join(people, ["cod_cnes", "competencia"], "left")
    staff_count = F.coalesce("__staff", F.lit(0)).cast("bigint")
    return joined.select(
        "cod_cnes", "competencia", "qtd_apresentada_total", "qtd_aprovada_total",
        staff_count.alias("staff_count"),
        F.coalesce("__hours", F.lit(0)).cast("bigint").alias("hours_total"),
        _ratio(F.col("qtd_aprovada_total"), staff_count).alias("approved_per_staff"),
    )


def batch_month(source_file) -> F.Column:
    """First day of the yyyy-MM month written in a batch file name."""
    ym = F.regexp_extract(source_file, r"([0-9]{4}-[0-9]{2})", 1)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def late_resubmissions(production: DataFrame) -> DataFrame:
    """Lines sent in a batch file of a later month than their reporting month."""
    dated = production.withColumn("__batch", batch_month(F.col("source_file")))
    late = dated.where(F.col("competencia") < F.col("__batch"))
    return late.groupBy("source_file", "competencia").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("cod_cnes").alias("facilities"),
        F.sum("qtd_apresentada").cast("bigint").alias("qtd_apresentada_total"),
        F.first("__batch").alias("__batch"),
    ).select("source_file", "competencia", "lines", "facilities", "qtd_apresentada_total",
             F.floor(F.months_between("__batch", "competencia")).cast("int").alias("months_late"))


def guard_single_month(production: DataFrame) -> DataFrame:
    """Batch files whose lines mix reporting months; such a batch must stop or be split."""
    per_file = production.groupBy("source_file").agg(
        F.countDistinct("competencia").alias("months"),
        F.min("competencia").alias("first_month"),
        F.max("competencia").alias("last_month"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_file.where(F.col("months") > 1)


def batch_file_profile(production: DataFrame) -> DataFrame:
    """Profile of each batch file: size, repeated lines, keys, conflicting keys, months."""
    sit = F.coalesce(F.col("situacao"), F.lit(""))
    key_cols = ["cod_cnes", "competencia", "cod_proced", "cod_cbo"]
    # A file has few facility months, so all but the line numbers and keys is counted from these.
    months = production.groupBy("source_file", "cod_cnes", "competencia").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(F.col("situacao").isNull()).alias("null_situacao"),
        _count_if(F.col("situacao") == "").alias("empty_situacao"),
        _count_if(F.col("situacao").rlike("^ +$")).alias("blank_situacao"),
    )
    stats = months.groupBy("source_file").agg(
        *[F.sum(c).alias(c) for c in ("lines", "null_situacao", "empty_situacao", "blank_situacao")],
        F.countDistinct("competencia").alias("months"), F.countDistinct("cod_cnes").alias("facilities"),
    )
    # Line numbers are dense: one bit for each tells the different ones.
    numbered = production.where(F.col("line_no").isNotNull()).groupBy("source_file", F.bitmap_bucket_number("line_no").alias("__bucket"))
    numbered = numbered.agg(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("__bits"))
    distinct_lines = numbered.groupBy("source_file").agg(F.sum(F.bitmap_count("__bits")).alias("__distinct_lines"))
    complete = production.dropna(subset=key_cols).select("source_file", *key_cols, sit.alias("__sit"), "line_no")
    per_key = brought_together(complete, "source_file", *key_cols).groupBy("source_file", *key_cols, "__sit").agg(
        (F.min("line_no") < F.max("line_no")).alias("__conflicting"))
    keys = per_key.groupBy("source_file").agg(F.count(F.lit(1)).alias("keys"), _count_if(F.col("__conflicting")).alias("conflicting_keys"))
    stats = stats.join(distinct_lines, "source_file", "left").withColumn("__distinct_lines", F.coalesce("__distinct_lines", F.lit(0)))
    joined = stats.join(keys, "source_file", "left")
    return joined.select(
        "source_file", "lines", (F.col("lines") - F.col("__distinct_lines")).alias("repeated_lines"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce("conflicting_keys", F.lit(0)).cast("bigint").alias("conflicting_keys"),
        "months", "facilities", "null_situacao", "empty_situacao", "blank_situacao",
    )


# Jobs: each reads the source tables of a folder and returns the report.

def facility_month_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_month_summary(SourceTables(spark, folder).production)


def rejections_by_cap_job(spark: SparkSession, folder: str) -> DataFrame:
    return rejections_by_cap(SourceTables(spark, folder).production)


def unmapped_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unmapped_pairs(t.production, t.rules)


def unmapped_pairs_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unmapped_pairs_trend(t.production, t.rules)


def rejection_rate_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return rejection_rate_trend(SourceTables(spark, folder).production)


def top_rejected_procedures_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return top_rejected_procedures(t.production, t.procedures)


def top_facilities_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return top_facilities_by_month(t.production, t.snapshots, t.short_names)


def year_to_date_production_job(spark: SparkSession, folder: str) -> DataFrame:
    return year_to_date_production(SourceTables(spark, folder).production)


def rolling_three_month_production_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_three_month_production(SourceTables(spark, folder).production)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return classified_production(t.production, t.snapshots, t.short_names, t.procedures,
                                 t.occupations, t.rules, t.aps_list)


def care_level_pivot_by_facility_job(spark: SparkSession, folder: str) -> DataFrame:
    return care_level_pivot(_classified(spark, folder))


def monthly_care_level_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_care_level_totals(_classified(spark, folder))


def rule_coverage_by_facility_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return rule_coverage_by_facility(t.production, t.rules)


def procedure_rejection_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return procedure_rejection_rates(t.production, t.procedures)


def production_after_deactivation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return production_after_deactivation(t.production, t.snapshots)


def same_month_production_staff_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return same_month_production_staff(t.production, t.staff)


def late_resubmissions_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_resubmissions(SourceTables(spark, folder).production)


def guard_single_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return guard_single_month(SourceTables(spark, folder).production)


def batch_file_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return batch_file_profile(SourceTables(spark, folder).production)
