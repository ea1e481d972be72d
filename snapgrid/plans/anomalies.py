"""Facility-month anomaly flags against each facility's own recent history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapgrid.plans.production_reports import _monthly_approved
from snapgrid.sources.tables import SourceTables


def _median(sorted_values: Column) -> Column:
    """Median of a sorted, non-empty numeric array (mean of the two middle values when even)."""
    n = F.size(sorted_values)
    lower = F.element_at(sorted_values, ((n + 1) / 2).cast("int"))
    upper = F.element_at(sorted_values, (n / 2).cast("int") + 1)
    return F.when(n % 2 == 1, lower.cast("double")).otherwise((lower.cast("double") + upper.cast("double")) / 2)


def production_anomaly_flags(production: DataFrame, baseline_months: int = 12, min_months: int = 6,
                             threshold: float = 3.0) -> DataFrame:
    """Per eligible facility-month: the month's approved quantity, the median and MAD of the
    previous ``baseline_months`` calendar months with facts, and the anomaly flag.

    The baseline is a bounded range window (at most ``baseline_months`` values
    per row), evaluated with array functions inside the JVM.
    """
    monthly = _monthly_approved(production)
    idx = F.year("competencia") * 12 + F.month("competencia")
    w = Window.partitionBy("cod_cnes").orderBy(idx).rangeBetween(-baseline_months, -1)
    with_base = monthly.withColumn("__base", F.sort_array(F.collect_list("qtd_aprovada_month").over(w)))
    eligible = with_base.where(F.size("__base") >= min_months)
    med = eligible.withColumn("baseline_median", _median(F.col("__base")))
    dev = F.sort_array(F.transform("__base", lambda v: F.abs(v.cast("double") - F.col("baseline_median"))))
    scored = med.withColumn("mad", _median(dev))
    flag = F.abs(F.col("qtd_aprovada_month") - F.col("baseline_median")) > F.lit(threshold) * F.greatest("mad", F.lit(1.0))
    return scored.select("cod_cnes", "competencia", "qtd_aprovada_month", "baseline_median", "mad",
                         flag.alias("is_anomaly"))


def production_anomaly_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return production_anomaly_flags(SourceTables(spark, folder).production)
