"""Classification under a primary-care list that follows each month's teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions import effective_care_level
from snapgrid.operators.joins import membership_flag
from snapgrid.operators.temporal import asof_join
from snapgrid.plans.facts import production_facts
from snapgrid.plans.staff_reports import derive_primary_care_list
from snapgrid.plans.views import rule_lookup
from snapgrid.sources.tables import SourceTables

MONTHLY_LIST_VIEW = "monthly_primary_care_list"


def monthly_list_classification(production: DataFrame, snapshots: DataFrame, rules: DataFrame,
                                aps_list: DataFrame, monthly_list: DataFrame) -> DataFrame:
    """Each classified fact with its care level under the fixed primary-care list (``nivel_fixo``) and
    under the list of its own month (``nivel_mensal``).

    The list only decides contextual rules, so the levels differ only there. A month without
    primary-care teams has an empty list."""
    facts = production_facts(production, [])
    df = asof_join(facts, snapshots, ["cod_cnes"], "competencia", "competencia", {"nivel_atencao": "__facility"})
    df = rule_lookup(df, rules)
    df = membership_flag(df, aps_list, "cod_cbo", "__fixed")
    df = membership_flag(df, monthly_list, ["competencia", "cod_cbo"], "__monthly")

    def level(listed: str, name: str):
        return effective_care_level("__has_rule", "__rule_level", listed, "__facility").alias(name)

    return df.select("source_file", "line_no", "cod_cnes", "competencia", "cod_proced", "cod_cbo",
                     level("__fixed", "nivel_fixo"), level("__monthly", "nivel_mensal"))


def monthly_list_classification_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly list as a view, then classify with what SQL users see there."""
    t = SourceTables(spark, folder)
    derive_primary_care_list(t.staff, t.aps_list).createOrReplaceTempView(MONTHLY_LIST_VIEW)
    return monthly_list_classification(t.production, t.snapshots, t.rules, t.aps_list, spark.table(MONTHLY_LIST_VIEW))
