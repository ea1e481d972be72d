"""Access to the source tables of one data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "occupation_catalog",
    "procedure_catalog",
    "aps_occupation_list",
    "care_rules",
    "facility_snapshots",
    "facility_short_names",
    "staff_links",
    "production_extract",
    "production_report_rows",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` lazily; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SourceTables:
    """Lazy handles on the source tables of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def occupations(self) -> DataFrame:
        return self.table("occupation_catalog")

    @cached_property
    def procedures(self) -> DataFrame:
        return self.table("procedure_catalog")

    @cached_property
    def aps_list(self) -> DataFrame:
        return self.table("aps_occupation_list")

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("care_rules")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("facility_snapshots")

    @cached_property
    def short_names(self) -> DataFrame:
        return self.table("facility_short_names")

    @cached_property
    def staff(self) -> DataFrame:
        return self.table("staff_links")

    @cached_property
    def production(self) -> DataFrame:
        return self.table("production_extract")

    @cached_property
    def report_rows(self) -> DataFrame:
        return self.table("production_report_rows")
