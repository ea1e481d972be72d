"""A stored table of which whole months are replaced, safely and without touching the others."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgrid.sources.warehouse import read_if_stored

COMMITS = "month date, version bigint, batch string"


class MonthlyTable:
    """Rows under ``root``, partitioned by batch and ``month``. New rows of a month are written
    beside the old ones and count from the moment that their commit is written; readers take each
    month's newest committed batch. So a run that stops half-way changes nothing."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, month: str = "competencia"):
        self.spark, self.root, self.schema, self.month = spark, root.rstrip("/"), schema, month

    def _rows(self) -> DataFrame:
        return read_if_stored(self.spark, f"{self.root}/rows", T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())]))

    def _commits(self) -> DataFrame:
        return read_if_stored(self.spark, f"{self.root}/commits", T._parse_datatype_string(COMMITS))

    def read(self) -> DataFrame:
        # One row per month: the broadcast is bounded by the calendar, and prunes the partitions.
        newest = self._commits().groupBy(F.col("month").alias(self.month)).agg(F.max_by("batch", "version").alias("batch"))
        return self._rows().join(F.broadcast(newest), ["batch", self.month]).select(*self.schema.names)

    def replace(self, rows: DataFrame, months: DataFrame | None = None) -> None:
        """Put ``rows`` in place of all rows of the ``months``, by default of those that ``rows`` has.
        A month without rows becomes empty. The rows are written where they are, with a file for each month
        in a task, so they should come with few months in each."""
        batch = f"b{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.partitionBy(self.month).parquet(f"{self.root}/rows/batch={batch}")
        if months is None:
            months = self._rows().where(F.col("batch") == batch)
        version = (self._commits().agg(F.max("version")).first()[0] or 0) + 1
        commit = months.select(F.col(self.month).alias("month")).distinct()
        commit = commit.select("month", F.lit(version).cast("bigint").alias("version"), F.lit(batch).alias("batch"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
