"""The warehouse store: one Parquet folder per table under a root path.

Stored tables are appended to, never rewritten; temporal tables are
partitioned by month so that a batch only reads the months it touches.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgrid.session import scratch_path
from snapgrid.specs import TableSpec

_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "decimal(12,2)": T.DecimalType(12, 2),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def read_if_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing is stored there yet.
    Any other failure to read is an error: rows must not seem absent because storage failed."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).where("false")  # known to be empty, so joins with it cost nothing


class Warehouse:
    """Stored tables under ``root``; ``root`` is a shared (cluster-visible) folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """An empty warehouse in a new folder under the session's checkpoint root."""
        return cls(spark, scratch_path(spark, label))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The stored table, or an empty one with ``schema`` when nothing is stored yet."""
        return read_if_stored(self.spark, self.path(table), schema)

    def append(self, df: DataFrame, table: str, partition_by=(), *, sort_by=(),
               rows_per_file: int = 2_000_000, in_order: bool = False) -> None:
        """Append ``df``. For a partitioned table the rows of each partition value are
        spread over ``ceil(rows / rows_per_file)`` hash slices, so a month holding a third of
        the batch is written by many tasks and every file has a bounded size; files are
        sorted by ``sort_by`` so that Parquet row-group statistics prune lookups. Rows that come in
        the order of both, in parts of a fair size, are written ``in_order`` as they are."""
        if partition_by and not in_order:
            df = sliced(df, partition_by, sort_by, rows_per_file)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))


def sliced(df: DataFrame, partition_by, sort_by=(), rows_per_file: int = 2_000_000) -> DataFrame:
    """Repartition by (partition values, hash slice) with a slice count per partition value
    taken from that value's row count (a small aggregate: one row per value)."""
    counts = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("__n")).collect()
    if not counts:
        return df
    slices = {tuple(r[c] for c in partition_by): max(1, math.ceil(r["__n"] / rows_per_file)) for r in counts}
    if max(slices.values()) == 1:
        out = df.repartition(len(slices), *partition_by)
    else:
        # Slice counts per partition value, as a literal map (one entry per value).
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in partition_by])
        pairs = []
        for values, n in slices.items():
            pairs += [F.lit("|".join("" if v is None else str(v) for v in values)), F.lit(n)]
        per_value = F.coalesce(F.element_at(F.create_map(*pairs), key), F.lit(1))
        hashed = F.xxhash64(*[F.col(c) for c in (sort_by or df.columns)])
        salt = F.pmod(hashed, per_value)
        out = df.repartition(sum(slices.values()), *[F.col(c) for c in partition_by], salt)
    return out.sortWithinPartitions(*partition_by, *sort_by) if sort_by else out


def spec_schema(spec: TableSpec, extra=()) -> T.StructType:
    fields = [T.StructField(c, spark_type(t), True) for c, t in spec.columns]
    fields += [T.StructField(c, spark_type(t), True) for c, t in extra]
    return T.StructType(fields)


def publish(spark: SparkSession, df: DataFrame, label: str, partition_by=()) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and return the stored copy.

    Used for outputs that people or later jobs pick up (cleaned extracts,
    review lists); reading back also cuts the lineage.
    """
    path = scratch_path(spark, label)
    writer = (sliced(df, partition_by) if partition_by else df).write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)
