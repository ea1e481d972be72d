"""Load operators: quarantine tagging, insert-if-absent and surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.operators.dedup import first_per_key


def quarantine_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, or null for a valid row."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def without_stored(incoming: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """The incoming rows whose key is not stored yet; keys with a null part are never stored."""
    stored_keys = stored.select(*key).dropna(subset=list(key))
    return incoming.join(stored_keys.distinct(), list(key), "left_anti")


def append_if_absent(incoming: DataFrame, stored: DataFrame, key: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Rows to insert: the first incoming row per key by ``order`` whose key is not stored yet.

    Stored rows win (they are never updated); keys with a null part never
    conflict, as in a SQL unique constraint.
    """
    return without_stored(first_per_key(incoming, key, order, null_keys_merge=False), stored, key)


def new_in_ranges(incoming: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str],
                  ranges: Sequence[str], partitions: int) -> DataFrame:
    """The rows of ``append_if_absent``, range-partitioned on ``ranges``, which are the columns of ``key``
    in any order. The lines travel once, for finding the first of each key and for numbering it."""
    lines = without_stored(incoming, stored, key).repartitionByRange(partitions, *ranges)
    return first_per_key(lines, key, order, null_keys_merge=False)


def assign_ids(df: DataFrame, order: Sequence[str], start: int, id_col: str = "id",
               partitions: int | None = None, *, in_ranges: bool = False) -> DataFrame:
    """Number the rows whose ``id_col`` is null by their position in ``order``, above both
    ``start`` and the largest id supplied; rows that already carry an id keep it.

    ``order`` must be unique per row. The rows are range-partitioned on it and
    sorted within partitions, tagged with their partition and position, and
    materialised once; partition sizes then give each partition's offset. No
    step gathers the rows into one task, and the ids do not depend on how
    the data was partitioned. With ``in_ranges``, the rows are range-partitioned on ``order`` already.
    """
    spark = df.sparkSession
    kept = df.where(F.col(id_col).isNotNull())
    start = max(start, kept.agg(F.max(id_col)).first()[0] or 0)
    need = df.where(F.col(id_col).isNull()).drop(id_col)
    if not in_ranges:
        need = need.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    ranged = (need.sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint())
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__m0"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per partition: the broadcast side is bounded by the partition count.
    numbered = ranged.join(F.broadcast(offsets), "__pid").withColumn(
        id_col, (F.lit(start) + F.col("__before") + F.col("__mid") - F.col("__m0") + 1).cast("bigint"))
    numbered = numbered.drop("__pid", "__mid", "__n", "__m0", "__before")
    return kept.unionByName(numbered.select(*kept.columns))
