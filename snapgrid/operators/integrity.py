"""Constraint checks that Parquet tables do not enforce, as jobs returning violations.

Each check tags the violating rows (or counts them) with plain joins and
aggregations; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.operators.joins import sized_broadcast


def not_null_flags(columns: Sequence[str]) -> dict[str, Column]:
    """check name -> violation flag, for required columns."""
    return {c: F.col(c).isNull() for c in columns}


def domain_flags(domains: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """column -> flag for non-null values outside the column's closed list (exact match)."""
    return {c: F.col(c).isNotNull() & ~F.col(c).isin(*values) for c, values in domains.items()}


def with_reference_flag(df: DataFrame, parent: DataFrame, columns: Sequence[str],
                        parent_columns: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: the row's (non-null) reference has no parent key."""
    tmp = [f"__ref{i}" for i in range(len(columns))]
    keys = parent.select(*[F.col(p).alias(t) for p, t in zip(parent_columns, tmp)]).distinct()
    keys = keys.withColumn(f"{flag}__hit", F.lit(True))
    cond = [F.col(c) == F.col(t) for c, t in zip(columns, tmp)]
    joined = df.join(sized_broadcast(keys), cond, "left").drop(*tmp)
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return joined.withColumn(flag, present & F.col(f"{flag}__hit").isNull()).drop(f"{flag}__hit")


def count_flags(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """One row per flag name with the number of rows where it holds: (check, violations)."""
    if not flags:
        raise ValueError("no flags")
    sums = df.agg(*[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"__{i}")
                    for i, cond in enumerate(flags.values())])
    pairs = ", ".join(f"'{name}', `__{i}`" for i, name in enumerate(flags))
    return sums.selectExpr(f"stack({len(flags)}, {pairs}) as (check, violations)")


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values on two or more rows (rows with a null key part never conflict):
    (key..., occurrences, distinct_rows). The rows of a key are brought together once, for both sums."""
    complete = df
    for c in key:
        complete = complete.where(F.col(c).isNotNull())
    per_row = complete.repartition(*key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("__n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("occurrences") >= 2)


def missing_parents(child: DataFrame, parent: DataFrame, columns: Sequence[str],
                    parent_columns: Sequence[str]) -> DataFrame:
    """Child rows whose non-null reference has no parent row (left anti join)."""
    tmp = [f"__p{i}" for i in range(len(columns))]
    keys = parent.select(*[F.col(p).alias(t) for p, t in zip(parent_columns, tmp)]).distinct()
    present = child
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    cond = [F.col(c) == F.col(t) for c, t in zip(columns, tmp)]
    return present.join(sized_broadcast(keys), cond, "left_anti")


def referencing_counts(parents: DataFrame, key: Sequence[str],
                       children: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per parent key: rows of all children referring to it, 0 when none (restrict-delete).

    Child references are unioned and counted with partial aggregation, then
    right-joined to the distinct parent keys."""
    refs = None
    for child, cols in children:
        part = child.select(*[F.col(c).alias(k) for c, k in zip(cols, key)])
        refs = part if refs is None else refs.unionByName(part)
    counts = refs.groupBy(*key).agg(F.count(F.lit(1)).alias("referencing_rows"))
    keys = parents.select(*key).distinct()
    joined = keys.join(counts, list(key), "left")
    rows = F.coalesce("referencing_rows", F.lit(0)).cast("bigint")
    return joined.select(*key, rows.alias("referencing_rows"), (rows == 0).alias("deletable"))


def orphan_preflight(df: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct ``key`` values of a batch with no exact parent row. A load stops or
    quarantines on any result. The batch's keys are reduced with partial aggregation
    before the anti join."""
    keys = df.select(*key)
    for c in key:
        keys = keys.where(F.col(c).isNotNull())
    return without_parent(keys.distinct(), parent, key)


def without_parent(keys: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``keys``, which are sums or distinct values of many lines, whose ``key`` has no parent row.
    Spark would move an anti join below the sums, and then shuffle and sort every line; it leaves a left join above them."""
    known = parent.select(*key).distinct().withColumn("__known", F.lit(True))
    return keys.join(known, list(key), "left").where(F.col("__known").isNull()).drop("__known")
