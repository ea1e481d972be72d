"""First row per key, done as an aggregation so hot keys are combined map-side.

A window with ``row_number()`` would send every row of a key to one task; an
aggregate of ``min(struct(order..., payload...))`` runs partially before the
shuffle, so a key holding a third of the table still ships one row per map
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"
# Tasks that sort or group lines get about so many at most, however many there are.
LINES_PER_PART = 500_000


def _any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def brought_together(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` partitioned by ``columns``, in parts of about ``LINES_PER_PART`` lines once there are enough for all
    cores. The session's number of shuffle partitions doesn't grow with the data, and a task that gets
    too many lines spills them to disk."""
    parts = -(-df.count() // LINES_PER_PART)
    if parts > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(parts, *columns)
    return df.repartition(*columns)


def in_ranges(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` in the order of ``columns`` from part to part, each of about ``LINES_PER_PART`` lines."""
    return df.repartitionByRange(-(-df.count() // LINES_PER_PART) or 1, *columns)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    last: bool = False,
    null_keys_merge: bool = True,
) -> DataFrame:
    """Keep, per ``key``, the row that is first (or last) by ``order``.

    ``order`` must identify a row up to exact copies. With
    ``null_keys_merge=False`` a row whose key has a null part is its own
    group (copies, which share ``order``, still collapse), as in a SQL unique
    constraint where nulls never conflict.
    """
    key, order = list(key), list(order)
    payload = [c for c in df.columns if c not in key and c not in order]
    group_cols = [F.col(c) for c in key]
    if not null_keys_merge:
        nulls = _any_null(key)
        group_cols += [F.when(nulls, F.col(c)).alias(f"__tie_{i}") for i, c in enumerate(order)]
    packed = F.struct(*[F.col(c) for c in order + payload])
    agg = F.max(packed) if last else F.min(packed)
    picked = df.groupBy(*group_cols).agg(agg.alias(_PICK))
    rest = [c for c in order + payload if c not in key]
    return picked.select(*[F.col(c) for c in key], *[F.col(f"{_PICK}.{c}").alias(c) for c in rest]).select(*df.columns)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of ``columns`` (all by default), with partial aggregation."""
    return (df.select(*columns) if columns else df).distinct()
