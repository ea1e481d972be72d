"""Join helpers: size-checked broadcast, catalog enrichment, membership flags, nesting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size (bytes) a side may have to get an explicit broadcast hint.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Most rows that a stored side may have: keys and a few short texts take about 100 bytes a row in memory.
BROADCAST_ROWS = 2_000_000


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame's optimized plan, or None if unknown."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    return int(size if isinstance(size, int) else str(size))


def sized_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast only when the estimated size is known and within ``limit``.

    Beyond it the side is left unhinted: the join shuffles, and adaptive
    execution may still switch to a broadcast from measured sizes at runtime.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def counted_broadcast(df: DataFrame) -> DataFrame:
    """Hint a broadcast when a stored ``df`` has few rows. Its size in compressed files says little about memory."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def catalog_enrich(
    df: DataFrame,
    catalog: DataFrame,
    key: str | Sequence[str],
    columns: Mapping[str, str],
    *,
    limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """N:1 left join adding ``columns`` (catalog name -> output name); the catalog key is unique."""
    keys = [key] if isinstance(key, str) else list(key)
    side = catalog.select(*keys, *[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.join(sized_broadcast(side, limit), keys, "left")


def membership_flag(
    df: DataFrame, members: DataFrame, key: str | Sequence[str], flag: str,
    *, limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Add boolean ``flag``: whether the row's key occurs in ``members``. Never filters."""
    keys = [key] if isinstance(key, str) else list(key)
    side = members.select(*keys).where(
        F.lit(True) if not keys else F.col(keys[0]).isNotNull()
    ).distinct().withColumn(flag, F.lit(True))
    joined = df.join(sized_broadcast(side, limit), keys, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def nest_one(child: DataFrame, parent: DataFrame, key: Sequence[str], parent_key: Sequence[str],
             name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Attach the parent row (unique per key) as a struct column ``name``, null when missing."""
    columns = list(columns) if columns else [c for c in parent.columns]
    tmp = [f"__pk{i}" for i in range(len(parent_key))]
    side = parent.select(*[F.col(p).alias(t) for p, t in zip(parent_key, tmp)],
                         F.struct(*[F.col(c) for c in columns]).alias(name))
    cond = [F.col(k) == F.col(t) for k, t in zip(key, tmp)]
    joined = child.join(sized_broadcast(side), cond, "left")
    return joined.drop(*tmp)


def nest_many(parent: DataFrame, child: DataFrame, key: Sequence[str], name: str,
              fields: Sequence[str], child_key: Sequence[str] | None = None) -> DataFrame:
    """Attach the children of each parent row as a sorted list ``name`` (empty when none).

    The children are grouped by key once (one shuffle) and joined on the key;
    ``fields`` give the struct fields, and the list is sorted by them.
    """
    child_key = list(child_key) if child_key else list(key)
    tmp = [f"__ck{i}" for i in range(len(key))]
    grouped = (
        child.groupBy(*[F.col(c).alias(t) for c, t in zip(child_key, tmp)])
        .agg(F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(name))
    )
    cond = [F.col(k) == F.col(t) for k, t in zip(key, tmp)]
    joined = parent.join(grouped, cond, "left").drop(*tmp)
    element = grouped.schema[name].dataType
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast(element)))
