"""Operators over monthly-snapshot (temporal) tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.operators.dedup import first_per_key
from snapgrid.operators.joins import BROADCAST_ROWS, DEFAULT_BROADCAST_LIMIT, estimated_bytes

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def latest_snapshot(df: DataFrame, by: Sequence[str], on: str) -> DataFrame:
    """Newest row per ``by`` by ``on`` (rows sharing ``by`` and ``on`` must be copies)."""
    return first_per_key(df, by, [on], last=True)


def validity_intervals(snapshots: DataFrame, by: Sequence[str], on: str) -> DataFrame:
    """One row per (by, on) with ``valid_from`` = on and ``valid_to`` = the next ``on`` (null last).

    The window runs per entity; an entity's history is bounded by its number
    of distinct snapshot dates, not by the size of the fact table.
    """
    by = list(by)
    distinct = snapshots.dropDuplicates(by + [on])
    w = Window.partitionBy(*by).orderBy(on)
    return distinct.withColumn(VALID_FROM, F.col(on)).withColumn(VALID_TO, F.lead(on).over(w))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    columns: Mapping[str, str],
    *,
    how: str = "inner",
    snapshot_as: str | None = None,
    probes: DataFrame | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Backward, inclusive as-of join: each left row takes the right row of the same ``by`` with
    the latest ``right_on`` at or before its ``left_on``. Rows with none are dropped, or stay
    with nulls when ``how`` is "left".

    The range search runs on the distinct (by, left_on) probes only, whose
    number is bounded by entities x dates, so the fact side never takes part
    in a range join: it meets the resolved probes in an equi-join, broadcast
    when the resolved side is small and shuffled (with skew splitting) when
    it is not. Each probe matches at most one interval, so the resolved side
    is no larger than probes plus intervals; that bound decides the broadcast,
    and beyond it the resolved side is the hash-join build side of a shuffle
    join, so the fact side is never broadcast. Before that, the runs of snapshots with equal ``columns``
    are counted: where there are few, these are broadcast and the fact side stays where it is. ``probes`` may name a cheaper source of the
    (by, left_on) values than ``left`` itself; it has to hold all of them.
    """
    by = list(by)
    intervals = validity_intervals(right, by, right_on)
    probe_names = [f"__by{i}" for i in range(len(by))]
    probes = (left if probes is None else probes).select(*[F.col(b).alias(p) for b, p in zip(by, probe_names)],
                         F.col(left_on).alias("__probe_on")).distinct()
    cond = [F.col(p) == F.col(b) for p, b in zip(probe_names, by)]
    cond.append(F.col("__probe_on") >= F.col(VALID_FROM))
    cond.append(F.col(VALID_TO).isNull() | (F.col("__probe_on") < F.col(VALID_TO)))
    picked = [F.col(src).alias(dst) for src, dst in columns.items()]
    if snapshot_as:
        picked.append(F.col(VALID_FROM).alias(snapshot_as))
    resolved = probes.join(intervals, cond, "inner").select(
        *[F.col(p).alias(b) for p, b in zip(probe_names, by)],
        F.col("__probe_on").alias(left_on), *picked,
    )
    sizes = [estimated_bytes(probes), estimated_bytes(intervals)]
    if all(s is not None for s in sizes) and sum(sizes) <= broadcast_limit:
        resolved = F.broadcast(resolved)
    else:
        versions = None if snapshot_as or not broadcast_limit else few_versions(right, by, right_on, columns)
        if versions is not None:
            return _join_versions(left, versions, by, left_on, columns, how)
        resolved = resolved.hint("shuffle_hash")
    return left.join(resolved, by + [left_on], how)


def few_versions(snapshots: DataFrame, by: Sequence[str], on: str, columns: Iterable[str]) -> DataFrame | None:
    """The stored runs of snapshots that agree in ``columns``, or None if they are too many to broadcast."""
    runs = change_runs(snapshots, by, on, list(columns)).select(*by, VALID_FROM, VALID_TO, *columns).checkpoint()
    return runs if runs.count() <= BROADCAST_ROWS else None


def _join_versions(left: DataFrame, versions: DataFrame, by: list, on: str, columns: Mapping[str, str], how: str) -> DataFrame:
    side = versions.select(*[F.col(b).alias(f"__by{i}") for i, b in enumerate(by)], F.col(VALID_FROM).alias("__from"), F.col(VALID_TO).alias("__to"),
                           *[F.col(src).alias(dst) for src, dst in columns.items()])
    cond = [F.col(b) == F.col(f"__by{i}") for i, b in enumerate(by)]
    cond += [F.col(on) >= F.col("__from"), F.col("__to").isNull() | (F.col(on) < F.col("__to"))]
    key = [*by, on]
    return left.join(F.broadcast(side), cond, how).select(*key, *[c for c in left.columns if c not in key], *columns.values())


def latest_before(left: DataFrame, events: DataFrame, by: Sequence[str], on: str, name: str) -> DataFrame:
    """Left as-of join that looks strictly backward: adds ``name``, the latest ``on`` among the
    ``events`` of the same ``by`` that lies before the row's own ``on``.

    Every left row stays, with null when there is no earlier event, and repeated events change
    nothing. An entity's dates travel as one list, bounded by the calendar, so this is an
    equi-join in which no row is compared with the events one by one.
    """
    by = list(by)
    dates = events.groupBy(*by).agg(F.collect_set(on).alias("__dates"))
    earlier = F.filter("__dates", lambda d: d < F.col(on))
    return left.join(dates, by, "left").withColumn(name, F.array_max(earlier)).drop("__dates")


def change_runs(
    snapshots: DataFrame, by: Sequence[str], on: str, tracked: Sequence[str],
) -> DataFrame:
    """Versioned records: one row per maximal run of consecutive snapshots with equal
    ``tracked`` values (null equals null). Columns: by, version, valid_from, valid_to,
    snapshots, tracked."""
    by, tracked = list(by), list(tracked)
    distinct = snapshots.select(*by, on, *tracked).dropDuplicates(by + [on])
    w = Window.partitionBy(*by).orderBy(on)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = distinct.withColumn("__start", F.when(F.lag(on).over(w).isNull() | ~same, 1).otherwise(0))
    numbered = starts.withColumn("version", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    runs = numbered.groupBy(*by, "version").agg(
        F.min(on).alias(VALID_FROM),
        F.count(F.lit(1)).cast("int").alias("snapshots"),
        F.min_by(F.struct(*tracked), F.col(on)).alias("__attrs"),
    )
    wv = Window.partitionBy(*by).orderBy("version")
    return runs.select(
        *by, "version", VALID_FROM, F.lead(VALID_FROM).over(wv).alias(VALID_TO), "snapshots",
        *[F.col(f"__attrs.{c}").alias(c) for c in tracked],
    )


def month_gaps(dates: DataFrame, by: Sequence[str], on: str) -> DataFrame:
    """Runs of missing calendar months between an entity's first and last month present.
    Columns: by, gap_start, gap_end, months_missing."""
    by = list(by)
    months = dates.select(*by, F.trunc(on, "month").alias("__m")).distinct()
    w = Window.partitionBy(*by).orderBy("__m")
    with_next = months.withColumn("__next", F.lead("__m").over(w))
    gaps = with_next.where(F.col("__next").isNotNull() & (F.add_months("__m", 1) < F.col("__next")))
    return gaps.select(
        *by,
        F.add_months("__m", 1).alias("gap_start"),
        F.add_months("__next", -1).alias("gap_end"),
        ((F.year("__next") - F.year("__m")) * 12 + F.month("__next") - F.month("__m") - 1).cast("int").alias("months_missing"),
    )
