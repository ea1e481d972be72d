"""Snapshots carried over to months that lack one."""

from snapgrid.plans import backfill
from snapgrid.plans.loads import stored_table
from snapgrid.plans.oracles import oracle_queries
from snapgrid.sources.tables import SourceTables
from snapgrid.sources.warehouse import Warehouse
from snapgrid.specs import FACILITIES
from tests.compare import assert_same_rows
from tests.small_tables import data_folder, day, fact, snapshot, staff


def test_gaps_are_filled_from_the_latest_earlier_snapshot(spark):
    # Made-up tables: facility A has snapshots in January and March, B only in March.
    folder = data_folder(spark, facility_snapshots=[snapshot("A", 1, "Old"), snapshot("A", 3, "New"), snapshot("A", 4, None), snapshot("B", 3)],
                         staff_links=[staff(1, "A", 2), staff(2, "A", 2, hours="n/d"), staff(3, "B", 2)],
                         production_extract=[fact(1, "A", 2), fact(2, "A", 4), fact(3, "A", 4), fact(4, "A", 3), fact(5, "C", 3), fact(6, "", 3)])
    t, wh = SourceTables(spark, folder), Warehouse.fresh(spark, "backfill-test")
    got = {tuple(r) for r in backfill.orphan_snapshot_backfill(spark, t, wh).collect()}
    assert got == {("A", day(2), day(1), 1, 1), ("A", day(4), day(3), 0, 1), ("B", day(2), None, 0, 0), ("C", day(3), None, 0, 0)}
    names = {(r["cod_cnes"], r["competencia"].month): r["nome_fantasia"] for r in stored_table(wh, FACILITIES).collect()}
    assert names == {("A", 1): "Old", ("A", 2): "Old", ("A", 3): "New", ("A", 4): "New", ("B", 3): "Clinic"}
    again = backfill.backfill_snapshots(wh, t.staff.select(*backfill.PAIR).union(t.production.select(*backfill.PAIR)))
    assert {r["cod_cnes"] for r in again.collect()} == {"B", "C"} and stored_table(wh, FACILITIES).count() == 5


def test_backfill_matches_sql(spark, odd):
    assert_same_rows(backfill.orphan_snapshot_backfill_job(spark, odd), odd, oracle_queries()["orphan_snapshot_backfill"])
