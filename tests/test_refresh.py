"""The refreshed table of classified production equals one built anew, in whatever order its sources arrive.
The hand-written rows are made up for the test."""

from snapgrid.plans.refresh import Sources, build_classified, refresh_classified
from snapgrid.session import scratch_path
from snapgrid.sources.tables import SourceTables
from tests.small_tables import data_folder, day, fact, snapshot


def _rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def _sources(spark, folder):
    t = SourceTables(spark, folder)
    return Sources(t.production, t.snapshots, t.short_names, t.procedures, t.occupations, t.rules, t.aps_list)


def test_every_change_is_listed_once(spark):
    folder = data_folder(
        spark, production_extract=[fact(1, "A", 1), fact(2, "A", 3), fact(3, "B", 2), fact(4, "A", 1, claimed=9, file="a_late.csv")],
        facility_snapshots=[snapshot("A", 1), snapshot("A", 2, level="HOSPITALAR"), snapshot("B", 2)])
    complete = _sources(spark, folder)
    late = {"production": "source_file like '%late%'", "snapshots": "month(competencia) = 2", "rules": "false"}
    table = build_classified(spark, scratch_path(spark, "classified"), complete._replace(
        **{name: getattr(complete, name).where(f"not {rows}") for name, rows in late.items()}))
    found = refresh_classified(table, complete, **{name: getattr(complete, name).where(rows) for name, rows in late.items()})
    stored = "batch_2024-01.csv"
    assert _rows(found) == sorted([
        ("a_late.csv", 4, "added", "A", day(1), None, "APS"), (stored, 1, "removed", "A", day(1), "APS", None),
        (stored, 2, "changed", "A", day(3), "APS", "HOSPITALAR"), (stored, 3, "added", "B", day(2), None, "APS")], key=str)
