"""How often lines travel between tasks, and where they are sorted. The lines are made up for the tests."""

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapgrid.llm.store import stored
from snapgrid.operators import dedup, integrity, temporal
from snapgrid.operators.integrity import duplicate_keys, orphan_preflight
from snapgrid.operators.loading import new_in_ranges
from snapgrid.plans.corrections import skipped_corrections
from snapgrid.plans.facts import FACT_KEY, LINE_ORDER, production_facts
from snapgrid.plans.loads import lines_of_batches, prepare_production
from snapgrid.plans.models import facility_procedure_clusters
from snapgrid.plans.quality import orphan_facility_months
from snapgrid.plans.production_reports import batch_file_profile
from snapgrid.sources.warehouse import read_if_stored

SCHEMA = ("source_file string, line_no long, cod_cnes string, competencia date, cod_proced string, cod_cbo string, "
          "qtd_apresentada int, qtd_aprovada int, val_apresentado decimal(12,2), val_aprovado decimal(12,2), situacao string")


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    rows = [("a.csv", n, str(n % 5), dt.date(2024, 1 + n % 2, 1), f"{n % 3}1p", "doc", n, n, None, None, None) for n in range(60)]
    path = str(tmp_path_factory.mktemp("lines") / "production")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def plan_of(table, capsys) -> str:
    table.explain()
    return capsys.readouterr().out


def test_lines_of_a_fact_meet_before_they_are_sorted(lines, capsys):
    plan = plan_of(production_facts(lines, ["qtd_aprovada"]), capsys)
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan.split("Exchange ")[1]


def test_corrections_and_repeated_keys_need_one_shuffle(lines, capsys):
    assert plan_of(skipped_corrections(lines), capsys).count("Exchange ") == 1
    assert plan_of(duplicate_keys(lines, ["cod_cnes", "competencia"]), capsys).count("Exchange ") == 1


def test_new_facts_are_found_and_numbered_in_one_shuffle(spark, lines, tmp_path, capsys):
    stored = read_if_stored(spark, str(tmp_path / "none"), lines.schema)
    fresh = new_in_ranges(lines.na.fill(""), stored, FACT_KEY, LINE_ORDER, FACT_KEY, 3)
    assert fresh.count() == 30
    assert plan_of(fresh.sortWithinPartitions(*FACT_KEY), capsys).count("Exchange ") == 1


def test_clusters_read_the_production_once(lines):
    assert not set(facility_procedure_clusters(lines, k=2).inputFiles()) & set(lines.inputFiles())


def test_many_lines_are_spread_over_more_tasks(lines, capsys, monkeypatch):
    monkeypatch.setattr(dedup, "LINES_PER_PART", 1)
    for table in (production_facts(lines), production_facts(lines, by_month=True), batch_file_profile(lines)):
        assert ", 60), REPARTITION_BY_NUM" in plan_of(table, capsys)


def test_a_stored_table_leaves_no_shuffle_files(spark):
    local = Path(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0])
    before = set(local.rglob("shuffle_*.data"))
    spark.range(1000).repartition(3).write.format("noop").mode("overwrite").save()
    kept = set(local.rglob("shuffle_*.data"))
    assert kept - before
    stored(spark.range(1000).repartition(3), "numbers")
    deadline = time.monotonic() + 20  # executors delete the files in the background
    while set(local.rglob("shuffle_*.data")) - kept and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not set(local.rglob("shuffle_*.data")) - kept


def test_lines_are_counted_before_they_look_for_a_snapshot(lines, capsys):
    for table in (orphan_facility_months(lines, lines, lines), orphan_preflight(lines, lines, ["cod_cnes", "competencia"])):
        plan = plan_of(table, capsys)
        assert plan.index("Join") < plan.index("HashAggregate")  # the plan reads from its last step to its first


def test_lines_stay_where_they_are_when_the_registry_is_large(spark, lines, capsys, monkeypatch):
    # Only sides with one key are small here.
    monkeypatch.setattr(integrity, "sized_broadcast", lambda df: df.hint("merge") if len(df.columns) > 2 else F.broadcast(df))
    snapshots = lines.where("line_no < 20").withColumn("nome_fantasia", F.lit("Clinic"))
    catalogs = [lines.select("cod_proced"), lines.select("cod_cbo")]
    prepared = prepare_production(lines, snapshots.where("cod_cnes <> '1'"), *catalogs)
    assert prepared.rows.where("__no_snapshot_for_month").count() == 12
    assert "SortMergeJoin" not in plan_of(prepared.rows, capsys)


def test_facts_stay_where_they_are_when_facilities_rarely_change(lines, capsys):
    snapshots = lines.select("cod_cnes", "competencia").distinct().withColumn("status", F.when(F.col("cod_cnes") < "3", F.lit("ATIVO")))
    few, many = (temporal.asof_join(lines, snapshots, ["cod_cnes"], "competencia", "competencia", {"status": "status"}, broadcast_limit=limit)
                 for limit in (1, 0))
    assert "Exchange hashpartitioning" not in plan_of(few, capsys)
    assert few.columns == many.columns and sorted(map(str, few.collect())) == sorted(map(str, many.collect()))


def test_batches_are_chosen_by_the_month_in_their_name(spark):
    names = ["batch_2024-01.csv", "batch_2024-02.csv", "unnamed.csv", None]
    lines = spark.createDataFrame([(name, n) for n in range(2) for name in names], "source_file string, line_no long")
    chosen = lines_of_batches(lines, lambda month: month < dt.date(2024, 2, 1))
    assert sorted(chosen.collect()) == [("batch_2024-01.csv", 0), ("batch_2024-01.csv", 1)]
