"""Streaming ingest and upsert on made-up arrival files, including a stop and restart."""

import datetime as dt
import os
import time

from snapgrid.session import scratch_path
from snapgrid.streaming import facilities

SCHEMA = ("source_file string, line_no long, cod_cnes string, competencia date, cod_proced string, "
          "cod_cbo string, qtd_apresentada int, qtd_aprovada int, val_apresentado decimal(12,2), "
          "val_aprovado decimal(12,2), situacao string")
M1, M2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _arrive(spark, folder, name, rows):
    path = f"{folder}/{name}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    stamp = time.time()
    local = path[len("file:"):] if path.startswith("file:") else path
    for f in os.listdir(local):
        os.utime(os.path.join(local, f), (stamp, stamp))
    time.sleep(1.1)


def test_upsert_keeps_latest_whatever_the_order(spark):
    root = scratch_path(spark, "upsert-unit")
    inbox = f"{root}/in"
    schema = "cod_cnes string, competencia date, nome_fantasia string, tipo_estabelecimento string, " \
             "nivel_atencao string, status string"
    for i, rows in enumerate([[("1", M2, "new", None, None, "ATIVO")],
                              [("1", M1, "old", None, None, "ATIVO"), ("2", M1, "x", None, None, None)],
                              [("1", M2, "new", None, None, "ATIVO")]]):
        path = f"{inbox}/u{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        time.sleep(1.1)
    facilities.run_facility_upsert(spark, inbox, spark.createDataFrame([], schema).schema, f"{root}/current",
                                   f"{root}/ckpt", files_per_batch=1)
    got = sorted((r["cod_cnes"], r["competencia"], r["nome_fantasia"])
                 for r in facilities.current_facilities(spark, f"{root}/current").collect())
    assert got == [("1", M2, "new"), ("2", M1, "x")]


def test_upsert_survives_a_stop_before_commit_and_a_replay(spark):
    root = scratch_path(spark, "upsert-crash")
    target = f"{root}/current"
    schema = facilities.CURRENT_SCHEMA
    facilities.upsert_batch(spark.createDataFrame([("1", M1, "old", None, None, "ATIVO"),
                                                   ("2", M1, "x", None, None, None)], schema), target, 0)
    # A batch that stopped after writing its rows but before its commit marker:
    # made-up rows that must never become visible.
    stray = spark.createDataFrame([("1", M2, "stray", None, None, None)], schema) \
        .withColumn("bucket", facilities.bucket_of("cod_cnes"))
    stray.write.partitionBy("bucket").parquet(f"{target}/version=1/attempt=stopped")
    assert sorted(r["nome_fantasia"] for r in facilities.current_facilities(spark, target).collect()) == ["old", "x"]
    # The replay of batch 1 commits; a second replay of the same id changes nothing.
    facilities.upsert_batch(spark.createDataFrame([("1", M2, "new", None, None, "ATIVO")], schema), target, 1)
    facilities.upsert_batch(spark.createDataFrame([("2", M2, "other", None, None, None)], schema), target, 1)
    got = sorted((r["cod_cnes"], r["competencia"], r["nome_fantasia"])
                 for r in facilities.current_facilities(spark, target).collect())
    assert got == [("1", M2, "new"), ("2", M1, "x")]
