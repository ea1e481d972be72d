"""A current-state facility table maintained from a stream of registry snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgrid.operators.temporal import latest_snapshot
from snapgrid.streaming.production import read_store

CURRENT_COLUMNS = ["cod_cnes", "competencia", "nome_fantasia", "tipo_estabelecimento", "nivel_atencao", "status"]
CURRENT_SCHEMA = T.StructType([
    T.StructField("cod_cnes", T.StringType()), T.StructField("competencia", T.DateType()),
    T.StructField("nome_fantasia", T.StringType()), T.StructField("tipo_estabelecimento", T.StringType()),
    T.StructField("nivel_atencao", T.StringType()), T.StructField("status", T.StringType()),
])
# Stored layout: <target>/version=<batch id>/attempt=<id>/bucket=<b>/*.parquet, and one
# commit marker row per written bucket under <target>/_commits.
STORED_SCHEMA = T.StructType(CURRENT_SCHEMA.fields + [
    T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])
COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])
# Hash buckets of the current-state table: a batch rewrites only the buckets it touches.
BUCKETS = 64


def bucket_of(col) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def merge_snapshots(batch: DataFrame, current: DataFrame) -> DataFrame:
    """Latest snapshot per facility over the stored rows and the batch: an older
    snapshot never replaces a newer one, and repeats change nothing."""
    rows = batch.select(*CURRENT_COLUMNS).unionByName(current.select(*CURRENT_COLUMNS))
    return latest_snapshot(rows, ["cod_cnes"], "competencia").withColumn("bucket", bucket_of("cod_cnes"))


def committed_versions(spark: SparkSession, target_path: str) -> DataFrame:
    """The commit markers: (version, attempt, bucket) for every bucket a finished batch wrote."""
    return read_store(spark, f"{target_path}/_commits", COMMIT_SCHEMA)


def live_rows(spark: SparkSession, target_path: str, buckets=None) -> DataFrame:
    """Rows of the latest committed version of each bucket.

    Version folders without a commit marker (a batch that stopped part way) and
    versions superseded by a later commit of the same bucket are never listed or
    read: the live set has at most one entry per bucket (``BUCKETS``), so it is
    brought to the driver and read as explicit folders.
    """
    commits = committed_versions(spark, target_path)
    if buckets is not None:
        commits = commits.where(F.col("bucket").isin(buckets))
    latest = (commits.groupBy("bucket").agg(F.max(F.struct("version", "attempt")).alias("v"))
              .select("bucket", "v.version", "v.attempt").collect())
    if not latest:
        return spark.createDataFrame([], STORED_SCHEMA)
    folders = [f"{target_path}/version={r['version']}/attempt={r['attempt']}/bucket={r['bucket']}"
               for r in latest]
    return spark.read.schema(STORED_SCHEMA).option("basePath", target_path).parquet(*folders)


def upsert_batch(batch: DataFrame, target_path: str, batch_id: int) -> None:
    """Merge one micro-batch into the current-state table as a new version.

    Nothing stored is rewritten: the touched buckets are written to a fresh folder,
    then a single-file marker commits them. A crash before the marker leaves the
    earlier versions in force; a replayed batch id that already committed is skipped.
    """
    spark = batch.sparkSession
    commits = committed_versions(spark, target_path)
    if commits.where(F.col("version") == batch_id).limit(1).count() > 0:
        return
    incoming = batch.where(F.col("cod_cnes").isNotNull() & F.col("competencia").isNotNull()) \
        .select(*CURRENT_COLUMNS).withColumn("bucket", bucket_of("cod_cnes"))
    buckets = [r[0] for r in incoming.select("bucket").distinct().collect()]
    if not buckets:
        return
    current = live_rows(spark, target_path, buckets)
    merged = merge_snapshots(incoming, current).checkpoint()
    attempt = uuid.uuid4().hex
    merged.write.mode("errorifexists").partitionBy("bucket").parquet(
        f"{target_path}/version={batch_id}/attempt={attempt}")
    marker = spark.createDataFrame([(batch_id, attempt, b) for b in buckets], COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{target_path}/_commits")


def run_facility_upsert(spark: SparkSession, input_dir: str, schema: T.StructType, target_path: str,
                        checkpoint_path: str, files_per_batch: int = 4) -> None:
    """Consume the snapshot files present in ``input_dir`` and merge each batch by cod_cnes."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(input_dir))
    query = (stream.writeStream.foreachBatch(lambda df, epoch: upsert_batch(df, target_path, epoch))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def current_facilities(spark: SparkSession, target_path: str) -> DataFrame:
    return live_rows(spark, target_path).select(*CURRENT_COLUMNS)
