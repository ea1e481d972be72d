"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapgrid.session import scratch_path, shuffles_released


BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
# Bytes of a batch that goes to Python. Spark's default of 64 MB costs an executor several copies of it for
# each running task.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's limit on batches for Python to ``BATCH_BYTES``, unless somebody chose one.
    It stays lowered, as tables are often computed after the call that describes them."""
    if spark.conf.get(BATCH_LIMIT) == f"{64 << 20}b":
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written once to a new folder that all executors share, and read back.

    Later steps start from the files, so a lost executor costs only its own tasks, and the
    size of the files tells Spark whether the table is small enough to broadcast.
    """
    bound_batches(table.sparkSession)
    path = scratch_path(table.sparkSession, label)
    with shuffles_released(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
