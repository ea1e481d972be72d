"""Prepare a document corpus for training: a chain of stages, each written and read again.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark questions go, secrets are replaced in the texts, and the rest is mixed by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapgrid.llm.decontaminate import drop_contaminated
from snapgrid.llm.ngram_join import keep_one_of_each
from snapgrid.llm.secret_scan import redact_secrets
from snapgrid.llm.source_mix import mix_documents
from snapgrid.llm.store import stored
from snapgrid.llm.toxicity import drop_toxic
from snapgrid.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
