"""Filters of hash values."""

import numpy as np
from pyspark.sql import functions as F

from snapgrid.llm import ngram_join
from snapgrid.llm.bits import MOST_WIDTH, HashBits, width_for


def test_filter_made_to_measure_tells_hashes_apart(spark):
    n = 400_000
    hashes = spark.range(2 * n).select("id", F.xxhash64("id").alias("hash"))
    found = HashBits.collect(hashes.where(f"id < {n}"), "hash", width_for(n))
    held = found.holds(hashes.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64))
    assert held[:n].all() and held[n:].mean() < 0.1
    assert width_for(0) == 20 and width_for(1 << 24) > 26 and width_for(1 << 40) == MOST_WIDTH


def test_filter_of_shared_shingles_grows_with_them(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(ngram_join, "width_for", lambda hashes: asked.append(hashes) or width_for(hashes))
    # Made-up texts: each stands twice, with another last word.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) + f" end{k}" for i in range(30) for k in range(2)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in ngram_join.group_similar(documents).collect()}
    assert groups == {i: i - i % 2 for i in range(60)}
    assert len(asked) == 1 and 30 * 10 <= asked[0] <= 30 * 12
