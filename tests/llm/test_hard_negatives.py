"""Hard negatives against a plain search. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapgrid.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string, id int"


def plain_search(rows, every):
    sound = {}
    for i, label, v in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            sound[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    out = set()
    for a, (label, v) in sound.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, (m, w) in sound.items() if i != a)
        for below, p, _ in [s for s in scored if s[2] == label][:5]:
            goal = -below
            near = [(i, -s) for s, i, m in scored if m != label and 50 * goal <= -100 * s <= 95 * goal][:3]
            out |= {(a, p, rank, i, goal, s) for rank, (i, s) in enumerate(near, 1)}
    return out


def vectors(count, spread):
    rng = random.Random(count)
    rows = [(i, rng.randrange(3), [round(rng.uniform(-1, 1) * spread) / spread for _ in range(rng.choice((7, 7, 7, 4)))]) for i in range(count)]
    return [*rows, (count, None, [1.0]), (count + 1, 1, None), (count + 2, 1, [None, 1.0]), (count + 3, 1, [float("nan")]), (count + 4, 1, [float("inf")]), (count + 5, 1, [])]


@pytest.mark.parametrize("spread", [2, 1000])  # with and without many ties
def test_mining_matches_the_plain_search(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "ANCHORS", 20)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 8)
    monkeypatch.setattr(hn, "ROW_BLOCK", 50)
    rows = vectors(300, spread)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:40]], SCHEMA)
    got = [tuple(r) for r in hn.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    want = plain_search(rows, 10)
    assert len(got) == len(want) > 50 and set(got) == want


def test_no_rows_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, 1, [1.0], "x", 1)], SCHEMA)
    assert hn.mine_negatives(frame, F.col("vec_id") % 50 == 0).count() == 0
    assert hn.mine_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for shape, largest in (((70, 65, 131), 300), ((129, 64, 100), 2 ** 27), ((3, 64, 40), 5)):
        a = rng.integers(-largest, largest, shape[:2])
        b = rng.integers(-largest, largest, shape[1:])
        assert (hn.multiply(a, b) == a @ b).all()
