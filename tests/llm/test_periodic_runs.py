"""Periodic runs against a plain search. All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from snapgrid.llm import periodic_runs as pr


def plain_runs(words):
    """Every maximal stretch of every period, the smallest period of each kept."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if length >= max(6, 4 * p) and (i, length) not in found:
                found[i, length] = p
            i = max(j, i) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def sequences():
    rng = random.Random(4)
    yield from ([], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a"] * 700)
    for _ in range(150):
        words = []
        while len(words) < rng.choice((20, 90, 600)):
            part = rng.choices("ab" if rng.random() < .5 else [str(i) for i in range(50)], k=rng.randint(1, 40))
            words += part * rng.choice((1, 1, 3, 5, 9)) + part[:rng.randint(0, len(part))]
        yield words


def test_runs_match_the_plain_search():
    for words in sequences():
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        assert [tuple(r) for r in pr.find_runs(hashes).tolist()] == plain_runs(words), words


def test_places_in_parts(monkeypatch):
    words = np.tile(np.arange(50, dtype=np.uint64), 9)
    monkeypatch.setattr(pr, "PLACES", 7)
    assert pr.find_runs(words).tolist() == [[0, 450, 50]]


def test_each_difference_is_covered():
    assert {(a - b) % pr.MODULUS for a in pr.COVER for b in pr.COVER} == set(range(pr.MODULUS))


def test_report(spark):
    words = [w for w in sequences() if w][:60]
    texts = [None, "", " \t", "x a b\na  b a\tb a b a Y", *[" ".join(w) for w in words]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = sorted(pr.run_report(frame).collect())
    for row, text in zip(rows, texts, strict=True):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        want = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert tuple(row)[1:] == (len(runs), *want, *[hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept)])
    assert rows[3]["n_runs"] == 1 and pr.run_report(frame.limit(0)).count() == 0
