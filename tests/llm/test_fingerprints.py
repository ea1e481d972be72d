"""Fingerprints and their groups against a plain version. All texts are made up for the tests."""

import random

import pytest
import xxhash

from snapgrid.llm import fingerprints as fp


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for part in words for w in part.replace("\t", "\n").split("\n") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_documents_match_the_plain_version(spark):
    rng = random.Random(2)
    vocabulary = [rng.choice("aBcÉ") * rng.randint(1, 4) + str(i) for i in range(300)]
    long = [rng.choice(vocabulary) for _ in range(900)]
    texts = [None, "", " \n", "one", "ONE", "one two three", "a\tb\nc d e", " ".join(long), " ".join(long)]
    texts += [" ".join([*long[:k], "new", *long[k + 1:]]) for k in range(0, 900, 20)]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    rows = sorted(fp.group_near_copies(frame).collect())
    values = [plain_fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in rows] == [f"{v:016x}" for v in values]
    assert [r["component_id"] for r in rows] == plain_groups(values)
    assert fp.group_near_copies(frame.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces():
    text = " ".join(f"Word{i % 997}" for i in range(40_000)).encode()
    assert fp.fingerprint(memoryview(text), 1000) == fp.fingerprint(memoryview(text)) == plain_fingerprint(text.decode())
    assert fp.fingerprint(memoryview(b"A b  C"), 1) == plain_fingerprint("a b c")


@pytest.mark.parametrize("few", [2, 16])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, few):
    monkeypatch.setattr(fp, "FEW", few)
    rng = random.Random(few)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(25)}
    values = sorted(values | {rng.getrandbits(64) for _ in range(100)})
    frame = spark.createDataFrame([(fp._signed(v),) for v in values], "fp long")
    links = [(a % 2**64, b % 2**64) for a, b in fp.link_fingerprints(frame).collect()]
    assert all(1 <= (a ^ b).bit_count() <= 4 for a, b in links)
    place, group = {v: i for i, v in enumerate(values)}, list(range(len(values)))
    for a, b in links:
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(values)


def test_values_around_fingerprints_are_not_broadcast(spark, capsys):
    fp.link_fingerprints(spark.range(40).withColumnRenamed("id", "fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
