"""The stages of the corpus pipeline, on rows with null and repeated ids and extra columns."""

import base64

import pytest

import corpus_pipeline
from snapgrid.llm import decontaminate, ngram_join, secret_scan, toxicity

SCHEMA = "doc_id long, text string, source string, document int"
WORDS = [f"word{i}" for i in range(60)]
LONG = " ".join(WORDS)


def _rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_one_of_each_group_stays(spark):
    near = " ".join([*WORDS[:-1], "other"])
    rows = [(3, LONG, "a", 1), (3, LONG, "a", 1), (None, LONG, "b", 2), (5, near, None, 3), (3, "quite another text of more than five words", "c", 4),
            (None, None, "d", 5), (None, None, "d", 5), (7, "", "e", 6), (None, near[:200], "f", 7), (None, near[:200], "f", 7)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "document"]
    assert _rows(kept) == sorted([rows[0], *rows[4:9]], key=str)
    assert ngram_join.keep_one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_with_benchmark_texts_go_by_row(spark):
    # The question is made up for the test.
    question = "which of the many rivers of the old country is the longest one by far"
    rows = [(1, f"so {question}", "a", 1), (1, LONG, "a", 2), (None, f"and {question}", "b", 3), (None, LONG, "b", 4), (2, None, "c", 5), (2, None, "c", 5)]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = decontaminate.drop_contaminated(documents, spark.createDataFrame([(9, question)], "item_id long, text string"))
    assert _rows(kept) == sorted([rows[1], *rows[3:]], key=str)
    assert decontaminate.drop_contaminated(documents, spark.createDataFrame([], "item_id long, text string")).count() == len(rows)


def test_secrets_are_replaced_without_a_length_column(spark):
    # The keys are made up for the test.
    def record(tag: int, data: bytes) -> bytes:
        return bytes([tag, len(data)]) + data

    def key_file(data: bytes, kind: str, header: str = "") -> str:
        return f"-----BEGIN {kind}-----\n{header}{base64.b64encode(data).decode()}\n-----END {kind}-----"

    method = record(0x30, record(6, bytes.fromhex("2a864886f70d01050d")) + record(0x30, b""))
    locked = record(0x30, method + record(4, bytes(range(64))))
    digest = record(0x30, record(0x30, record(6, bytes.fromhex("608648016503040201")) + record(5, b"")) + record(4, bytes(32)))
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    texts = [key_file(locked, "ENCRYPTED PRIVATE KEY"), key_file(bytes(range(48)), "RSA PRIVATE KEY", header), key_file(bytes(range(48)), "RSA PRIVATE KEY"), None]
    cleaned = secret_scan.redact_secrets(spark.createDataFrame([(i, f"a {t} b" if t else t, "s", i) for i, t in enumerate(texts)], SCHEMA))
    assert [row["text"] for row in cleaned.orderBy("doc_id").collect()] == ["a [SECRET] b", "a [SECRET] b", f"a {texts[2]} b", None]
    assert secret_scan.is_key(locked) and not secret_scan.is_key(digest)


@pytest.mark.parametrize("text", ["", "kind words"])
def test_nothing_is_toxic_without_both_labels_or_words(spark, text):
    documents = spark.createDataFrame([(i, text, "s", i) for i in range(4)], SCHEMA)
    labels = spark.createDataFrame([(i, int(text == "" and i > 1)) for i in range(4)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents, labels).count() == 4


def test_whole_pipeline_on_odd_rows(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    mixed = corpus_pipeline.run(spark, odd)
    assert set(documents.columns) <= set(mixed.columns)
    kept = {row["doc_id"] for row in mixed.select("doc_id").distinct().collect()}
    assert kept and kept <= {row["doc_id"] for row in documents.select("doc_id").distinct().collect()}
    assert decontaminate.find_benchmark(mixed, spark.read.parquet(f"{odd}/benchmark.parquet")).count() == 0
