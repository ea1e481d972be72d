"""Count the word pieces of texts by greedy longest match, in time linear in their length.

A piece is the longest vocabulary entry at the current place. A trie over the vocabulary
holds, for each node, where to go on after its text has been cut into pieces (the failure
link) and how many pieces that cut off. Reading a word is then a single pass over its bytes
that adds up counts; no piece is ever built.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgrid.sources.tables import read_table

# How byte-level vocabularies split a text into words, each with its leading space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Counts of distinct words that a task remembers at a time.
REMEMBERED_WORDS = 300_000


def printable_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabulary files write bytes: printable ones stand
    for themselves, the others in order for the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_byte_vocabulary(path: str) -> list[bytes]:
    """The entries of a byte-level vocabulary in a tokenizer's JSON file, added tokens left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"] for token in content.get("added_tokens", [])}
    to_byte = printable_bytes()
    return [bytes(map(to_byte.__getitem__, piece)) for piece in content["model"]["vocab"] if piece not in added]


class LongestMatch:
    """The automaton: ``step[node << 8 | byte]`` is a child; ``fail`` and ``popped`` are the
    failure link of a node and the pieces cut off on the way there."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.step: dict[int, int] = {}
        entry = [False]
        for piece in {bytes([b]) for b in range(256)} | set(vocabulary):
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(entry)
                    entry.append(False)
                node = self.step[key]
            entry[node] = bool(node)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, child in self.step.items():
            children.setdefault(key >> 8, []).append((key & 255, child))
        self.fail, self.popped = [0] * len(entry), [0] * len(entry)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in children.get(parent, ()):
                waiting.append(node)
                if entry[node]:
                    self.popped[node] = 1
                    continue
                at, pieces = self.fail[parent], self.popped[parent]
                while (at << 8 | byte) not in self.step:
                    at, pieces = self.fail[at], pieces + self.popped[at]
                self.fail[node], self.popped[node] = self.step[at << 8 | byte], pieces

    def count(self, word: bytes) -> int:
        """Pieces of the greedy longest match over ``word``."""
        step, fail, popped = self.step, self.fail, self.popped
        node = pieces = 0
        for byte in word:
            while (node << 8 | byte) not in step:
                pieces += popped[node]
                node = fail[node]
            node = step[node << 8 | byte]
        while node:
            pieces += popped[node]
            node = fail[node]
        return pieces


class _WordCounts(dict):
    """Piece counts by word, found when first asked for."""

    def __init__(self, automaton: LongestMatch):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self.automaton.count(word.encode())
        if len(word) <= 64:
            self[word] = count
        return count


_in_this_worker: dict[int, _WordCounts] = {}


def count_pieces(documents: DataFrame, vocabulary: list[bytes], pattern: str = WORD_PATTERN) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document; null and empty texts have none. Every
    single byte counts as an entry, so that any text can be cut up."""
    shared = documents.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    def count(column: pa.Array) -> pa.Array:
        known = _in_this_worker.get(id(shared.value))
        if known is None:
            _in_this_worker.clear()
            known = _in_this_worker[id(shared.value)] = _WordCounts(shared.value)
        words = regex.compile(pattern)
        return pa.array([sum(map(known.__getitem__, words.findall(text.as_py() or ""))) for text in column], pa.int64())

    return documents.select("doc_id", F.arrow_udf(count, T.LongType())(F.col("text")).alias("n_tokens"))


def piece_counts_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Piece counts of every document of a data folder. ``vocabulary`` is the path of a
    byte-level vocabulary file; by default, that of 50,000 entries in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_pieces(read_table(spark, folder, "documents"), read_byte_vocabulary(vocabulary))
