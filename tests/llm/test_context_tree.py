"""Weighted context trees against a plain recursive version, on small texts made up for the test."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldbook.llm import context_tree
from fieldbook.llm.context_tree import DEPTH, END_WORD, count_part, score_part, text_scores

ROWS = [
    (1, "The cat sat on the mat.\nThe cat sat.", True),
    (2, "  the  CAT sat on\tthe Étoile ", True),
    (3, None, True),
    (4, "", False),
    (5, "the cat sat on the dog", False),
    (6, "zz", False),
    (7, "The cat sat on the mat.\nThe cat sat.", True),
    (None, "a cat", None),
]
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))


def kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class Tree:
    """All contexts of one decision, deepest byte last, with their counts."""

    def __init__(self):
        self.counts = defaultdict(lambda: [0, 0])
        self.known = {}

    def add(self, context, bit):
        for n in range(DEPTH + 1):
            self.counts[context[:n]][bit] += 1

    def explained(self, context):
        """Log probability of the subtree; asked for only after all counts are in."""
        if context not in self.known:
            self.known[context] = self.weighted(context)
        return self.known[context]

    def weighted(self, context):
        own = kt(*self.counts[context])
        if len(context) == DEPTH:
            return own
        below = sum(self.explained(c) for c in list(self.counts) if len(c) == len(context) + 1 and c[:-1] == context)
        return math.log(0.5 * math.exp(own) + 0.5 * math.exp(below))

    def chance(self, context, n=0):
        zeros, ones = self.counts.get(context[:n], (0, 0))
        own = (ones + 0.5) / (zeros + ones + 1)
        if n == DEPTH:
            return own
        weight = 0.5 * math.exp(kt(zeros, ones) - self.explained(context[:n])) if zeros + ones else 0.5
        return weight * own + (1 - weight) * self.chance(context, n + 1)


def decisions(text):
    data = " ".join(tokens(text)).encode() + b"\n"
    padded = b"\n" * DEPTH + data
    for at, byte in enumerate(data):
        context = padded[at : at + DEPTH][::-1]
        for bit in range(8):
            yield (bit, byte >> (8 - bit)), context, byte >> (7 - bit) & 1


def expected(rows):
    trees, counts = defaultdict(Tree), Counter()
    for _, text, training in rows:
        if training:
            counts.update([*tokens(text), None])
            for prefix, context, bit in decisions(text):
                trees[prefix].add(context, bit)
    total = sum(counts.values())
    for i, text, _ in rows:
        words = [*tokens(text), None]
        score = 0.0
        for prefix, context, bit in decisions(text):
            one = trees[prefix].chance(context)
            score += math.log10(one if bit else 1 - one)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        yield i, len(words), sum(counts[w] > 0 for w in words), total, pytest.approx(base), pytest.approx(score)


def scored(docs, training):
    found = text_scores(docs, training).select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    return sorted(map(tuple, found.collect()), key=lambda r: str(r[0]))


@pytest.mark.parametrize("part_bytes", [context_tree.PART_BYTES, 40])
def test_scores_equal_plain_version(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(context_tree, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, training boolean").withColumn("key", F.lit("a column of the caller"))
    assert scored(docs, F.col("training")) == sorted(expected(ROWS), key=lambda r: str(r[0]))


def test_without_training_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, training boolean")
    for row in text_scores(docs, F.lit(False)).collect():
        assert row["bits_per_byte"] == pytest.approx(8) and row["n_known"] == row["train_tokens"] == 0


def test_empty_table(spark):
    assert text_scores(spark.createDataFrame([], "doc_id bigint, text string"), F.lit(True)).collect() == []


def peak_bytes(rows):
    """The most memory that numpy and Python hold while ``rows`` are made."""
    tracemalloc.start()
    try:
        for _ in rows:
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_counting_needs_little_memory_for_each_gram():
    """Random letters, made up for the test: nearly every gram is a new one."""
    letters = np.random.default_rng(1).integers(ord("a"), ord("z") + 1, 4 << 20, dtype=np.uint8).tobytes().decode()
    texts = [letters[i : i + 4096] for i in range(0, len(letters), 4096)]
    batch = pa.record_batch({"part": pa.array([0] * len(texts), pa.int32()), "text": texts, "training": [True] * len(texts)})
    assert peak_bytes(count_part([batch])) < 64 * len(letters)


def test_looking_up_needs_little_memory_for_each_gram():
    empty = int.from_bytes(b"\n" * (DEPTH + 1), "little")
    keys = np.unique(np.append(np.random.default_rng(1).integers(0, 1 << 48, 1 << 20), [END_WORD, empty]))
    given = []
    for some in np.split(keys, range(10000, len(keys), 10000)):
        given.append(pa.record_batch({"key": some, "value": some / 2, "doc_id": pa.nulls(len(some), pa.int64()), "text": pa.nulls(len(some), pa.string())}))
    text = pa.record_batch({"key": pa.nulls(1, pa.int64()), "value": pa.nulls(1, pa.float64()), "doc_id": [1], "text": pa.array([""])})
    assert [batch["score"].to_pylist() for batch in score_part([*given, text])] == [[empty / 2]]
    assert peak_bytes(score_part([*given, text])) < 64 * len(keys)
