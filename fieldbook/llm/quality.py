"""A quality classifier: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (FTRL-Proximal),
which keep most weights at zero, on a bounded sample of labelled documents.  Shards
of the sample are trained side by side and their weights averaged.  A score is
the sparse dot product of a document's n-gram counts with those weights.

Features come from the text alone: single tokens and pairs of neighbours, where
a token is a run of letters and digits or a run of other visible characters.
NULL and empty texts have no tokens and score as the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.text_arrays import SPACE, SYMBOLS, range_hash, running_hash, slices, text_buffers, window_hash, words

#: Weights: 2 ** FEATURE_BITS of them, a few megabytes whatever the corpus.
FEATURE_BITS = 18
#: The most labelled documents that the model learns from, chosen by a hash of their id.
SAMPLE_ROWS = 16_000
SHARDS = 4

#: Stands for any pair of equal neighbours, so that repetition shows whatever word is repeated.
REPEATED = np.uint64(1 << 63)

TOKEN_KINDS = np.full(256, 2, dtype=np.uint8)
TOKEN_KINDS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
TOKEN_KINDS[SPACE] = 0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, end to end, and where each text's begin (one more at the end)."""
    data, offsets = text_buffers(column)
    starts, ends, first = words(data, offsets, TOKEN_KINDS)
    tokens = range_hash(running_hash(SYMBOLS[data]), starts, ends)
    pairs = window_hash(running_hash(tokens), 2)
    pairs[tokens[1:] == tokens[:-1]] = REPEATED
    both = np.empty(2 * len(tokens), dtype=np.uint64)
    both[::2] = tokens
    both[1::2] = np.append(pairs, tokens[-1:])
    last = first[1:][np.diff(first) > 0] - 1
    both[2 * last + 1] = tokens[last]
    return (both >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), 2 * first


def train_shard(rows: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-Proximal over (features, label) rows; the last weight is the bias."""
    z, n = np.zeros((2, (1 << FEATURE_BITS) + 1))
    samples = []
    for found, label in rows:
        at, counts = np.unique(found, return_counts=True)
        samples.append((np.append(at, len(z) - 1), np.append(counts / max(1.0, np.sqrt(len(found))), 1.0), label))
    weights = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    for _ in range(epochs):
        for at, x, label in samples:
            za, na = z[at], n[at]
            w = weights(za, na)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] = za + g - (np.sqrt(na + g * g) - np.sqrt(na)) / alpha * w
            n[at] = na + g * g
    return weights(z, n)


def score(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text."""
    found, first = features(column)
    total = np.concatenate([[0.0], np.cumsum(weights[found])])
    raw = np.diff(total[first]) / np.maximum(1.0, np.sqrt(np.diff(first))) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(raw, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, shards: int = SHARDS) -> np.ndarray:
    """Learn weights from ``labels`` (doc_id, quality 1 or 0) and the texts of their documents.

    At most ``sample_rows`` labels are used.  Without any usable label all
    weights are zero and every document scores one half.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample_rows)
    )
    shard = F.pmod(F.xxhash64(F.lit("shard"), "doc_id"), F.lit(shards)).alias("shard")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(shard, "doc_id", "label", "text")

    def fit(table: pa.Table) -> pa.Table:
        samples = []
        for batch in slices(table.sort_by([("doc_id", "ascending"), ("label", "ascending"), ("text", "ascending")]).to_batches(), "text"):
            found, first = features(batch["text"])
            samples += [(found[a:b].astype(np.int32), y) for a, b, y in zip(first[:-1], first[1:], batch["label"].to_pylist())]
        return pa.table({"rows": [len(samples)], "weights": [train_shard(samples).astype(np.float32).tobytes()]})

    models = rows.groupBy("shard").applyInArrow(fit, "rows bigint, weights binary").collect()
    if not models:
        return np.zeros((1 << FEATURE_BITS) + 1)
    return np.average([np.frombuffer(m["weights"], np.float32) for m in models], axis=0, weights=[m["rows"] for m in models])


def quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score(batch["text"], model.value))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rate, "doc_id bigint, score double")


def good_documents(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """The documents that score ``threshold`` or more, unchanged and with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(score(batch["text"], model.value) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column | str) -> Column:
    """True for the third of all documents kept for judging the model: crc32 of the id's text leaves 1 modulo 3."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
