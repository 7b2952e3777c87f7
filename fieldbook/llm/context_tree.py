"""Language-model scores by context-tree weighting over bytes.

A text is read as its words with one space between them and one end mark.  Each byte is eight
binary decisions, and each decision has a tree of contexts: no byte before it, the last
byte, the last two, and so on up to DEPTH bytes.  Every node holds a Krichevsky-Trofimov
estimate from its own counts.  Weighting mixes the estimates of all depths by how well each
explains the training texts, and gives the probability of every byte.

That probability depends on the byte and the DEPTH bytes before it, together a *gram*.  So the
corpus is counted by distinct grams, each gram gets its probability once, and the texts look
it up.  Texts are dealt into parts of bounded size.  Only the distinct grams of a part leave
it and only their probabilities come back, so a very common gram is one row for each part.
The same exchange gives the training count of every word, for a unigram score to compare with.

Nothing that grows with the corpus is sent to all tasks or to the driver, but only the contexts
of fewer than APART bytes, which are a bounded number.  NULL and empty texts are just an end
mark.  Repeated rows count as often as they occur and score alike.  Without training texts
every byte has a probability of 1/256.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.text_arrays import LOWER, MULTIPLIER, SPACE, SYMBOLS, range_hash, running_hash, slices, text_buffers, words
from fieldbook.session import cut_lineage

#: Bytes of context.
DEPTH = 5
#: Grams that agree in their last APART context bytes are weighted in one task: 256 ** (DEPTH + 1 - APART) at most.
APART = 3
#: Bytes of text in one part.
PART_BYTES = 64 << 20
END = ord("\n")
#: Word keys are negative and gram keys are not; this one, of no letters, is the end of a text.
END_WORD = -1 << 63

#: A key and its value, and the key of an entry that is not taken yet: too large for a gram.
ENTRY = np.dtype([("key", np.int64), ("value", np.float64)])
FREE = 1 << 62

Node = tuple[np.ndarray, np.ndarray, np.ndarray]


def plain_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts with A-Z lower-cased, one space between words and an end mark; the offset of each; and their words as ``words`` gives them."""
    data, offsets = np.insert(LOWER[data], offsets[1:], END), offsets + np.arange(len(offsets))
    starts, ends, first = words(data, offsets, (~SPACE).astype(np.uint8))
    keep = ~SPACE[data]
    keep[ends] = True
    data[ends] = ord(" ")
    empty = np.diff(first) == 0
    data[ends[first[1:][~empty] - 1]] = END
    keep[offsets[1:][empty] - 1] = True
    before = np.cumsum(np.append(0, empty))
    after = np.append(0, np.cumsum(ends - starts + 1))
    moved = after[:-1] + np.repeat(before[:-1], np.diff(first))
    return data[keep], after[first] + before, (moved, moved + ends - starts, first)


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte one number: the byte before it, the one before that, ... and last the byte itself; END stands before a text."""
    key = np.zeros((len(data), 8), dtype=np.uint8)
    key[:, 0] = data
    for back in range(1, DEPTH + 1):
        place = DEPTH + 1 - back
        key[back:, place] = data[:-back]
        edge = (offsets[:-1, None] + np.arange(back)).ravel()
        key[edge[edge < len(data)], place] = END
    return key.view("<i8").ravel()


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hash(running_hash(SYMBOLS[data]), starts, ends).view(np.int64) | END_WORD


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all (keys, counts), sorted, with their total counts; empties ``parts`` to free their memory early."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order = np.argsort(keys)
    keys = keys[order]
    counts = counts[order]
    del order
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct grams and words of one part of the texts with their counts in training texts, which may be 0."""
    parts, waiting, merged, part = [], 0, 0, None
    for batch in slices(batches, "text"):
        part = batch["part"][0].as_py()
        training = batch["training"].to_numpy(zero_copy_only=False)
        data, offsets, (starts, ends, first) = plain_bytes(*text_buffers(batch["text"]))
        for keys, sizes in ((grams(data, offsets), np.diff(offsets)), (word_keys(data, starts, ends), np.diff(first))):
            learned = np.repeat(training, sizes)
            parts.append(np.unique(keys[learned], return_counts=True))
            others = np.unique(keys[~learned])
            parts.append((others, np.zeros(len(others), dtype=np.int64)))
        parts.append((np.array([END_WORD]), np.array([training.sum()])))
        waiting += sum(len(keys) for keys, _ in parts[-5:])
        if waiting > merged // 2 + (1 << 19):
            parts = [summed(parts)]
            waiting, merged = 0, len(parts[0][0])
    if parts:
        keys, counts = summed(parts)
        for at in range(0, len(keys), 1 << 16):
            some = keys[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), part, np.int32)), pa.array(some), pa.array(counts[at : at + len(some)])], names=["part", "key", "n"])


def log_factorial(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for ``x`` above 0: Stirling's series, eight steps further up."""
    y = x + 8
    steps = np.log(np.multiply.reduce([x + i for i in range(4)])) + np.log(np.multiply.reduce([x + i for i in range(4, 8)]))
    return (y - 0.5) * np.log(y) - y + math.log(2 * math.pi) / 2 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps


def shorter(nodes: np.ndarray, bits: int) -> np.ndarray:
    """The same decisions without the oldest byte of their context; ``bits`` of the byte are decided."""
    return ((nodes >> (bits + 8)) << bits) | (nodes & ((1 << bits) - 1))


def weigh(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, levels: int, bits: int) -> tuple[list[Node], tuple]:
    """Weight a tree from its deepest nodes up, ``levels`` levels high.

    ``below`` is the log probability of what the nodes' own subtrees explain, None for leaves.
    Returns each level's sorted nodes with their estimate of a one and its weight against
    deeper estimates, and the arguments for the level above.
    """
    found = []
    for _ in range(levels):
        own = log_factorial(zeros + 0.5) + log_factorial(ones + 0.5) - log_factorial(zeros + ones + 1) - math.log(math.pi)
        total = own if below is None else np.logaddexp(own, below) - math.log(2)
        found.append((nodes, (ones + 0.5) / (zeros + ones + 1), np.ones(len(nodes)) if below is None else np.exp(own - math.log(2) - total)))
        nodes, at = np.unique(shorter(nodes, bits), return_inverse=True)
        zeros, ones, below = (np.bincount(at, weights=x, minlength=len(nodes)) for x in (zeros, ones, total))
    return found, (nodes, zeros, ones, below)


def leaves(keys: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The decisions after ``bits`` bits of each gram's byte, with their counts of zeros and ones, and the first gram of each."""
    nodes = keys >> (8 - bits)
    first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    ones = np.add.reduceat(counts * ((keys >> (7 - bits)) & 1), first)
    return nodes[first], (np.add.reduceat(counts, first) - ones).astype(float), ones.astype(float), first


def log_chances(keys: np.ndarray, counts: np.ndarray, above: list[list[Node]]) -> np.ndarray:
    """The log10 probability of each gram's byte after its context; ``above`` has the shallow levels for each bit."""
    total = np.zeros(len(keys))
    for bits in range(8):
        nodes, zeros, ones, first = leaves(keys, counts, bits)
        deep, _ = weigh(nodes, zeros, ones, None, DEPTH + 1 - APART, bits)
        chance = np.full(len(nodes), 0.5)
        for known, estimate, weight in deep + above[bits]:
            at = np.searchsorted(known, nodes)
            chance = weight[at] * estimate[at] + (1 - weight[at]) * chance
            nodes = shorter(nodes, bits)
        chance = np.repeat(chance, np.diff(np.append(first, len(keys))))
        total += np.log10(np.where((keys >> (7 - bits)) & 1, chance, 1 - chance))
    return total


def gram_chances(counted: DataFrame, groups: int) -> DataFrame:
    """``value``, the log10 probability of its last byte, for each gram ``key`` with its count ``n``."""
    together = F.pmod(F.xxhash64(F.shiftright("key", 8 * (DEPTH + 1 - APART))), F.lit(groups))
    grouped = counted.groupBy(together.alias("together"))

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (table[c].to_numpy() for c in ("key", "n"))
        order = np.argsort(keys)
        return keys[order], counts[order]

    def summary(table: pa.Table) -> pa.Table:
        keys, counts = columns(table)
        out = []
        for bits in range(8):
            _, up = weigh(*leaves(keys, counts, bits)[:3], None, DEPTH + 1 - APART, bits)
            out.append(pa.table({"bits": pa.array(np.full(len(up[0]), bits, np.int32)), **dict(zip(("node", "zeros", "ones", "below"), up))}))
        return pa.concat_tables(out)

    shallow = grouped.applyInArrow(summary, "bits int, node bigint, zeros double, ones double, below double")
    shallow = shallow.groupBy("bits", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow().sort_by([("bits", "ascending"), ("node", "ascending")])
    above = []
    for bits in range(8):
        nodes = shallow.filter(pc.equal(shallow["bits"], bits))
        above.append(weigh(*(nodes[c].to_numpy() for c in ("node", "zeros", "ones", "below")), APART, bits)[0])
    model = counted.sparkSession.sparkContext.broadcast(above)

    def chances(table: pa.Table) -> pa.Table:
        keys, counts = columns(table)
        return pa.table({"key": keys, "value": log_chances(keys, counts, model.value)})

    return grouped.applyInArrow(chances, "key bigint, value double")


class Values:
    """The values of distinct keys, for looking up many at once; every key asked for must be there.

    A hash table, half full: each entry lies at its key's slot or, if that is taken, at the next free place.
    It is filled piece by piece, so that little more than the pieces and the table is in memory.
    """

    def __init__(self, pieces: list[np.ndarray]):
        self.entries = np.full(2 * sum(map(len, pieces)), np.array((FREE, 0), dtype=ENTRY))
        taken = self.entries["key"]
        for new in pieces:
            at = self.slots(new["key"])
            while len(new):
                free = taken[at] == FREE
                self.entries[at[free]] = new[free]
                left = taken[at] != new["key"]
                at, new = (at[left] + 1) % len(taken), new[left]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        high = keys.view(np.uint64) * np.uint64(MULTIPLIER) >> np.uint64(32)
        return (high * np.uint64(len(self.entries)) >> np.uint64(32)).view(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots(keys)
        found = np.take(self.entries, at)
        missed = np.flatnonzero(found["key"] != keys)
        while len(missed):
            at[missed] = (at[missed] + 1) % len(self.entries)
            found[missed] = np.take(self.entries, at[missed])
            missed = missed[found["key"][missed] != keys[missed]]
        return found["value"]


def score_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score the texts of one part; the values of its grams and words come before them."""
    pieces, known = [], None
    for batch in batches:
        given = batch.num_rows - batch["key"].null_count
        if given:
            pieces.append(np.empty(given, dtype=ENTRY))
            for column in ENTRY.names:
                pieces[-1][column] = batch[column][:given].to_numpy()
        for texts in slices([batch.slice(given)], "text"):
            if known is None:
                known = Values(pieces)
                pieces.clear()
            data, offsets, (starts, ends, first) = plain_bytes(*text_buffers(texts["text"]))
            score = np.add.reduceat(known.of(grams(data, offsets)), offsets[:-1])
            counts = np.concatenate([[0.0], known.of(word_keys(data, starts, ends))])
            end = known.of(np.array([END_WORD]))
            out = {
                "doc_id": texts["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_tokens": np.diff(first) + 1,
                "n_known": np.diff(np.cumsum(counts > 0)[first]) + (end > 0),
                "counts": np.diff(np.cumsum(counts)[first]) + end,
                "score": score,
            }
            yield pa.RecordBatch.from_pydict(out)


def text_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text with a model of those for which ``training`` is true.

    Returns for each document doc_id, n_bytes and n_tokens (words and the end), n_known (those that
    training texts hold), train_tokens, base_score (the log10 probability by counts of
    single tokens, plus one each), score (by the weighted trees) and bits_per_byte, the code length.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    texts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    seen = cut_lineage(texts.repartitionById(parts, "part").mapInArrow(count_part, "part int, key bigint, n bigint"), "grams")
    counted = cut_lineage(seen.groupBy("key").agg(F.sum("n").alias("n")), "gram-counts")
    tokens = counted.where("key < 0").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    train_tokens = tokens["n"] or 0
    values = gram_chances(counted.where("key >= 0"), parts).union(counted.where("key < 0").select("key", F.log10(F.col("n") + 1)))
    values = seen.select("part", "key").join(values, "key").select("part", "key", "value", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    asked = texts.select("part", F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("double").alias("value"), "doc_id", "text")
    scored = values.union(asked).repartitionById(parts, "part").sortWithinPartitions(F.col("key").asc_nulls_last())
    scored = scored.mapInArrow(score_part, "doc_id bigint, n_bytes bigint, n_tokens bigint, n_known bigint, counts double, score double")
    return scored.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * math.log10(train_tokens + tokens["distinct"] + 1)).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
