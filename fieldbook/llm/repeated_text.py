"""Remove passages that an earlier document already holds, down to single bytes.

Every byte covered by a string of ``length`` bytes that also starts in a document
with a smaller id goes, whatever the passage's place in either text.

The method is prefix-free parsing.  A rolling hash of eight bytes triggers the cuts: all
strings whose smallest trigger is the same one form a phrase, so equal strings
always lie in equal surroundings of the same trigger.  The corpus becomes a dictionary of
distinct phrases and a parse that names them in order; copied text adds to the
parse only.  Tasks that own a range of triggers sort the strings that start in
their part of the dictionary, so that equal ones meet, and mark those that an earlier
document has.  The marks are then carried back along the parse.  The sort is by a 64-bit
hash of the strings rather than by alphabet, since only equality matters.

NULL and empty texts have no bytes.  Rows that repeat a doc_id count as one document:
they remove nothing from each other.  Rows without a doc_id come last.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.text_arrays import MULTIPLIER, SYMBOLS, mix, range_hash, running_hash, text_buffers

LENGTH = 50
TRIGGER = 8
#: Text that one task parses at a time, and how many parts of the dictionary there are for each such chunk.
CHUNK_BYTES = 12 << 20
PARTS_PER_CHUNK = 4
#: Strings that one task sorts at a time, at some fifty bytes each.
STRINGS_AT_ONCE = 1 << 21
LAST = np.iinfo(np.int64).max

KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


class Phrases(NamedTuple):
    """Phrases in the order of the text: first string, number of strings, trigger and hash of the whole."""

    start: np.ndarray
    count: np.ndarray
    trigger: np.ndarray
    key: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def parse_some(data: np.ndarray, offsets: np.ndarray, length: int) -> Phrases | None:
    """The phrases of a few texts; None if all are shorter than ``length``."""
    if len(data) < length:
        return None
    n = len(data) - TRIGGER + 1
    grams = np.ndarray(n, "<u8", data.tobytes(), strides=(1,)) * np.uint64(MULTIPLIER)
    # The position in the low half makes the first of equal triggers the smallest.
    places = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    at = (sliding_minimum(places, length - TRIGGER + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(data), dtype=bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[max(start, end - length + 1) : end] = False
    inside = inside[: len(at)]
    change = np.ones(len(at) + 1, dtype=bool)
    change[1:-1] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    bounds = np.flatnonzero(change)
    start, count = bounds[:-1], np.diff(bounds)
    start, count = start[inside[start]], count[inside[start]]
    key = range_hash(running_hash(SYMBOLS[data]), start, start + count + length - 1)
    return Phrases(start, count, mix(grams[at[start]]), key)


def parse(data: np.ndarray, offsets: np.ndarray, length: int, at_once: int = 1 << 18) -> Phrases:
    """The phrases of all texts, parsed in stretches of about ``at_once`` bytes that stay in the processor's cache."""
    found, row = [], 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + at_once, "right")) - 1)
        begin = offsets[row]
        part = parse_some(data[begin : offsets[end]], offsets[row : end + 1] - begin, length)
        if part is not None:
            found.append(part._replace(start=part.start + begin))
        row = end
    if not found:
        return Phrases(*np.zeros((2, 0), dtype=np.int64), *np.zeros((2, 0), dtype=np.uint64))
    return Phrases(*(np.concatenate(c) for c in zip(*found)))


def gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes ``[start, start + size)`` of each range, end to end."""
    return data[np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)]


class Chunk:
    """Some documents in the order of their ids, parsed, with the distinct phrases in the order of their parts, then of the text."""

    def __init__(self, table: pa.Table, length: int, parts: int):
        ids = pc.fill_null(table["doc_id"], LAST)
        order = pc.sort_indices(pa.table({"id": ids, "text": table["text"]}), [("id", "ascending"), ("text", "ascending")])
        self.table = table.take(order)
        self.ids = ids.take(order).to_numpy()
        self.data, self.offsets = text_buffers(self.table["text"])
        self.phrases = parse(self.data, self.offsets, length)
        rows = np.searchsorted(self.offsets, self.phrases.start, "right") - 1
        self.docs = self.ids[rows]
        _, first, self.inverse = np.unique(self.phrases.key, return_index=True, return_inverse=True)
        part = (self.phrases.trigger[first] % np.uint64(parts)).astype(np.int64)
        self.order = np.lexsort((first, part))
        self.first, self.part = first[self.order], part[self.order]


def pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    """``size`` values of type ``kind`` from :func:`pack`."""
    return np.frombuffer(pa.decompress(packed, size * np.dtype(kind).itemsize, "zstd", asbytes=True), dtype=kind)


def stretches(sizes: np.ndarray, at_once: int = 1 << 20) -> Iterator[slice]:
    """Neighbouring phrases that hold about ``at_once`` bytes together, one phrase at least."""
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + at_once, "right")))
        yield slice(row, end)
        row = end


def hashed_strings(texts: np.ndarray, start: np.ndarray, counts: np.ndarray, length: int, turn: int, turns: int) -> tuple[np.ndarray, ...]:
    """Of all strings of the phrases at ``start`` those whose hash has its ``turn``: hash, phrase and place in the phrase."""
    found = []
    for some in stretches(counts + length - 1):
        n = counts[some]
        size = n + length - 1
        running = running_hash(SYMBOLS[gather(texts, start[some], size)])
        phrase = np.repeat(np.arange(some.start, some.stop, dtype=np.int32), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = within + np.repeat(np.cumsum(size) - size, n)
        strings = range_hash(running, at, at + length)
        mine = strings % np.uint64(turns) == turn
        found.append((strings[mine], phrase[mine], within[mine].astype(np.uint8)))
    return tuple(np.concatenate(c) for c in zip(*found))


def mark_repeats(texts: np.ndarray, counts: np.ndarray, docs: np.ndarray, length: int, at_once: int = STRINGS_AT_ONCE) -> np.ndarray:
    """For each phrase the strings, as bits from the lowest, that a document before ``docs`` has.

    ``texts`` holds the phrases end to end, ``counts`` how many strings start in each.
    Strings are sorted about ``at_once`` at a time, chosen by their hash, so that a frequent
    trigger takes more turns and not more memory.
    """
    size = counts + length - 1
    start = np.cumsum(size) - size
    keys = []
    for some in stretches(size):
        begin = start[some] - start[some.start]
        running = running_hash(SYMBOLS[texts[start[some.start] :][: size[some].sum()]])
        keys.append(range_hash(running, begin, begin + size[some]))
    by_doc = np.argsort(docs, kind="stable")
    _, first, inverse = np.unique(np.concatenate(keys)[by_doc], return_index=True, return_inverse=True)
    # The dictionary, in the order of the documents that have its phrases first.
    rank = np.argsort(first, kind="stable")
    phrase = by_doc[first[rank]]
    owner = docs[phrase]
    bits = np.zeros(len(phrase), dtype=np.uint64)
    turns = int(counts[phrase].sum() // at_once) + 1
    for turn in range(turns):
        strings, entry, within = hashed_strings(texts, start[phrase], counts[phrase], length, turn, turns)
        if not len(strings):
            continue
        order = np.argsort(strings, kind="stable")
        strings = strings[order]
        heads = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
        earliest = np.empty_like(entry)
        earliest[order] = np.repeat(entry[order[heads]], np.diff(np.append(heads, len(order))))
        marks = (owner[earliest] < owner[entry]).astype(np.uint64) << within
        edges = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
        bits[entry[edges]] |= np.bitwise_or.reduceat(marks, edges)
    place = np.empty_like(rank)
    place[rank] = np.arange(len(rank))
    entry = np.empty_like(by_doc)
    entry[by_doc] = place[inverse]
    return np.where(owner[entry] < docs, np.uint64(2**64 - 1), bits[entry])


def remove_repeats(docs: DataFrame, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per document: its bytes, those removed, the number of removed stretches, and the bytes that are kept.

    ``kept`` is binary, as a cut may fall inside a character.  ``length`` may be 9 to 71.
    """
    if not TRIGGER < length <= 63 + TRIGGER:
        raise ValueError("length must be 9 to 71")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(total // chunk_bytes) + 1
    parts = PARTS_PER_CHUNK * chunks
    rows = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), F.col("doc_id").cast("bigint"), "text")

    def describe(table: pa.Table) -> pa.Table:
        chunk = Chunk(table, length, parts)
        edges = np.flatnonzero(np.diff(np.concatenate([[-1], chunk.part, [-1]])))
        out = []
        for a, b in zip(edges[:-1], edges[1:]):
            first = chunk.first[a:b]
            counts = chunk.phrases.count[first]
            texts = gather(chunk.data, chunk.phrases.start[first], counts + length - 1)
            out.append((int(chunk.part[a]), b - a, pack(texts), pack(counts.astype(np.uint8)), pack(chunk.docs[first])))
        columns = list(zip(*out)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        fields = {n: pa.array(c, k) for n, c, k in zip(["part", "phrases", "texts", "counts", "docs"], columns, kinds)}
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(out), pa.int64())} | fields)

    def compare(table: pa.Table) -> pa.Table:
        sizes = table["phrases"].to_pylist()
        counts = [unpack(c.as_py(), n, np.uint8).astype(np.int64) for c, n in zip(table["counts"], sizes)]
        texts = [unpack(t.as_py(), int(c.sum()) + len(c) * (length - 1), np.uint8) for t, c in zip(table["texts"], counts)]
        owners = [unpack(d.as_py(), n, np.int64) for d, n in zip(table["docs"], sizes)]
        marks = mark_repeats(np.concatenate(texts), np.concatenate(counts), np.concatenate(owners), length)
        marks = np.split(marks, np.cumsum(sizes)[:-1])
        return table.select(["chunk", "part", "phrases"]).append_column("marks", pa.array([pack(m) for m in marks], pa.binary()))

    def cut(texts: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(texts, length, parts)
        replies = replies.sort_by("part")
        marks = [unpack(m.as_py(), n, np.uint64) for m, n in zip(replies["marks"], replies["phrases"].to_pylist())]
        bits = np.empty(len(chunk.order), dtype=np.uint64)
        bits[chunk.order] = np.concatenate(marks) if marks else []
        first = np.empty(len(chunk.order), dtype=np.int64)
        first[chunk.order] = chunk.docs[chunk.first]
        bits = np.where(chunk.docs > first[chunk.inverse], np.uint64(2**64 - 1), bits[chunk.inverse])
        some = bits != 0
        start, count, bits = chunk.phrases.start[some], chunk.phrases.count[some], bits[some]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        repeated = (np.repeat(bits, count) >> within.astype(np.uint64) & np.uint64(1)).astype(bool)
        edges = np.zeros(len(chunk.data) + 1, dtype=np.int32)
        at = (np.repeat(start, count) + within)[repeated]
        edges[at] += 1
        edges[at + length] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
        begins[heads] = gone[heads]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[chunk.offsets] for x in (gone, begins))
        kept_ends = chunk.offsets - removed
        kept = chunk.data[~gone]
        binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chunk.ids), [None, pa.py_buffer(kept_ends), pa.py_buffer(kept)])
        counts = {"n_bytes": np.diff(chunk.offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans)}
        return pa.table({"doc_id": chunk.table["doc_id"], **counts, "kept": binary.cast(pa.binary())})

    dictionary = rows.groupBy("chunk").applyInArrow(describe, "chunk bigint, part bigint, phrases bigint, texts binary, counts binary, docs binary")
    marks = dictionary.groupBy("part").applyInArrow(compare, "chunk bigint, part bigint, phrases bigint, marks binary")
    return rows.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(cut, KEPT)
