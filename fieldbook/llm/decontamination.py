"""Find and remove benchmark passages in a corpus.

The benchmark's word windows are normalised, hashed and broadcast; each task
scans the windows of its documents against that set and checks every hit
against the item's own words.  The broadcast takes a few times the memory of the
benchmark's text.  A benchmark too large for one broadcast is scanned in parts, all in
the same pass over the documents.

A word is a run of ASCII letters and digits and of any non-ASCII characters,
with A-Z lower-cased.  An item shorter than a window counts as one window of its
own length.  NULL or empty texts have no words and are never contaminated;
items without words match nothing; an item without an id marks words but
is not listed.  Repeated documents each have a result of their own; repeated items count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.text_arrays import LOWER, SYMBOLS, range_hash, running_hash, slices, text_buffers, window_hash, words

WINDOW = 13
#: A document is contaminated when at least one word in this many is part of a benchmark passage.
CLEAN_WORDS_PER_HIT = 20
#: The most benchmark text that one broadcast holds.
PART_BYTES = 32 << 20
#: Hits are compared with the benchmark's words in turns of about this many bytes.
COMPARED_BYTES = 1 << 20

WORD_BYTES = np.zeros(256, dtype=np.uint8)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1

HITS = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>"


class Text:
    """The normalised words of a column of texts."""

    def __init__(self, column: pa.Array):
        data, self.offsets = text_buffers(column)
        data = LOWER[data]
        self.starts, self.ends, self.first = words(data, self.offsets, WORD_BYTES)
        self.running = running_hash(range_hash(running_hash(SYMBOLS[data]), self.starts, self.ends))
        self.letters = data[WORD_BYTES[data] != 0]
        #: Where each word begins in ``letters``, and where the last one ends.
        self.edges = np.concatenate([[0], np.cumsum(self.ends - self.starts)])


class Table(NamedTuple):
    """Windows of one length: for each, in the order of hashes, its hash, its item and its first word."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    at: np.ndarray


class Windows:
    """The word windows of some benchmark items as sorted arrays, next to the items' own words.

    All windows of a table that have the same hash have the same words.  Should two
    different windows share a hash, the second goes to another table.
    """

    def __init__(self, items: pa.Table, window: int = WINDOW):
        self.items = items["item"].combine_chunks()
        letters, edges, found, n_items, n_words = [], [np.zeros(1, dtype=np.int64)], defaultdict(list), 0, 0
        n_letters = 0
        for batch in slices(items.to_batches(), "text"):
            text = Text(batch["text"])
            lengths = np.minimum(np.diff(text.first), window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                hashes = window_hash(text.running, length)
                at, owner = starts_inside(text, len(hashes), length)
                mine = lengths[owner] == length
                at, owner = at[mine], owner[mine]
                found[length].append((hashes[at], (owner + n_items).astype(np.uint32), (at + n_words).astype(np.uint32)))
            letters.append(text.letters)
            edges.append(text.edges[1:] + n_letters)
            n_letters += len(text.letters)
            n_items, n_words = n_items + batch.num_rows, n_words + len(text.starts)
        self.letters = np.concatenate(letters) if letters else np.zeros(0, dtype=np.uint8)
        self.edges = np.concatenate(edges).astype(np.uint32)
        self.tables = []
        for length, columns in found.items():
            hashes, owner, at = map(np.concatenate, zip(*columns))
            while len(hashes):
                order = np.lexsort((at, owner, hashes))
                hashes, owner, at = hashes[order], owner[order], at[order]
                equal = same_words(self, at, self, at[np.searchsorted(hashes, hashes)], length)
                again = np.zeros(len(hashes), dtype=bool)
                again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]) & equal[1:] & equal[:-1]
                keep = equal & ~again
                self.tables.append(Table(length, hashes[keep], owner[keep], at[keep]))
                hashes, owner, at = hashes[~equal], owner[~equal], at[~equal]


def starts_inside(text: Text, n: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` words from which ``length`` words stay inside one text, and the number of that text."""
    owner = np.repeat(np.arange(len(text.first) - 1), np.diff(text.first))[:n]
    at = np.flatnonzero(np.arange(n) + length <= text.first[owner + 1])
    return at, owner[at]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, end to end."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def same_words(x: Text | Windows, at: np.ndarray, y: Text | Windows, to: np.ndarray, length: int) -> np.ndarray:
    """For each pair of places, whether the ``length`` words of ``x`` at one equal those of ``y`` at the other."""
    same = np.ones(len(at), dtype=bool)
    at, to = at.astype(np.int64), to.astype(np.int64)
    begin, other = x.edges[at].astype(np.int64), y.edges[to].astype(np.int64)
    for step in range(1, length + 1):
        same &= x.edges[at + step] - begin == y.edges[to + step] - other
    left = np.flatnonzero(same)
    sizes = x.edges[at[left] + length] - begin[left]
    total = np.cumsum(sizes)
    start = 0
    while start < len(left):
        end = max(start + 1, int(np.searchsorted(total, total[start] - sizes[start] + COMPARED_BYTES, "right")))
        some, size = left[start:end], sizes[start:end]
        equal = x.letters[ranges(begin[some], size)] == y.letters[ranges(other[some], size)]
        same[some] = np.logical_and.reduceat(equal, np.cumsum(size) - size)
        start = end
    return same


def in_sorted(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions of the ``values`` that ``table`` holds; a bitmap of leading bits rules out most of them first."""
    bitmap = np.zeros(1 << 20, dtype=bool)
    bitmap[table >> np.uint64(44)] = True
    at = np.flatnonzero(bitmap[values >> np.uint64(44)])
    return at[table[np.minimum(np.searchsorted(table, values[at]), len(table) - 1)] == values[at]]


def scan(text: Text, parts: list[Windows]) -> tuple[np.ndarray, list[set[str]]]:
    """Which words lie inside a benchmark window, and the items found in each text."""
    edges = np.zeros(len(text.starts) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in range(len(text.offsets) - 1)]
    for windows in parts:
        for length, hashes, owners, first in windows.tables:
            seen = window_hash(text.running, length)
            at = in_sorted(seen, hashes)
            row = np.searchsorted(text.first, at, "right") - 1
            inside = at + length <= text.first[row + 1]
            at, row = at[inside], row[inside]
            entry = np.searchsorted(hashes, seen[at])
            real = same_words(text, at, windows, first[entry], length)
            at, row, entry = at[real], row[real], entry[real]
            edges[at] += 1
            edges[at + length] -= 1
            # A window that a text holds many times names its items once.
            row, entry = np.unique(np.stack([row, entry]), axis=1)
            copies = np.searchsorted(hashes, hashes[entry], "right") - entry
            named = np.unique(np.stack([np.repeat(row, copies), owners[ranges(entry, copies)]]), axis=1)
            for r, item in zip(named[0].tolist(), windows.items.take(pa.array(named[1])).to_pylist()):
                if item is not None:
                    items[r].add(item)
    return np.cumsum(edges[:-1]) > 0, items


def benchmark_parts(benchmark: DataFrame, window: int, part_bytes: int) -> list:
    """The benchmark's windows as broadcasts of at most about ``part_bytes`` of text each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // part_bytes) or 1
    part: Column = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(Windows((items if n == 1 else items.where(part == i)).toArrow(), window)) for i in range(n)]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, the items found and the byte spans of the passages."""
    parts = benchmark_parts(benchmark, window, part_bytes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = Text(batch["text"])
            hit, items = scan(text, [p.value for p in parts])
            total = np.concatenate([[0], np.cumsum(hit)])
            spans = []
            for row, (a, b) in enumerate(zip(text.first[:-1], text.first[1:])):
                edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]))) + a if items[row] or total[b] > total[a] else []
                begin = text.offsets[row]
                spans.append([{"start": text.starts[s] - begin, "end": text.ends[e - 1] - begin} for s, e in zip(edge[::2], edge[1::2])])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(text.first), pa.int64()),
                    pa.array(np.diff(total[text.first]), pa.int64()),
                    pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, HITS)


def contaminated(n_hit, n_words):
    """True when benchmark passages make up at least a twentieth of a document's words."""
    return (n_hit > 0) & (CLEAN_WORDS_PER_HIT * n_hit >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents that are not contaminated, unchanged and with all their columns."""
    parts = benchmark_parts(benchmark, window, part_bytes)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = Text(batch["text"])
            hit, _ = scan(text, [p.value for p in parts])
            n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[text.first])
            yield batch.filter(pa.array(~contaminated(n_hit, np.diff(text.first))))

    return docs.mapInArrow(clean, docs.schema)


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """All documents with the benchmark passages cut out of their texts; other columns stay."""
    parts = benchmark_parts(benchmark, window, part_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = Text(batch["text"])
            hit, _ = scan(text, [p.value for p in parts])
            texts = batch["text"].to_pylist()
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
            cuts: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for s, e in zip(edges[::2], edges[1::2]):
                while s < e:
                    row = int(np.searchsorted(text.first, s, "right")) - 1
                    stop = min(e, text.first[row + 1])
                    cuts[row].append((text.starts[s] - text.offsets[row], text.ends[stop - 1] - text.offsets[row]))
                    s = stop
            for row, spans in cuts.items():
                raw, kept, at = texts[row].encode(), b"", 0
                for s, e in spans:
                    kept, at = kept + raw[at:s], e
                texts[row] = (kept + raw[at:]).decode()
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))

    return docs.mapInArrow(cut, docs.schema)
