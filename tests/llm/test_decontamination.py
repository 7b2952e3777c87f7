"""Benchmark windows against a plain version, and the memory that they take."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from fieldbook.llm import decontamination
from fieldbook.llm.decontamination import Text, Windows, scan


def plain_hits(text, items, window):
    """For each word of ``text`` whether an item's window covers it, and the items found."""
    words, found = text.lower().split(), set()
    hit = [False] * len(words)
    for name, item in items:
        item = item.lower().split()
        length = min(window, len(item))
        windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if length else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in windows:
                hit[i : i + length] = [True] * length
                found.add(name)
    return hit, found


def table(items):
    return pa.table({"item": [i for i, _ in items], "text": [t for _, t in items]}, pa.schema([("item", pa.string()), ("text", pa.string())]))


@pytest.mark.parametrize("same_hash", [False, True])
def test_equals_plain_version(monkeypatch, same_hash):
    """Made-up texts of few different words; also with a hash that gives many windows the same value."""
    if same_hash:
        real = decontamination.window_hash
        monkeypatch.setattr(decontamination, "window_hash", lambda running, length: real(running, length) & np.uint64(7))
    monkeypatch.setattr(decontamination, "COMPARED_BYTES", 50)
    rng = random.Random(5)
    text = lambda most: " ".join(rng.choice(["a", "B", "ab", "ba", "é"]) for _ in range(rng.randrange(most)))
    items = [(str(i), text(9)) for i in range(25)] + [("0", "a a a a a a a"), ("twice", "b"), ("twice", "b")]
    docs = [text(40) for _ in range(40)] + [""]
    hit, found = scan(Text(pa.array(docs)), [Windows(table(items), 4)])
    expected = [plain_hits(d, items, 4) for d in docs]
    assert hit.tolist() == [h for hits, _ in expected for h in hits]
    assert found == [names for _, names in expected]


def test_memory_stays_near_the_size_of_the_text():
    rng = random.Random(1)
    items = [(f"item-{i}", " ".join(f"{rng.randrange(10**5)}" for _ in range(rng.randrange(5, 120)))) for i in range(5000)]
    assert len(pickle.dumps(Windows(table(items)))) < 10 * sum(len(t) for _, t in items)


def test_benchmark_without_items():
    hit, found = scan(Text(pa.array(["some words"])), [Windows(table([]))])
    assert not hit.any() and found == [set()]


def test_items_without_words_in_batches_of_their_own():
    items = pa.concat_tables([table([("none", None)]), table([("a", "x y")]), table([("signs", "?!")]), table([("b", "z")])])
    hit, found = scan(Text(pa.array(["x y", "y z"])), [Windows(items)])
    assert hit.tolist() == [True, True, False, True] and found == [{"a"}, {"b"}]
