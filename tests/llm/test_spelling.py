"""Spelling variants against a plain comparison of all words, on words made up for the test."""

import random

import pytest

from fieldbook.llm import spelling


def near(a, b):
    """True if one edit turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, ratio=10):
    form, n_near = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        n_near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= ratio * n:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, n_near[word], counts.get(form.get(word))))
    return rows


def found(spark, counts, **limits):
    words = [(w,) for w, n in counts.items() for _ in range(n)]
    return {tuple(r) for r in spelling.variants(spark.createDataFrame(words, "word string"), **limits).collect()}


@pytest.mark.parametrize("length", [4, 5, 6, 7, 8, 11])
def test_equals_plain_version(spark, length):
    chance = random.Random(length)
    counts = {}
    for _ in range(60):
        word = "".join(chance.choice("abé") for _ in range(length))
        for _ in range(4):
            counts[word] = chance.choice([2, 2, 3, 30])
            at = chance.randrange(len(word))
            word = word[:at] + chance.choice(["", "a", "bé", "𝄞"]) + word[at + 1 :]
    counts = {w: n for w, n in counts.items() if len(w) >= 4}
    assert found(spark, counts, min_letters=4) == plain_variants(counts)


def test_follows_forms_to_the_last(spark):
    counts = {"letters": 1000, "lettets": 100, "lettats": 10, "lattats": 1, "distant": 5}
    rows = {r[0]: r for r in found(spark, counts, min_count=1)}
    assert {w: r[2] for w, r in rows.items()} == {w: "distant" if w == "distant" else "letters" for w in counts}
    assert rows["lattats"] == ("lattats", "lettats", "letters", 1, 1, 10)
    assert rows == {r[0]: r for r in plain_variants(counts)}


def test_null_empty_and_short_words(spark):
    words = spark.createDataFrame([(None,), ("",), ("short",), ("a" * 5000,), ("a" * 5000,), ("a" * 4999,), ("a" * 4999,)], "word string")
    assert {(len(r["word"]), r["n_near"]) for r in spelling.variants(words).collect()} == {(5000, 1), (4999, 1)}
    assert spelling.variants(words.where("false")).collect() == []
    with pytest.raises(ValueError):
        spelling.variants(words, min_letters=3)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été_OR élan2x"), (2, None), (3, "Étude")], "doc_id int, text string")
    assert [r["word"] for r in spelling.letter_runs(docs).orderBy("doc_id").collect()] == ["Été", "or", "élan", "x", "Étude"]
