"""Many documents from one made-up template, most of them just too different to be linked."""

import random

import numpy as np
import pytest

from fieldbook.llm import near_duplicates
from fieldbook.llm.near_duplicates import near_duplicate_groups


def template_texts(n, words=204, changed=5, choices=200):
    rng = random.Random(2)
    for _ in range(n):
        text = [f"w{i}" for i in range(words)]
        for c in range(changed):
            text[20 + 35 * c] = f"own{c}-{rng.randrange(choices)}"
        yield " ".join(text)


def plain_groups(texts, percent):
    """The smallest number of each text's group, from a comparison of all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    number = {s: i for i, s in enumerate(sorted(set().union(*sets)))}
    held = np.zeros((len(sets), len(number)), dtype=np.float32)
    for row, s in enumerate(sets):
        held[row, [number[x] for x in s]] = 1
    both, size = held @ held.T, held.sum(axis=1)
    links = 100 * both >= percent * (size[:, None] + size - both)
    label = np.arange(len(sets))
    while True:
        nearer = np.where(links, label, len(sets)).min(axis=1)
        if (nearer == label).all():
            return label.tolist()
        label = nearer


@pytest.mark.parametrize("n, small", [(2000, 64), (150, 2)])
def test_template_pages_are_not_all_compared(spark, monkeypatch, n, small):
    compared, similar = [], near_duplicates.similar
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small)
    monkeypatch.setattr(near_duplicates, "similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    texts = list(template_texts(n, choices=n // 10))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(plain_groups(texts, 85)))
    assert sum(compared) < n * n / 2 / 5


def test_rows_are_sifted_by_id_before_they_are_joined(spark):
    rows = spark.range(-20000, 20000).withColumnRenamed("id", "doc_id")
    wanted = rows.where("doc_id % 40 = 0")
    left = {r["doc_id"] for r in near_duplicates.likely_among(rows, wanted).collect()}
    assert {r["doc_id"] for r in wanted.collect()} <= left and len(left) < 5000
    assert near_duplicates.likely_among(rows, wanted.limit(0)).isEmpty()


def test_full_sets_are_stored_for_candidates_only(spark, monkeypatch):
    stored, cut = [], near_duplicates.cut_lineage

    def noting(df, name):
        table = cut(df, name)
        if "shingles" in table.columns:
            stored.append((name, table.count()))
        return table

    monkeypatch.setattr(near_duplicates, "cut_lineage", noting)
    texts = [" ".join(f"w{i}-{k}" for k in range(100)) for i in range(300)]
    texts.append(texts[7] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert got == {i: 7 if i == 300 else i for i in range(301)}
    assert stored and all(n <= 2 for _, n in stored)
