"""The jobs on the stored tables against plain Python versions of what they return."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldbook.llm import jobs
from fieldbook.session import read_table
from tests.compare import data_dir

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def rows(spark, folder, table, *columns):
    return [tuple(r) for r in read_table(spark, folder, table).select(*columns).collect()]


def same(df, expected):
    assert Counter(tuple(r) for r in df.collect()) == Counter(expected)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_page_archives(spark, folder):
    pages = [(i, (h or "").encode()) for i, h in rows(spark, folder, "pages", "page_id", "html")]
    first = {}
    for i, payload in pages:
        if i is not None:
            first[payload] = min(i, first.get(payload, i))
    expected = []
    for i, payload in pages:
        refers = first.get(payload) if first.get(payload) != i else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((i, len(payload), digest, "response" if refers is None else "revisit", refers))
    same(jobs.run_page_archives(spark, folder), expected)


def test_repeated_text(spark, folder):
    docs = [(i, (t or "").encode()) for i, t in rows(spark, folder, "documents", "doc_id", "text")]
    first = {}
    for i, text in sorted(docs):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    expected = []
    for i, text in docs:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected.append((i, len(text), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept)))
    same(jobs.run_repeated_text(spark, folder), expected)


def test_common_lines(spark, folder):
    docs = [(i, (t or "").split("\n")) for i, t in rows(spark, folder, "documents", "doc_id", "text")]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    held = Counter(k for _, lines in docs for k in {key(line) for line in lines})
    expected = []
    for i, lines in docs:
        kept = [line for line in lines if not key(line) or held[key(line)] < 10]
        expected.append((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode())))
    same(jobs.run_common_lines(spark, folder), expected)


def test_benchmark_hits(spark, folder):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    windows = defaultdict(set)
    for item, text in rows(spark, folder, "benchmark", "item_id", "text"):
        words = split(text)
        n = min(13, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[at : at + n])].add(item)
    expected = []
    for i, text in rows(spark, folder, "documents", "doc_id", "text"):
        words, hit, items = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                found = windows.get(tuple(words[at : at + n]))
                if found:
                    hit.update(range(at, at + n))
                    items |= found - {None}
        names = ",".join(sorted(map(str, items)))
        expected.append((i, len(words), len(hit), len(items), sha256(names.encode()), 0 < len(hit) and 20 * len(hit) >= len(words)))
    same(jobs.run_benchmark_hits(spark, folder), expected)


def test_vector_matches(spark, folder):
    found = []
    for i, vector in rows(spark, folder, "embeddings", "vec_id", "embedding"):
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            found.append((i, np.floor(256 * np.array(vector, dtype=float)).astype(int)))
    expected = []
    for query, q in {i: v for i, v in sorted(found, key=lambda r: (r[0], r[1].tolist()), reverse=True)}.items():
        if query % 50 == 0:
            scores = sorted((-int(q[: len(v)] @ v[: len(q)]), i) for i, v in found if i != query)
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    same(jobs.run_vector_matches(spark, folder), expected)


def test_url_verdicts(spark, folder):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    verdicts = {r["page_id"]: r for r in jobs.run_url_verdicts(spark, folder).collect()}
    for page, url in rows(spark, folder, "pages", "page_id", "url"):
        found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].translate(UPPER), found[2]) if found else ("", "")
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        rule = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        got = verdicts[page]
        assert (got["host"], got["path"], got["rule"]) == (host, path, rule and rule[0] + rule[1])
        assert got["verdict"] == rule[2] if rule else got["verdict"] in ("allow", "block")


def test_packing(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    expected = Counter()
    for i, text in rows(spark, folder, "documents", "doc_id", "text"):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected[i, len(ids), zlib.crc32(ids.tobytes())] += 1
    from fieldbook.llm import packing

    pieces = packing.pack(read_table(spark, folder, "documents"), jobs.tokenizer_file()).orderBy("doc_id", "start").collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        assert len(p["ids"]) == 4 * p["length"]
    if len(by_doc) == sum(expected.values()):
        assert Counter((i, p[0]["doc_tokens"], zlib.crc32(b"".join(x["ids"] for x in p))) for i, p in by_doc.items()) == expected
        assert all(x["start"] + x["length"] == y["start"] for p in by_doc.values() for x, y in zip(p, p[1:]))
    padding = 0
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(o + n == after for (o, n), (after, _) in zip(parts, parts[1:]))
        size = sum(n for _, n in parts)
        assert size <= 1024
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding <= 0.02 * sum(n * k for (_, n, _), k in expected.items())
    crcs = {(r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in jobs.run_packing(spark, folder).collect()}
    assert crcs == {(p["doc_id"], p["start"], p["length"], zlib.crc32(p["ids"])) for p in pieces}


def test_near_duplicates(spark, folder):
    sets, texts = {}, rows(spark, folder, "documents", "doc_id", "text")
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets.setdefault(i, []).append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    group = {i: i for i in sets}

    def top(i):
        return i if group[i] == i else top(group[i])

    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and any(a and 100 * len(a & b) >= 85 * len(a | b) for a in sets[i] for b in sets[j]):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    got = jobs.run_near_duplicates(spark, folder).collect()
    if all(len(s) == 1 for s in sets.values()):
        assert {tuple(r) for r in got} == {(i, len(s[0]), top(i), top(i) == i) for i, s in sets.items()}
    assert len(got) == len(texts)


def test_quality_scores(spark):
    folder = data_dir("sf0.1")
    labels = dict(rows(spark, folder, "labels", "doc_id", "quality"))
    got = jobs.run_quality_scores(spark, folder).collect()
    assert len(got) == read_table(spark, folder, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and r["predicted"] == (r["score"] >= 0.5) for r in got)
    judged = [(r["score"], labels[r["doc_id"]]) for r in got if r["held_out"] and r["doc_id"] in labels]
    good, bad = ([s for s, q in judged if q == wanted] for wanted in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([s >= 0.5 for s in good]) > 0.98 and np.mean([s < 0.5 for s in bad]) > 0.8


def test_pseudonyms(spark, folder):
    before, after = (dict(f) for f in (rows(spark, folder, "documents", "doc_id", "text"), jobs.run_pseudonyms(spark, folder).select("doc_id", "text").collect()))
    found = 0
    shape = lambda text: re.sub(r"[0-9]+(\.[0-9]+){3}", "address", text or "")
    for i, text in before.items():
        assert len(shape(after[i])) == len(shape(text))
        for value in re.findall(r"\S+@\S+\.com|\d{1,3}(?:\.\d{1,3}){3}|\(\d{3}\) \d{3}-\d{4}", text or ""):
            found += 1
            assert value not in after[i]
    assert found
