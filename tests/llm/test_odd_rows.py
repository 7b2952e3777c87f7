"""Operators on small made-up tables: damaged archives, NULLs, empty and long texts, repeated rows, clashing columns, no rows."""

import datetime as dt
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from fieldbook.llm import decontamination, line_runs, near_duplicates, packing, pseudonyms, quality, repeated_text, vector_search, warc
from fieldbook.llm.jobs import tokenizer_file

LONG = "many words that never end " * 20_000
TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, LONG), (5, "same text here as there"), (5, "same text here as there"), (None, "no id"), (6, "SAME text here as there")]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that results use too."""
    schema = "doc_id long, text string, score string, n_words string, kept string, label string, shard string, bands string, chunk string"
    return spark.createDataFrame([(*r, *["x"] * 7) for r in TEXTS], schema)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("q1", "Text here"), ("q2", None), (None, "never end many words"), ("q1", "text HERE")], "item_id string, text string")


def labels(spark):
    return spark.createDataFrame([(4, 1), (5, 0), (None, 1), (2, None), (99, 1)], "doc_id long, quality int")


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=str)


def operators(spark, docs, benchmark):
    weights = quality.train(docs, labels(spark))
    runs = line_runs.LineRuns(spark)
    runs.add(docs)
    return {
        "quality scores": quality.quality_scores(docs, weights),
        "lines": runs.strip(docs),
        "passages": repeated_text.remove_repeats(docs),
        "groups": near_duplicates.near_duplicate_groups(docs),
        "hits": decontamination.benchmark_hits(docs, benchmark),
        "cut": decontamination.cut_passages(docs, benchmark),
        "pseudonyms": pseudonyms.with_pseudonyms(docs, b"key"),
    }


def test_every_row_has_a_result(spark, docs, benchmark):
    for name, df in operators(spark, docs, benchmark).items():
        assert ids(df) == ids(docs), name


def test_empty_tables(spark, docs, benchmark):
    for name, df in operators(spark, docs.limit(0), benchmark.limit(0)).items():
        assert df.collect() == [], name
    assert packing.pack(docs.limit(0), tokenizer_file()).collect() == []


def test_filters_keep_columns(spark, docs, benchmark):
    kept = [
        quality.good_documents(docs, quality.train(docs, labels(spark))),
        line_runs.without_common_lines(docs, 2),
        near_duplicates.without_near_duplicates(docs),
        decontamination.without_contaminated(docs, benchmark),
    ]
    assert all(df.columns == docs.columns for df in kept)
    texts = [r["text"] for r in kept[1].where("doc_id in (5, 6)").collect()]
    assert texts == ["", "", ""]
    assert ids(kept[2]) == ids(docs.where("doc_id is null or doc_id != 6"))
    assert ids(kept[3]) == ids(docs.where("doc_id is null or doc_id < 4"))


def test_pipeline_drops_copies_that_agree_to_four_fifths(spark):
    """The second text shares 87 of 105 shingles with the first, the third 85 of 107."""
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[: 100 - n] + [f"own{n}x{i}" for i in range(n)]) for n in (0, 9, 11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert ids(corpus_pipeline.distinct_documents(spark, docs, "")) == [0, 2]
    assert ids(near_duplicates.without_near_duplicates(docs)) == [0, 1, 2]


def test_spans_of_passages(spark, docs, benchmark):
    hit = decontamination.benchmark_hits(docs, benchmark).where("doc_id = 6").first()
    assert (hit["n_words"], hit["n_hit"], hit["items"], [tuple(s) for s in hit["spans"]]) == (5, 2, ["q1"], [(5, 14)])
    assert decontamination.cut_passages(docs, benchmark).where("doc_id = 6").first()["text"] == "SAME  as there"
    parts = decontamination.benchmark_hits(docs, benchmark, part_bytes=10)
    assert sorted(map(str, parts.collect())) == sorted(map(str, decontamination.benchmark_hits(docs, benchmark).collect()))


def test_line_counts_do_not_depend_on_batches(spark):
    rows = [(i, f"common\nline {i % 7}\nown {i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = line_runs.LineRuns(spark, fanout=2)
    for i in range(5):
        runs.add(docs.where(f"doc_id >= {6 * i} and doc_id < {6 * i + 6}"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    kept = {r["doc_id"]: r["kept_lines"] for r in runs.strip(docs, 5).collect()}
    assert kept == {i: ([f"line {i % 7}"] if i % 7 > 1 else []) + [f"own {i}"] for i in range(30)}


def test_damaged_archives_lose_only_the_damaged_records(spark, tmp_path):
    """The damage is made on purpose: a flipped byte, a cut member, noise, and a wrong length."""
    plain = [warc.page_record(i, f"http://a/{i}", b"payload %d " % i * 50, None) for i in range(8)]
    packed = [warc.gzip_member(r) for r in plain]
    broken = bytearray(packed[1])
    broken[len(broken) // 2] ^= 0xFF
    wrong = plain[5].replace(b"Content-Length: ", b"Content-Length: 9", 1)
    parts = [packed[0], bytes(broken), packed[2], packed[3][:-30], b"noise \x1f\x8b\x08 noise", plain[4], wrong, plain[6], packed[7]]
    data = b"".join(parts)
    (tmp_path / "a.warc").write_bytes(data)
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("position").collect()
    good = [r for r in rows if r["problem"] is None]
    assert [r["record_id"] for r in good] == [f"<urn:page:{i}>" for i in (0, 2, 4, 6, 7)]
    assert [bytes(r["payload"]) for r in good] == [b"payload %d " % i * 50 for i in (0, 2, 4, 6, 7)]
    assert b"".join(data[r["position"] : r["position"] + r["length"]] for r in rows) == data
    assert [r["length"] for r in rows if r["problem"]] == [len(parts[1]), len(parts[3]) + len(parts[4]), len(parts[6])]


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(2, "u", "ab"), (1, None, "ab"), (3, "u", "abcd"), (4, "u\r\nv", "abcd"), (5, "u", None)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), least_bytes=3)
    rows = {r["record_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    name = "<urn:page:{}>".format
    assert rows == {name(i): ("response", None, n) for i, n in ((1, 2), (2, 2), (3, 4), (5, 0))} | {name(4): ("revisit", name(3), 4)}


def test_search_with_ties_blocks_and_unequal_lengths(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 15)
    rows = [(i, [i % 3, 1]) for i in range(40)] + [(40, [5]), (41, None), (None, [1, 1]), (42, []), (43, [0, 0, 7])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    usable = [(i, v) for i, v in rows if i is not None and v is not None]
    expected = set()
    for q, x in usable:
        best = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in usable if i != q)[:3]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_matches(vectors, vectors, 3, block_queries=10).collect()} == expected
    assert vector_search.top_matches(vectors.limit(0), vectors, 3).collect() == []


def test_pseudonyms_keep_format_and_links():
    """All personal values here are made up."""
    key = b"secret"
    text = "card 4111 1111 1111 1111, born 1980-02-29, call +1 (212) 555-0100 or 10.0.0.1, mail Jo.Doe7@example.com; 1234567890123456 and 2020-13-45 stay"
    fresh = pseudonyms.pseudonymise(text, key)
    assert fresh == pseudonyms.pseudonymise(text, key) != pseudonyms.pseudonymise(text, b"other")
    card, born = fresh[5:24], fresh[31:41]
    number = card.replace(" ", "")
    assert card != text[5:24] and pseudonyms.check_digit(number[:-1]) == number[-1] and card[4] == " "
    assert born != "1980-02-29" and dt.date.fromisoformat(born)
    assert "555-0100" not in fresh and "10.0.0.1," not in fresh and "Jo.Doe7" not in fresh and "@example.com" in fresh
    assert "1234567890123456 and 2020-13-45 stay" in fresh
    assert pseudonyms.pseudonymise("again 4111-1111-1111-1111", key).replace("-", "").endswith(number)


@pytest.mark.parametrize(
    "text",
    ["{} 12/26", "{} 123", "12 {}", "{} 03-05-2024", "{} 10.0.0.1", "2024 12 {} 12 2026", "{} 5500 0000 0000 0004", "{} 212-555-0100"],
)
@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"])
def test_cards_next_to_other_numbers(text, card):
    """The card numbers are made up for the test or well-known trial numbers."""
    alone = pseudonyms.pseudonymise(card, b"secret")
    fresh = pseudonyms.pseudonymise(text.format(card), b"secret")
    assert alone != card and alone in fresh
    assert "5500 0000" not in fresh and "555-0100" not in fresh


@pytest.mark.parametrize(
    "number",
    ["+44 20 7946 0958", "+49 30 12345678", "+14155550123", "+4915112345678", "+33 1 42 68 53 00", "+44 (0)20 7946 0958", "+49 (30) 1234-5678", "+39.02.1234567"],
)
def test_international_phone_numbers(number):
    """The numbers are made up for the test."""
    fresh = pseudonyms.pseudonymise(f"call {number}, or 03.05.2024", b"secret")[5:-15]
    assert fresh != number and fresh[:2] == number[:2] and [c.isdigit() for c in fresh] == [c.isdigit() for c in number]


def test_phone_numbers_stay_linked_across_notations():
    """The numbers are made up for the test."""
    one, other = (pseudonyms.pseudonymise(n, b"secret") for n in ("+14155550123", "+1 (415) 555-0123"))
    assert one[1:] == "".join(c for c in other if c.isdigit())


@pytest.mark.parametrize("date, notation", [("5/3/2024", "%m/%d/%Y"), ("15.3.2024", "%d.%m.%Y"), ("2024-3-5", "%Y-%m-%d")])
def test_dates_with_single_digits(date, notation):
    fresh = pseudonyms.pseudonymise(f"on {date}.", b"secret")[3:-1]
    padded = dt.datetime.strptime(date, notation).strftime(notation)
    found = dt.datetime.strptime(fresh, notation)
    assert fresh != date and found == dt.datetime.strptime(pseudonyms.pseudonymise(padded, b"secret"), notation)
    assert str(found.month) in fresh.replace(".", "/").replace("-", "/").split("/")
    assert pseudonyms.pseudonymise("32.1.2024 and 13/32/2024", b"secret") == "32.1.2024 and 13/32/2024"


def test_rows_of_small_numbers_are_no_cards():
    row = " ".join(str(i) for i in range(10, 99))
    assert pseudonyms.pseudonymise(row, b"secret") == row


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(i, size, b"k", "test") for i in range(size)) == list(range(size))


@pytest.mark.parametrize("at_once", [1, 40, 1000])
def test_repeats_do_not_depend_on_the_turns_of_their_strings(at_once):
    """Five made-up phrases of two strings each: one copy in a later document, one that shares its second string."""
    phrases = [(3, b"abcdefghijk"), (5, b"abcdefghijk"), (4, b"xbcdefghijk"), (1, b"0123456789-"), (1, b"0123456789-")]
    docs, texts = np.array([d for d, _ in phrases]), np.frombuffer(b"".join(t for _, t in phrases), dtype=np.uint8)
    marks = repeated_text.mark_repeats(texts, np.full(5, 2), docs, 10, at_once)
    assert [int(m) & 3 for m in marks] == [0, 3, 2, 0, 0]


@pytest.mark.parametrize("length", [1, 2, 7, 35, 64, 200, 300])
def test_mail_names_of_any_length(length):
    """The names are made up for the test."""
    for name in ("0123456789abcdef" * 20)[:length], "z" * length:
        fresh = pseudonyms.pseudonymise(f"to {name}@example.com, please", b"secret")
        assert len(fresh) == length + 23 and fresh.endswith("@example.com, please")
        assert length < 7 or all(a != b for a, b in ((fresh[3:6], name[:3]), (fresh[length - 1 : length + 3], name[-4:])))


@pytest.mark.parametrize("unit, size", [("letters0and1digits", 4e6), ("1990 ", 4e6), ("a.b-", 4e6), ("12-", 1e6), ("GB29 NWBK ", 1e6), ("4111 1111 1111 1111 ", 4e5)])
def test_long_texts_take_seconds(unit, size):
    """The texts and numbers are made up for the test; a search that grows with the square would take hours."""
    began = time.process_time()
    text = unit * int(size / len(unit))
    assert len(pseudonyms.pseudonymise(text, b"secret")) == len(text)
    assert time.process_time() - began < 90


def test_years_in_a_row_are_no_cards():
    row = " ".join(map(str, range(1900, 2100)))
    assert pseudonyms.pseudonymise(row, b"secret") == row


@pytest.mark.parametrize("number", ["GB29 NWBK 6016 1331 9268 19", "DE89370400440532013000", "LU28 0019 4006 4475 0000"])
def test_bank_accounts_stay_valid(number):
    """The numbers are well-known examples."""
    valid = lambda n: int("".join(str(int(c, 36)) for c in n[4:] + n[:4])) % 97 == 1
    fresh = pseudonyms.pseudonymise(f"pay {number} BANK today", b"secret")
    assert fresh.endswith(" BANK today") and fresh[4:6] == number[:2]
    fresh = fresh[4:-11]
    assert fresh != number and len(fresh) == len(number) and valid(fresh.replace(" ", ""))
    wrong = number[:-1] + str((int(number[-1]) + 1) % 10)
    assert pseudonyms.pseudonymise(wrong, b"secret") == wrong


def test_social_security_numbers():
    """The numbers are made up for the test."""
    fresh = {pseudonyms.pseudonymise(f"{area:03d}-{group:02d}-0001", b"secret") for area in (1, 665, 667, 899) for group in (1, 99)}
    assert len(fresh) == 8 and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}", n) for n in fresh)
    assert not fresh & {"001-01-0001", "899-99-0001"}
    for invalid in ("000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000"):
        assert pseudonyms.pseudonymise(invalid, b"secret") == invalid
