"""The whole pipeline on small tables made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["kept_lines", "_common", "_doc", "_gone", "key", "others", "score"]


@pytest.fixture
def tables(spark, tmp_path):
    good = [(i, f"document {i} tells of {i * 7} things and of {i * 13} others\nthe same last line in all") for i in range(40)]
    documents = spark.createDataFrame(good + [(40, good[3][1]), (41, None), (42, "")], "doc_id bigint, text string")
    documents = documents.withColumns({c: F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")) for c in CLASHING})
    tables = {
        "documents": documents,
        "labels": spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("a", "document 5 tells of 35 things and of 65 others")], "item_id string, text string"),
    }

    def write(rows=None):
        folder = str(tmp_path / f"rows-{rows}")
        for name, df in tables.items():
            (df if rows is None else df.limit(rows)).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def test_stages_keep_the_callers_columns(spark, tables):
    folder = tables()
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    names = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns, name
        rows = docs.collect()
        assert all(row[c] == f"{c} of {row['doc_id']}" for row in rows for c in CLASHING), name
        names[name] = {row["doc_id"] for row in rows}
    assert 40 not in names["near_dedup"] and {3, 5} <= names["near_dedup"]
    assert names["near_dedup"] - names["decontamination"] == {5}
    assert not any("same last line" in (row["text"] or "") for row in rows)


def test_runs_from_end_to_end(spark, tables):
    pieces = corpus_pipeline.run(spark, tables()).collect()
    assert {3, 4} <= {p["doc_id"] for p in pieces} and 5 not in {p["doc_id"] for p in pieces}


def test_runs_on_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables(0)).collect() == []
