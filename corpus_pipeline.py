"""From raw documents to packed training sequences.

The stages run in order, each on all documents that the one before it kept; their
results are stored as Parquet in the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.llm import decontamination, line_runs, near_duplicates, packing, quality
from fieldbook.llm.jobs import tokenizer_file
from fieldbook.session import cut_lineage, read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").where(~quality.held_out("doc_id"))
    return quality.good_documents(docs, quality.train(docs, labels))


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that ten documents or more share."""
    return line_runs.without_common_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose shingles agree to 80 % or more."""
    return near_duplicates.without_near_duplicates(docs, percent=80, bands=44)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of token ids; one row per piece."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", good_quality),
    ("line_dedup", own_lines),
    ("near_dedup", distinct_documents),
    ("decontamination", clean_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the stored sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
