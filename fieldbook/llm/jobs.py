"""Complete jobs over the web-text tables: each takes a session and the folder of the input tables.

A job applies one operator of this package to its whole table and returns a result
that is small enough to compare and store: ids, counts and digests.  The operators
themselves return texts, spans and files.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm import context_tree, decontamination, line_runs, near_duplicates, packing, pseudonyms, quality, repeated_text
from fieldbook.llm import url_filter, vector_search, warc
from fieldbook.session import read_table, scratch_path

#: Byte-level vocabulary in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]

#: Batches in which the line counts of a stored table are gathered.
LINE_BATCHES = 4


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and describe the record of each page."""
    path = scratch_path(spark, "page-archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(.*)>", 1).try_cast("bigint")
    return (
        warc.read_archives(spark, path, payloads=False)
        .where("problem is null")
        .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    )


def run_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove what earlier documents hold, 50 bytes or more at a time, from every document."""
    found = repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out third."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    weights = quality.train(docs, labels.where(~quality.held_out("doc_id")))
    return quality.quality_scores(docs, weights).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def run_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten documents or more share; their counts arrive in batches of the table's files."""
    docs = read_table(spark, tables_dir, "documents")
    files = sorted(docs.inputFiles())
    runs = line_runs.LineRuns(spark)
    for i in range(min(LINE_BATCHES, len(files))):
        runs.add(spark.read.schema(docs.schema).parquet(*files[i::LINE_BATCHES]))
    n_lines = F.size(line_runs.lines(F.col("text"))).cast("bigint")
    return runs.strip(docs).select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept_lines")).alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n").cast("binary"), 256).alias("kept_sha256"),
    )


def run_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document are passages of the benchmark, and of which items."""
    found = decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def run_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by whole-number inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.whole_numbers(F.col("embedding"), 256).alias("vector")
    )
    return vector_search.top_matches(vectors, vectors.where("id % 50 = 0"), 5)


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the url rules and, where none fits, by its host's links."""
    return url_filter.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def run_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced.

    The key comes from the setting ``spark.fieldbook.pseudonymKey``.  Without it each call draws
    a random one, so that its pseudonyms are linked with each other but not with those of other calls.
    """
    key = spark.conf.get("spark.fieldbook.pseudonymKey", None)
    return pseudonyms.with_pseudonyms(read_table(spark, tables_dir, "documents"), key.encode() if key else secrets.token_bytes(32))


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a byte model and by single words; a seventh of the documents teaches neither."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = context_tree.text_scores(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
