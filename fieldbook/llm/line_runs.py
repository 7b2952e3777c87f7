"""Remove lines that many documents share, with line counts kept in levelled sorted runs.

Each batch of documents adds one run: a table of line hashes, sorted, with the number
of its documents that hold the line.  When a level has ``fanout`` runs, they are
merged into one run of the next level, so that a store of any age has few runs and
each count is rewritten a logarithmic number of times.  Counts are
summed over all runs before any line goes, as a line may reach the limit only with the last
batch; documents are then joined once with the lines that reach it.

A line's key is the line without white space at its ends and with A-Z in lower case;
only its 128-bit hash is kept.  All of this is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = " \t\n\x0b\x0c\r"
LEAST_DOCUMENTS = 10


def lines(text: Column) -> Column:
    """The lines of ``text``; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_keys(text: Column, least_chars: int) -> Column:
    """The hash of each line's key, in the order of the lines; NULL for keys of fewer than ``least_chars`` characters."""

    def key(line: Column) -> Column:
        bare = F.trim(line, F.lit(WHITE))
        return F.when(F.char_length(bare) >= least_chars, F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b")))

    return F.transform(lines(ascii_lower(text)), key)


def document_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row (doc_id, key) for each distinct line of a document."""
    keys = F.array_distinct(F.array_compact(line_keys(F.col("text"), least_chars)))
    return docs.select("doc_id", F.explode(keys).alias("key"))


class LineRuns:
    """The runs of one store, below a folder of its own in the session's shared work folder."""

    def __init__(self, spark: SparkSession, fanout: int = 4, least_chars: int = 1):
        self.spark, self.fanout, self.least_chars = spark, fanout, least_chars
        self.root = scratch_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def write(self, counts: DataFrame, level: int) -> None:
        """Store ``counts`` as a run, sorted by hash, and merge the level when it is full."""
        path = f"{self.root}/level={level}/run={self.written}"
        self.written += 1
        counts.sortWithinPartitions("key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self.write(self.merged(full), level + 1)

    def merged(self, paths: list[str]) -> DataFrame:
        """The summed counts of some runs."""
        runs = reduce(DataFrame.union, [self.spark.read.parquet(p).select("key", "documents") for p in paths])
        return runs.groupBy("key").agg(F.sum("documents").alias("documents")) if len(paths) > 1 else runs

    def add(self, batch: DataFrame) -> None:
        """Count the lines of a new batch of documents; each row is a document."""
        self.write(document_keys(batch, self.least_chars).groupBy("key").agg(F.count("*").alias("documents")), 0)

    def common(self, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
        """The keys that at least ``least_documents`` documents of all batches hold."""
        path = f"{self.root}/common={self.written}"
        self.written += 1
        runs = self.merged([p for level in self.levels for p in level])
        runs.where(F.col("documents") >= least_documents).select("key").write.parquet(path)
        return self.spark.read.parquet(path)

    def strip(self, docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
        """``docs`` with ``kept_lines``: the lines whose keys are not common in the runs.

        Rows, repeated ones too, and all other columns stay as they are.
        """
        found = document_keys(docs, self.least_chars).join(self.common(least_documents), "key", "left_semi")
        per_document = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("key").alias("_common"))
        own = lambda line, key: F.when(~F.coalesce(F.array_contains("_common", key), F.lit(False)), line)
        kept = F.array_compact(F.zip_with(lines(F.col("text")), line_keys(F.col("text"), self.least_chars), own))
        return (
            docs.join(per_document, docs["doc_id"].eqNullSafe(per_document["_doc"]), "left")
            .withColumn("kept_lines", F.when(F.col("_common").isNull(), lines(F.col("text"))).otherwise(kept))
            .drop("_doc", "_common")
        )


def without_common_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The documents without the lines that at least ``least_documents`` of them share; a text may become empty."""
    runs = LineRuns(docs.sparkSession)
    runs.add(docs)
    # The caller's other columns travel in one, so that their names cannot clash with those made here.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    stripped = runs.strip(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others")), least_documents)
    text = F.array_join("kept_lines", "\n").alias("text")
    return stripped.select(*[text if c == "text" else F.col(c) if c == "doc_id" else F.col("others")[c].alias(c) for c in docs.columns])
