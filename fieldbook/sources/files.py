"""File readers: text lines, CSV, JSON Lines and Parquet on any Hadoop URI.

Readers and writers share :data:`CSV_OPTIONS`, so text written by
:func:`fieldbook.operators.sinks.write` reads back unchanged: the same header
setting on both sides (no first row lost to a header), RFC 4180 quoting for
fields holding commas or quotes, and no trimming of leading or trailing
spaces, which are data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.functions.text import not_blank

# Options applied to every CSV read and write.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# The writer leaves a NULL field bare and quotes an empty string (``""``).  Reading
# with a NULL marker that never occurs in text keeps the two apart: a bare
# empty field is NULL, a quoted one is the empty string.
NULL_MARKER = "\u0000"


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Iterable[str], keep_blank: bool = False) -> DataFrame:
    """One row per text line, column ``value``; empty and blank lines dropped by default.

    Uses the text source rather than CSV, so commas inside a record never cut it
    short.  Plain and compressed files are split across tasks as the codec allows.
    """
    df = spark.read.text(_paths(paths))
    return df if keep_blank else df.where(not_blank(F.col("value")))


def read_csv(
    spark: SparkSession,
    path: str | Iterable[str],
    schema: T.StructType | str | None = None,
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV under a programmatic or DDL schema, or with inferred types when ``schema`` is None.

    Parsing is permissive: a field that does not fit its declared type becomes
    NULL and the row is kept.  ``header`` must match how the files were written.
    Empty strings and NULLs written by :func:`fieldbook.operators.sinks.write`
    read back as they were.  ``multi_line`` allows quoted fields with line
    breaks; it is off by default because it stops Spark from splitting a file
    between tasks.
    """
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", NULL_MARKER)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(_paths(path))


def read_json(spark: SparkSession, path: str | Iterable[str], schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON Lines under ``schema``, or with inferred types when it is None."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(_paths(path))


def read_parquet(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Read Parquet with the schema stored in its footers."""
    return spark.read.parquet(*_paths(path))


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of data files below ``path``, searched recursively.

    Asks the file system for the number of files below the path, less those in hidden
    and metadata entries at its top (``_SUCCESS``, ``_spark_metadata``), so the cost on
    the driver does not grow with the number of files.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hidden = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "[_.]*")) or []
    return fs.getContentSummary(root).getFileCount() - sum(fs.getContentSummary(h.getPath()).getFileCount() for h in hidden)


def list_subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it does not exist).

    A metadata listing through the Hadoop file system of the session; used to
    find the versions of a versioned table.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hadoop_path) if st.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively.  Callers only pass folders they wrote themselves in this run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
