"""Writers: one function for every sink the jobs use, and multi-target exports.

:func:`write` covers CSV, JSON Lines and Parquet with a save mode, a codec,
optional partition columns and an opt-in single output file.  :func:`export`
fans one table out to several datasets and returns a lazy summary table of
what was written and what reads back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.sources.files import CSV_OPTIONS, count_data_files, read_csv, read_json


def write(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    header: bool = True,
    compression: str | None = None,
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``path`` as ``fmt`` (csv, json or parquet).

    ``mode`` is a Spark save mode; ``errorifexists`` refuses an existing target.
    ``compression`` is a codec name (``none``, ``lz4``, ``snappy``, ``gzip``...).
    ``single_file`` writes exactly one part file: the data is repartitioned to
    one partition *after* all upstream work, so only the final write is serial.
    It is opt-in because it funnels the whole table through one task.
    """
    if single_file:
        df = df.repartition(1)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("header", header)
    if compression is not None:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass(frozen=True)
class Target:
    """One dataset of an export: its format, codec, save mode and file layout."""

    name: str
    fmt: str
    compression: str = "none"
    mode: str = "overwrite"
    single_file: bool = False
    header: bool = True


def read_back(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None, header: bool = True) -> DataFrame:
    """Read a dataset written by :func:`write` with the same header setting."""
    if fmt == "csv":
        return read_csv(spark, path, schema, header=header)
    if fmt == "json":
        return read_json(spark, path, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def export(df: DataFrame, base: str, targets: list[Target], schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` once per target below ``base`` and summarise the outputs.

    When a Parquet target is present it is written first and the other targets
    are written from it, so the (possibly expensive) upstream plan runs once and
    later writes read a columnar copy.  A single-file target is written by the task
    that reads this copy, which is smaller than the same rows in a shuffle.
    Returns a lazy table with one row per
    target: ``target, format, compression, part_files, row_count``; row counts
    come from reading each dataset back.
    """
    spark = df.sparkSession
    schema = schema or df.schema
    ordered = sorted(targets, key=lambda t: t.fmt != "parquet")
    source = df
    summaries = []
    for target in ordered:
        path = f"{base.rstrip('/')}/{target.name}"
        stored = source is not df
        write(
            source.coalesce(1) if target.single_file and stored else source,
            path,
            target.fmt,
            mode=target.mode,
            header=target.header,
            compression=target.compression,
            single_file=target.single_file and not stored,
        )
        if target.fmt == "parquet" and not stored:
            source = spark.read.parquet(path)
        part_files = count_data_files(spark, path)
        rows = read_back(spark, path, target.fmt, schema, header=target.header)
        summaries.append(
            rows.agg(F.count("*").alias("row_count")).select(
                F.lit(target.name).alias("target"),
                F.lit(target.fmt).alias("format"),
                F.lit(target.compression).alias("compression"),
                F.lit(part_files).cast("bigint").alias("part_files"),
                F.col("row_count").cast("bigint"),
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
