"""Key-based merges: keep one winning row per key, and versioned upsert tables.

Spark's built-in Parquet tables have no ``MERGE``.  An upsert is therefore
expressed as a DataFrame plan -- union the current table with the new rows
and keep, per key, the row that is greatest under a total order -- and the
result is written as a new version of the table.  Because the winner depends
only on the set of rows, merging batches in any order, or merging the same
batch twice, gives the same table.

:func:`upsert` rewrites the whole table, which suits tables that stay small, such as one
row per device.  :func:`upsert_parts` keeps a large table in parts, for example months, and rewrites
only those that the new rows fall into.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.sources.files import list_subdirectories, path_exists

VERSION_PREFIX = "version="


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Implemented as ``max`` of a struct whose leading fields are the order
    columns, with map-side partial aggregation: each task ships one candidate
    per key, even for hot keys.  Every column is in the struct once.  NULLs in
    the order columns rank lowest.  The output keeps ``df``'s columns.
    """
    leading = [F.col(c).alias(c) if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)]
    named = {c for c in order if isinstance(c, str)}
    rest = [F.col(c).alias(c) for c in df.columns if c not in keys and c not in named]
    merged = df.groupBy(*keys).agg(F.max(F.struct(*leading, *rest)).alias("_best"))
    return merged.select(*[F.col(c if c in keys else f"_best.{c}").alias(c) for c in df.columns])


def version_paths(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """All version folders below ``root`` as ``(number, path)``, oldest first, committed or not."""
    out = []
    for name in list_subdirectories(spark, root):
        if name.startswith(VERSION_PREFIX):
            out.append((int(name[len(VERSION_PREFIX) :]), f"{root.rstrip('/')}/{name}"))
    return sorted(out)


def committed(spark: SparkSession, path: str) -> bool:
    """True when the write of ``path`` finished: Spark leaves ``_SUCCESS`` at job commit."""
    return path_exists(spark, f"{path}/_SUCCESS")


def latest_committed(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    """The newest committed version (numbered below ``below``, if given), or None.

    A folder left by a write that died before committing is skipped, so a
    reader never sees a partial table.  Versions are checked newest first, so
    normally one check suffices.
    """
    for number, path in reversed(version_paths(spark, root)):
        if below is not None and number >= below:
            continue
        if committed(spark, path):
            return number, path
    return None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed version of a versioned table, or an empty table of ``schema``."""
    latest = latest_committed(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1])


def write_version(df: DataFrame, root: str, number: int) -> str:
    """Write ``df`` as version ``number`` of the table at ``root``, replacing a partial earlier attempt."""
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{number:09d}"
    df.write.mode("overwrite").parquet(path)
    return path


def upsert(
    spark: SparkSession, root: str, updates: DataFrame, keys: list[str], order: list[Column | str]
) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``root`` and return the new version.

    Rows whose key exists are replaced when the new row wins under ``order``;
    new keys are inserted.  The new version is written next to the old one, so a
    failed run leaves the previous version intact and readable.
    """
    current = read_latest(spark, root, updates.schema)
    merged = latest_per_key(current.unionByName(updates), keys, order)
    latest = latest_committed(spark, root)
    number = latest[0] + 1 if latest else 1
    path = write_version(merged, root, number)
    return spark.read.schema(updates.schema).parquet(path)


MANIFEST = "part int, path string"


def current_parts(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder that holds each part of the table at ``root`` now."""
    return {r["part"]: r["path"] for r in read_latest(spark, root, MANIFEST).collect()}


def read_parts(spark: SparkSession, root: str, schema, parts: list[int] | None = None) -> DataFrame:
    """The table at ``root`` as last committed, or only some of its ``parts``."""
    current = current_parts(spark, root)
    paths = [path for part, path in sorted(current.items()) if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_parts(spark: SparkSession, root: str, updates: DataFrame, keys: list[str], order: list[Column | str], part: Column) -> DataFrame:
    """Merge ``updates`` into the table at ``root``, which is stored in parts, and return the table.

    ``part`` is a whole number that follows from the keys, such as the month of a date; there may be some
    thousands of parts.  Parts without updates keep their files.  The others are written to a new folder,
    and then a new list of current folders replaces the old one: until it is complete, readers see the table
    as it was, also after a write that died half-way.  Replaced folders are left for whoever
    owns the table to remove once nobody reads them.
    """
    marked = updates.withColumn("_part", part.cast("int"))
    touched = [r[0] for r in marked.select("_part").distinct().collect()]
    if touched:
        rows = read_parts(spark, root, updates.schema, touched).unionByName(updates)
        folder = f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"
        merged = latest_per_key(rows, keys, order).withColumn("_part", part.cast("int"))
        merged.repartitionByRange("_part", *keys).write.partitionBy("_part").parquet(folder)
        current = current_parts(spark, root) | {p: f"{folder}/_part={p}" for p in touched}
        latest = latest_committed(spark, root)
        write_version(spark.createDataFrame(sorted(current.items()), MANIFEST).coalesce(1), root, latest[0] + 1 if latest else 1)
    return read_parts(spark, root, updates.schema)
