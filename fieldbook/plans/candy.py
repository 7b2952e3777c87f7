"""Candy tallies: totals per state and colour.

``State`` and ``Color`` are exact text in the historical totals (``'Blue '``
and ``'Blue'`` are different groups); :func:`color_share` is the cleaned view
that ignores case and surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.text import clean_key
from fieldbook.session import cut_lineage, read_table
from fieldbook.sources.files import read_csv


def read_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the tallies from CSV with a header and inferred types."""
    return read_csv(spark, path, None, header=True)


def counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``candy_counts`` table."""
    return read_table(spark, tables_dir, "candy_counts")


def totals(df: DataFrame) -> DataFrame:
    """Sum of ``Count`` per (State, Color), largest first; NULL keys form groups."""
    return df.groupBy("State", "Color").agg(F.sum("Count").alias("Total")).orderBy(F.desc("Total"))


def state_totals(df: DataFrame, state: str = "CA") -> DataFrame:
    """:func:`totals` for one state, matched exactly."""
    return totals(df.where(F.col("State") == state))


def totals_with_group_count(df: DataFrame) -> tuple[DataFrame, int]:
    """:func:`totals` materialised once in the shared work root, and its number of groups.

    The count is printed where the job runs; the returned table reads
    the stored totals, so the aggregation is not run a second time.
    """
    result = cut_lineage(totals(df), "candy_totals").orderBy(F.desc("Total"))
    groups = result.count()
    print(f"candy totals: {groups} (State, Color) groups")
    return result, groups


def color_share(df: DataFrame) -> DataFrame:
    """Each cleaned colour's total and its share of all counted candies.

    Rows with a NULL colour or count are left out; shares are NULL if all counts are 0.  The grand total is a scalar
    subquery over the (tiny) per-colour totals, so no row is funnelled through
    a single task.
    """
    kept = df.where(F.col("Color").isNotNull() & F.col("Count").isNotNull())
    per_color = kept.groupBy(clean_key(F.col("Color")).alias("color")).agg(F.sum("Count").alias("total"))
    grand = per_color.select(F.sum("total")).scalar()
    return per_color.withColumn("share", F.try_divide(F.col("total"), grand))


def run_color_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned colour's total and share."""
    return color_share(counts_table(spark, tables_dir))
