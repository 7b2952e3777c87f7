"""Top-k selections with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps only its own best
    ``k`` rows, so no full sort or shuffle of the table happens.  Give enough
    keys in ``order`` to make it total, or ties are broken arbitrarily.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group of ``group`` by ``order`` (ranks via ``row_number``).

    The ``rank <= k`` filter on a ``row_number`` window lets Spark insert a
    partial group limit before the shuffle, so each task sends at most ``k``
    rows per group and a hot group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
