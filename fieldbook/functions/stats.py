"""Statistical aggregates with the edge cases pinned down."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation of ``x`` and ``y`` as an aggregate.

    Only rows where both values are present count.  NULL for fewer than two
    such rows or when either column has zero variance, instead of failing
    under ANSI mode.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def lower_median(column: str) -> Column:
    """Exact lower median of column ``column``: the value at rank ceil(n/2), ascending.

    ``percentile_disc`` keeps one counter per distinct value, so its memory is
    bounded by the number of distinct values in a group, not by its rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def rank_accuracy(relative_error: float) -> int:
    """The ``percentile_approx`` accuracy that guarantees ``relative_error`` of rank."""
    return max(1, int(round(1.0 / relative_error)))
