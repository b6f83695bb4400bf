"""Exact percentiles from value counts.

Rows are counted per distinct value before the shuffle, so the cost of sorting a group depends on
its number of distinct values rather than its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each combination of ``keys``, ``value_col`` and ``also_by``.

    Group the result by ``keys`` and use the aggregates below. Null values are counted in ``n``
    but excluded from ranking.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("n")))
    return (
        df.groupBy(*keys, value_col, *also_by)
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "_up_to": non_null_count.over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_of": non_null_count.over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the value at rank ``ceil(percent * n / 100)`` among the group's ``n`` sorted values."""
    return F.min(when(col("_up_to") * 100 >= col("_of") * percent, col(value_col)))


def count_where(condition: Column) -> Column:
    """Count the group's original rows that satisfy ``condition``."""
    return F.sum(when(condition, col("n")).otherwise(0))


def mean(value_col: str) -> Column:
    """Return the mean over the group's original rows. ``value_col`` must not contain nulls."""
    return F.sum(col(value_col).cast("double") * col("n")) / F.sum("n")
