"""Skew-resistant lag and cumulative aggregates, for data where one key may hold a third of all rows.

A window over such a key would run in a single task. Instead, a few rows are sampled by hash as
*boundaries*, and the windows run over the slices between consecutive boundaries. Boundaries follow
the data distribution, so slices are similar in size regardless of skew in key or time. Results are
exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from trackside.functions.times import HOUR_S, period_index
from trackside.operators import skew
from trackside.scratch import write_with_metrics

# Slice sizes vary, so use several slices per task to balance the load when rows are wide.
_SLICES_PER_TASK = 4
_MAX_SIZE_BASED_SPLITS = 20_000


class MergeableAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results. Both ignore nulls."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)


def with_overlapping_periods(df: DataFrame, time_col: str, overlap_s: int) -> DataFrame:
    """Add ``period``, a partition key for windows that look at most ``overlap_s`` back or ahead.

    Periods span whole hours. Rows near a boundary are replicated into the adjacent period with
    ``is_copy`` set, so its windows can see them. Drop the copies after applying the windows.
    """
    period_s = HOUR_S * (1 + 20 * overlap_s // HOUR_S)
    bounds = [
        floor((unix_seconds(time_col) + sign * overlap_s) / period_s)
        for sign in (-1, 1)
    ]
    is_copy = col("period") != period_index(time_col, period_s)
    return df.withColumn("period", explode(sequence(*bounds))).withColumn(
        "is_copy", is_copy
    )


class OrderedRows:
    """Rows sorted by ``order`` within each key, ascending with nulls first. Ties are not allowed.

    The input is materialized once and exposed as ``rows``. It is stored as Parquet, so passes that
    need only the key and order columns benefit from column pruning.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> None:
        total_bytes = skew.estimate_total_bytes(df)
        self.rows, metrics = write_with_metrics(df, count=count("*"), size=total_bytes)
        self._keys = list(keys)
        self._size = metrics["size"]
        # Every task receives the boundary list, so grow the slices rather than the list.
        min_slice_rows = metrics["count"] // skew.most_pieces(df.sparkSession)
        self._slice_rows = max(skew.ROWS_PER_TASK, min_slice_rows)
        if (num_tasks := skew.estimate_task_count(self._size)) > 1:
            num_slices = min(_SLICES_PER_TASK * num_tasks, _MAX_SIZE_BASED_SPLITS)
            self._slice_rows = min(self._slice_rows, metrics["count"] // num_slices + 1)
        self._expected_cuts = metrics["count"] // self._slice_rows
        self._place = [*keys, *order]
        self._in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)

    def with_previous(self, columns: Sequence[str]) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ``columns``; null for a key's first row.

        A boundary is the last row of its slice. It is copied into the next slice for ``lag`` to read.
        """
        copy_flags = when(self._is_cut(), lit([False, True])).otherwise(lit([False]))
        return (
            self._sliced()
            .withColumn("_is_copy", explode(copy_flags))
            .withColumn("_slice", col("_slice") + col("_is_copy").cast("int"))
            .transform(self._spread)
            .withColumn("previous", lag(struct(*columns)).over(self._in_slice))
            .filter(~col("_is_copy"))
            .drop("_slice", "_is_copy")
        )

    def with_earlier(self, agg: MergeableAggregate, **values: Column) -> DataFrame:
        """Add a column for each of ``values``: ``agg`` over the key's preceding rows, or null.

        Each slice is aggregated separately, then merged with the totals of the preceding slices.
        """
        prior_rows = self._in_slice.rowsBetween(Window.unboundedPreceding, -1)
        agg_exprs = {name: agg.aggregate(value) for name, value in values.items()}
        sliced = self._sliced()
        running_aggs = {name: agg_exprs[name].over(prior_rows) for name in values}
        partials = self._spread(sliced).withColumns(running_aggs)
        if not self._expected_cuts:
            return partials.drop("_slice")

        slice_key = struct(*self._keys, "_slice").alias("_part")
        slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        prior_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = [
            agg.aggregate(name).over(prior_slices).alias(name) for name in values
        ]
        # Only keys that span a boundary have a second slice, so this has at most one row per boundary.
        prefixes = (
            sliced.groupBy(*self._keys, "_slice")
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .select(slice_key, struct(*prefix_aggs), row_number().over(slice_window))
            .toDF("_part", "_ahead", "_nth")
            .filter("_nth > 1")
        )
        merged = [
            agg.combine(col("_ahead")[name], col(name)).alias(name) for name in values
        ]
        joined = partials.select("*", slice_key).join(
            broadcast(prefixes), "_part", "left"
        )
        return joined.select(*self.rows.columns, *merged)

    def with_number(self, name: str, weight: Column | int = 1) -> DataFrame:
        """Add the column ``name``: 1 plus the sum of ``weight`` over the key's preceding rows.

        With the default weight, this is equivalent to ``row_number`` within each key.
        """
        cumulative = self.with_earlier(SUM, **{name: lit(weight)})
        return cumulative.withColumn(name, coalesce(name, lit(0)) + 1)

    def _spread(self, sliced: DataFrame) -> DataFrame:
        """Distribute the slices across a number of tasks based on the data size."""
        if not self._expected_cuts:
            return sliced
        return skew.spread(sliced, [*self._keys, "_slice"], self._size)

    def _is_cut(self) -> Column:
        return lit(self._expected_cuts > 0) & (
            skew.salt(self._place, self._slice_rows) == 0
        )

    def _sliced(self) -> DataFrame:
        """Add ``_slice``, the number of boundaries before the row, found by binary search."""
        if not self._expected_cuts:
            return self.rows.withColumn("_slice", lit(0))
        sort_key = struct(*self._place)
        boundaries = self.rows.filter(self._is_cut()).agg(
            sort_array(collect_list(sort_key))
        )
        steps = [
            1 << bit for bit in reversed(range((4 * self._expected_cuts).bit_length()))
        ]

        # Loop with F.aggregate: unrolling the steps into chained columns makes planning exponential.
        def count_boundaries_before(row_key: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                is_before = get("_cuts", index + step - 1) < row_key
                return when(is_before, index + step).otherwise(index)

            return F.aggregate(lit(steps), lit(0), advance)

        return (
            self.rows.withColumn("_cuts", boundaries.scalar())
            .withColumn(
                "_slice", transform(array(sort_key), count_boundaries_before)[0]
            )
            .drop("_cuts")
        )
