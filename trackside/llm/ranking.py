"""Distributed prefix sums over a small number of very large groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from trackside.llm.corpus import temp_column_name
from trackside.llm.workspace import saved


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | int = 1,
    materialize: Callable[[DataFrame], DataFrame] = saved,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows in each group.

    With the default weight, this is a zero-based rank. Rows are range-partitioned so that a large
    group is spread across tasks. Partition totals are broadcast (one row per partition plus one per
    group), so group keys must be low-cardinality and non-null. ``df`` is read twice and should be
    materialized. ``order_by`` must have no ties.
    """
    partition_col = temp_column_name()
    total_col = temp_column_name()
    offset_col = temp_column_name()
    weight = lit(weight).cast("long")
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            partition_col, spark_partition_id()
        )
    )
    window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = partitioned.groupBy(*group_by, partition_col).agg(
        F.sum(weight).alias(total_col)
    )
    partition_offset = F.sum(total_col).over(
        window.partitionBy(*group_by).orderBy(partition_col)
    ) - col(total_col)
    local_offset = (
        F.sum(weight).over(
            window.partitionBy(*group_by, partition_col).orderBy(*order_by)
        )
        - weight
    )
    offsets = broadcast(
        totals.select(*group_by, partition_col, partition_offset.alias(offset_col))
    )
    joined = partitioned.join(offsets, [*group_by, partition_col])
    return joined.withColumn(output_col, col(offset_col) + local_offset).drop(
        partition_col, offset_col
    )
