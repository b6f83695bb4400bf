"""Count the events in a time range, and those below a threshold, without a range join.

Time is divided into nested buckets: one microsecond, ten seconds, a hundred seconds, and so on. A
range decomposes into a few dozen buckets, regardless of its event count. Each query is sorted with
the events in those buckets, and a running sum gives the number below its threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
)

from trackside.functions.times import MICROS_PER_S

_FAN_OUT = 10


def count_events_in_range(
    queries: DataFrame, events: DataFrame, keys: Sequence[str], from_s: int, to_s: int
) -> DataFrame:
    """For each distinct query, count its key's ``events`` from ``from_s`` to ``to_s`` after it.

    Both inputs need the ``keys``, a timestamp ``at`` and a ``value``, all non-null. ``below``
    counts the matching events whose value is less than the query's. Both range bounds are
    inclusive, and queries with no matching events are omitted.
    """
    at_us = unix_micros("at")
    lower = at_us + from_s * MICROS_PER_S
    upper = at_us + to_s * MICROS_PER_S
    levels = _explode_levels((to_s - from_s) * MICROS_PER_S)
    bucket_key = [*keys, "width", "start"]

    def floor_to(timestamp_us: Column, width_col: str) -> Column:
        return timestamp_us - pmod(timestamp_us, col(width_col))

    def is_covered(start_col: str, width_col: str) -> Column:
        return (col(start_col) >= lower) & (
            col(start_col) <= upper - col(width_col) + 1
        )

    event_counts = (
        events.select(*keys, "at", "value", levels)
        .withColumn("start", floor_to(at_us, "width"))
        .groupBy(*bucket_key, "outer_width", "value")
        .agg(count("*").alias("weight"))
    )
    buckets = event_counts.select(
        *bucket_key, floor_to(col("start"), "outer_width").alias("outer")
    ).distinct()
    # Only the parent buckets at the two ends of a range can be partially covered.
    edge_buckets = array_distinct(
        array(floor_to(lower, "outer_width"), floor_to(upper, "outer_width"))
    )
    query_buckets = (
        queries.select(*keys, "at", "value")
        .distinct()
        .select("*", levels)
        .withColumn("outer", explode(edge_buckets))
        .filter(~is_covered("outer", "outer_width"))
        .join(buckets, [*keys, "width", "outer"])
        .filter(is_covered("start", "width"))
        .select(*bucket_key, "at", "value", lit(0).alias("weight"))
    )
    running_window = Window.partitionBy(*bucket_key).orderBy("value", "weight")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        query_buckets.unionByName(
            event_counts.drop("outer_width"), allowMissingColumns=True
        )
        .withColumn("below", F.sum("weight").over(running_window))
        .withColumn("events", F.sum("weight").over(full_window))
        .filter(col("weight") == 0)
        .groupBy(*keys, "at", "value")
        .agg(F.sum("events").alias("events"), F.sum("below").alias("below"))
    )


def _explode_levels(span_us: int) -> Column:
    """Generate each bucket ``width`` and its parent's ``outer_width``. The last exceeds ``span_us``."""
    widths = [1, _FAN_OUT * MICROS_PER_S]
    while widths[-1] <= span_us:
        widths.append(_FAN_OUT * widths[-1])
    pairs = [
        struct(*[lit(width).cast("long") for width in pair])
        for pair in pairwise(widths)
    ]
    return inline(array(*pairs)).alias("width", "outer_width")
