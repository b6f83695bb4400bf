"""Reports on platform occupancy and conflicts.

Overlaps are computed with a sweep line, using running counts of interval starts and ends. This
avoids a pairwise self-join, however many trains are reported at a platform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lead,
    least,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from trackside.functions.labels import normalize_platform, is_assigned_platform
from trackside.functions.times import (
    HOUR_S,
    period_index,
    plus_seconds,
    seconds_between,
)
from trackside.operators.ordering import SUM, OrderedRows
from trackside.operators.stops import complete_calls

_PLATFORM_KEY = ("id", "platform")


def platform_stays(history: DataFrame) -> DataFrame:
    """Return occupancy intervals for calls at a known platform that actually last 1 s to 1 hour.

    Intervals are half-open: ``occupied_from`` is inclusive and ``occupied_to`` is exclusive.
    """
    return (
        complete_calls(history, "platform")
        .withColumn("occupied_from", plus_seconds("timearr", col("delayarr")))
        .withColumn("occupied_to", plus_seconds("timedep", col("delaydep")))
        .filter(seconds_between("occupied_from", "occupied_to").between(1, HOUR_S))
        .filter(is_assigned_platform(col("platform")))
        .select("id", "vehicle", "timearr", "platform", "occupied_from", "occupied_to")
    )


def _to_occupancy_events(stays: DataFrame) -> DataFrame:
    """Unpivot each stay into start and end events, with timestamp ``at`` and a ``begins`` flag."""
    stack_expr = "stack(2, occupied_from, true, occupied_to, false) AS (at, begins)"
    return stays.selectExpr("*", stack_expr)


def platform_conflicts(history: DataFrame) -> DataFrame:
    """Find calls that overlap others on the same platform and count their conflicts.

    A call overlaps those that start before it ends, excluding those that have ended by its start.
    On timestamp ties, end events sort before start events, so adjacent intervals don't overlap.
    """
    stays = platform_stays(history)
    is_start = col("begins")
    overlap_count = F.sum(when(is_start, -col("ended")).otherwise(col("begun")))
    return (
        OrderedRows(
            _to_occupancy_events(stays),
            _PLATFORM_KEY,
            ["at", "begins", "vehicle", "timearr"],
        )
        .with_earlier(SUM, begun=is_start.cast("int"), ended=(~is_start).cast("int"))
        .groupBy(*stays.columns)
        .agg((overlap_count - 1).alias("conflicts"))
        .filter("conflicts > 0")
    )


def platform_occupancy(history: DataFrame) -> DataFrame:
    """Compute occupied seconds, stay count and peak concurrency per platform and hour.

    A stay counts in every hour it overlaps. Platform labels are normalized before grouping.
    Events are pre-aggregated by timestamp, so each window partition has at most one row per second.
    """

    def hour_boundary(offset: int) -> Column:
        return timestamp_seconds((col("hour") + offset) * HOUR_S)

    inclusive_end = timestamp_micros(unix_micros("occupied_to") - 1)
    hours = sequence(
        period_index("occupied_from", HOUR_S), period_index(inclusive_end, HOUR_S)
    )
    clipped_stays = (
        platform_stays(history)
        .withColumn("hour", explode(hours))
        .select(
            "id",
            normalize_platform(col("platform")).alias("platform"),
            hour_boundary(0).alias("hour_start"),
            greatest("occupied_from", hour_boundary(0)).alias("occupied_from"),
            least("occupied_to", hour_boundary(1)).alias("occupied_to"),
        )
    )
    keys = [*_PLATFORM_KEY, "hour_start"]
    running_window = Window.partitionBy(*keys).orderBy("at")
    return (
        _to_occupancy_events(clipped_stays)
        .groupBy(*keys, "at")
        .agg(count_if("begins").alias("begin"), count_if(~col("begins")).alias("end"))
        .withColumn("present", F.sum(col("begin") - col("end")).over(running_window))
        .withColumn("lasts_s", seconds_between("at", lead("at").over(running_window)))
        .groupBy(*keys)
        .agg(
            F.sum(when(col("present") > 0, col("lasts_s"))).alias("occupied_s"),
            F.sum("begin").alias("stays"),
            F.max("present").alias("most_at_once"),
        )
    )
