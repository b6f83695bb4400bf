"""Headway and missed connection reports for trains at the same station.

These reports describe pairs of trains but avoid a self-join, whose output would grow quadratically
with traffic at a hub. They are computed over sorted events instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from trackside.functions.times import (
    HOUR_S,
    plus_seconds,
    seconds_between,
    utc_date,
    within_seconds,
)
from trackside.operators.ordering import OrderedRows
from trackside.operators.range_counts import count_events_in_range
from trackside.operators.stops import EVENT_KEY, final_departures, stop_events
from trackside.schemas import ARRIVAL
from trackside.scratch import materialize


def headways(history: DataFrame, max_gap_s: int = HOUR_S) -> DataFrame:
    """Compute the planned and actual gap to the previous departure for the same destination."""
    departures = (
        final_departures(history, "delaydep", "iddep")
        .dropna(subset=["delaydep", "iddep"])
        .withColumn("left_at", plus_seconds("timedep", col("delaydep")))
        .drop("delaydep")
    )
    sort_cols = ["left_at", "timedep", "vehicle"]
    actual_gap = seconds_between("previous.left_at", "left_at")
    planned_gap = seconds_between("previous.timedep", "timedep")
    return (
        OrderedRows(departures, ["id", "iddep"], sort_cols)
        .with_previous(sort_cols)
        .filter(within_seconds("previous.left_at", "left_at", max_gap_s))
        .select(
            "id",
            "vehicle",
            "timedep",
            "iddep",
            col("previous.vehicle").alias("previous_vehicle"),
            actual_gap.alias("actual_gap_s"),
            planned_gap.alias("planned_gap_s"),
            (2 * actual_gap < planned_gap).alias("bunched"),
            (planned_gap < 0).alias("overtaken"),
        )
    )


def missed_connections(
    history: DataFrame, min_transfer_s: int = 180, max_wait_s: int = 900
) -> DataFrame:
    """Count planned connections and those missed due to delays, per station and day.

    A connection is another train's departure, scheduled ``min_transfer_s`` to ``max_wait_s`` after
    an arrival. It is missed if the actual departure was less than ``min_transfer_s`` after the
    actual arrival.
    """
    events = materialize(stop_events(history).select(*EVENT_KEY, "actual_at").dropna())
    is_arrival = col("direction") == ARRIVAL
    transfer_adjusted_at = plus_seconds(
        "actual_at", when(is_arrival, min_transfer_s).otherwise(0)
    )
    timed_events = events.withColumns(
        {"at": col("listed_at"), "value": transfer_adjusted_at}
    )
    arrivals = timed_events.filter(is_arrival)
    departures = timed_events.filter(~is_arrival)
    all_counts = count_events_in_range(
        arrivals, departures, ["id"], min_transfer_s, max_wait_s
    )
    same_train_counts = count_events_in_range(
        arrivals, departures, ["id", "vehicle"], min_transfer_s, max_wait_s
    )
    same_train_counts = same_train_counts.withColumnsRenamed(
        {"events": "own_events", "below": "own_below"}
    )

    join_keys = ["id", "at", "value"]
    connections = col("events") - zeroifnull("own_events")
    missed = col("below") - zeroifnull("own_below")
    return (
        arrivals.join(same_train_counts, [*join_keys, "vehicle"], "left")
        .groupBy(*join_keys, "own_events", "own_below")
        .agg(count("*").alias("arrivals"))
        .join(all_counts, join_keys)
        .groupBy(utc_date("at").alias("service_date"), "id")
        .agg(
            F.sum(connections * col("arrivals")).alias("connections"),
            F.sum(missed * col("arrivals")).alias("missed"),
            F.sum(when(missed > 0, col("arrivals")).otherwise(0)).alias("arrivals_hit"),
        )
        .filter(col("connections") > 0)
        .withColumn("missed_rate", col("missed") / col("connections"))
    )
