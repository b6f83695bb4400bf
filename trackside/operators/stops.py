"""From repeated observations to stop events, and from stop events to hops between stations.

The stored table has a row for every poll that listed a train, so every statistic about trains
starts by reducing it to one row per arrival or departure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, min_by, when

from trackside.functions.times import HOUR_S, plus_seconds, utc_date, within_seconds
from trackside.operators.ordering import OrderedRows
from trackside.schemas import (
    ARRIVAL,
    DEPARTURE,
    DIRECTIONS,
    LATE_THRESHOLD_S,
    SHARED_COLUMNS,
    side_column_mapping,
)

EVENT_KEY = ("id", "vehicle", "direction", "listed_at")
# The order of a train's events. "arrival" sorts before "departure".
EVENT_ORDER = ("listed_at", "direction", "id")
# Train ids are used again. Events further apart than this belong to different journeys.
JOURNEY_GAP_S = 2 * HOUR_S


def is_late(delay: str = "delay_s") -> Column:
    """Whether a delay counts as late."""
    return col(delay) >= LATE_THRESHOLD_S


def sides(history: DataFrame) -> DataFrame:
    """Each stored row twice, with ``direction`` and that side's ``SIDE_FIELDS``."""
    is_arrival = col("direction") == ARRIVAL
    departure = side_column_mapping(DEPARTURE)
    # Choosing column by column lets the scan skip the fields that nobody asks for.
    fields = [
        when(is_arrival, col(name)).otherwise(col(departure[field])).alias(field)
        for field, name in side_column_mapping(ARRIVAL).items()
    ]
    both = history.withColumn("direction", explode(lit(list(DIRECTIONS))))
    return both.select(*SHARED_COLUMNS, "direction", *fields)


def sightings(history: DataFrame) -> DataFrame:
    """The ``sides`` that have a listed time."""
    return sides(history).filter(col("listed_at").isNotNull())


def last_seen(*columns: str) -> list[Column]:
    """Aggregates for the values in a group's latest row, nulls included.

    The table's key rules out ties within a station and train, so all come from the same row.
    """
    return [max_by(name, "timestamp").alias(name) for name in columns]


def stop_events(history: DataFrame) -> DataFrame:
    """One row per arrival and per departure, with its last state and how it got there."""
    return (
        sightings(history)
        .groupBy(*EVENT_KEY)
        .agg(
            count("*").alias("sightings"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            *last_seen("delay_s", "platform", "other_id"),
            min_by("delay_s", "timestamp").alias("first_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
        .withColumn("actual_at", plus_seconds("listed_at", col("delay_s")))
    )


def final_arrivals(history: DataFrame, *columns: str) -> DataFrame:
    """One row per arrival whose last observation has a delay, with ``columns`` of that row.

    Also returns ``id``, ``vehicle``, ``timearr``, ``delayarr`` and the UTC ``service_date``.
    """
    return (
        history.filter(col("timearr").isNotNull())
        .groupBy("id", "vehicle", "timearr")
        .agg(*last_seen("delayarr", *columns))
        .filter(col("delayarr").isNotNull())
        .withColumn("service_date", utc_date("timearr"))
    )


def final_departures(history: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(id, vehicle, timedep)``, with ``columns`` of its last observation."""
    listed = history.filter(col("timedep").isNotNull())
    return listed.groupBy("id", "vehicle", "timedep").agg(*last_seen(*columns))


def complete_calls(history: DataFrame, *columns: str) -> DataFrame:
    """One row per call, from its last observation that has both times and both delays."""
    complete = history.dropna(subset=["timearr", "delayarr", "timedep", "delaydep"])
    return final_arrivals(complete, "timedep", "delaydep", *columns)


def with_previous_event(events: DataFrame) -> DataFrame:
    """Add ``previous``: the same train's preceding event on this journey, or null."""
    linked = OrderedRows(events, ["vehicle"], EVENT_ORDER).with_previous(
        [*EVENT_ORDER, "delay_s"]
    )
    same_journey = within_seconds("previous.listed_at", "listed_at", JOURNEY_GAP_S)
    return linked.withColumn("previous", when(same_journey, col("previous")))


def hops(history: DataFrame) -> DataFrame:
    """One row per departure that is directly followed by an arrival at another station."""
    is_hop = (
        (col("previous.direction") == DEPARTURE)
        & (col("direction") == ARRIVAL)
        & (col("previous.id") != col("id"))
    )
    return (
        with_previous_event(stop_events(history).select(*EVENT_KEY, "delay_s"))
        .filter(is_hop)
        .select(
            "vehicle",
            col("previous.id").alias("from_id"),
            col("id").alias("to_id"),
            col("previous.listed_at").alias("timedep"),
            col("previous.delay_s").alias("delaydep"),
            col("listed_at").alias("timearr"),
            col("delay_s").alias("delayarr"),
        )
        .withColumn("left_at", plus_seconds("timedep", col("delaydep")))
        .withColumn("reached_at", plus_seconds("timearr", col("delayarr")))
    )
