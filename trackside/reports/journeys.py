"""Reports on train journeys, running times and positions between stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from trackside.functions.times import (
    MICROS_PER_S,
    MINUTE_S,
    period_index,
    seconds_between,
)
from trackside.operators import percentiles
from trackside.operators.skew import SkewAwareLookup
from trackside.operators.stops import (
    EVENT_KEY,
    EVENT_ORDER,
    JOURNEY_GAP_S,
    hops,
    stop_events,
    with_previous_event,
)
from trackside.reports.stations import station_directory


def train_journeys(history: DataFrame) -> DataFrame:
    """Sessionize stop events into one row per journey, with its stations and delay statistics.

    Events in the same ``JOURNEY_GAP_S`` time bucket always belong to the same journey of a train,
    so they are pre-aggregated per bucket and only the partial aggregates are sorted per train. Only
    station changes, which the output lists, are collected into arrays.
    """
    sort_key = struct(*EVENT_ORDER)
    station_changes = collect_list(
        when(~col("id").eqNullSafe(col("previous.id")), sort_key)
    )
    partial_aggs = (
        with_previous_event(stop_events(history).select(*EVENT_KEY, "delay_s"))
        .groupBy("vehicle", period_index("listed_at", JOURNEY_GAP_S).alias("period"))
        .agg(
            F.min(when(col("previous").isNull(), col("listed_at"))).alias("starts"),
            F.max("listed_at").alias("ended_at"),
            sort_array(station_changes)["id"].alias("stations"),
            count("*").alias("stop_events"),
            min_by("delay_s", sort_key).alias("start_delay_s"),
            max_by("delay_s", sort_key).alias("end_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )
    vehicle_window = Window.partitionBy("vehicle").orderBy("period")
    all_stations = flatten(
        sort_array(collect_list(struct("period", "stations"))).stations
    )
    return (
        partial_aggs.withColumn("started_at", F.max("starts").over(vehicle_window))
        .groupBy("vehicle", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            all_stations.alias("stations"),
            F.sum("stop_events").alias("stop_events"),
            min_by("start_delay_s", "period").alias("start_delay_s"),
            max_by("end_delay_s", "period").alias("end_delay_s"),
            F.max("max_delay_s").alias("max_delay_s"),
        )
    )


def segment_performance(history: DataFrame) -> DataFrame:
    """Compare planned and actual running times between consecutive stations."""
    keys = ["from_id", "to_id"]
    running_times = hops(history).select(
        *keys,
        seconds_between("timedep", "timearr").alias("planned_s"),
        seconds_between("left_at", "reached_at").alias("actual_s"),
    )
    return (
        percentiles.build_histogram(
            running_times.dropna(), keys, "actual_s", also_by=["planned_s"]
        )
        .withColumn("gain_s", col("actual_s") - col("planned_s"))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("hops"),
            percentiles.count_where(col("gain_s") > 0).alias("lost_time"),
            percentiles.mean("planned_s").alias("mean_planned_s"),
            percentiles.mean("gain_s").alias("mean_gain_s"),
            percentiles.percentile("actual_s", 50).alias("p50_actual_s"),
            percentiles.percentile("actual_s", 90).alias("p90_actual_s"),
        )
    )


def train_positions(history: DataFrame) -> DataFrame:
    """Linearly interpolate each running train's position between stations at every whole minute."""
    axes = ("locationx", "locationy")
    position = struct(*[col(axis).cast("double").alias(axis) for axis in axes])
    stations_with_coords = station_directory(history).filter(
        col("locationx").isNotNull()
    )
    position_lookup = SkewAwareLookup(
        stations_with_coords.select("id", position.alias("position")), ["id"]
    )

    segments = hops(history).filter(
        seconds_between("left_at", "reached_at").between(1, JOURNEY_GAP_S)
    )
    for endpoint in ("from", "to"):
        joined = position_lookup.join_to(
            segments.withColumn("id", col(f"{endpoint}_id"))
        )
        segments = joined.withColumnRenamed("position", endpoint)

    departure_us = unix_micros("left_at")
    arrival_us = unix_micros("reached_at")
    minute_us = col("minute") * (MINUTE_S * MICROS_PER_S)
    minutes = sequence(
        period_index("left_at", MINUTE_S), period_index("reached_at", MINUTE_S)
    )
    progress = (minute_us - departure_us) / (arrival_us - departure_us)

    def interpolate(axis: str) -> Column:
        start = col("from")[axis]
        end = col("to")[axis]
        return (start + progress * (end - start)).alias(axis)

    return (
        segments.withColumn("minute", explode(minutes))
        .filter((departure_us <= minute_us) & (minute_us < arrival_us))
        .select(
            "vehicle",
            col("timedep").alias("departure_listed_at"),
            timestamp_micros(minute_us).alias("minute_at"),
            "from_id",
            "to_id",
            progress.alias("progress"),
            *map(interpolate, axes),
        )
    )
