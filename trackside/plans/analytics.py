"""Train and station reports built from the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackside.operators import stops
from trackside.reports import (
    boards,
    dashboard,
    estimates,
    journeys,
    network,
    platforms,
    punctuality,
    stations,
    traffic,
)
from trackside.scratch import scratch_folder, write_and_reload
from trackside.sources.datasets import HISTORY


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for every chart on the monitoring dashboard."""
    return dashboard.monitoring_dashboard(HISTORY.read(spark, data_dir))


def final_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per arrival or departure."""
    return stops.stop_events(HISTORY.read(spark, data_dir))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stations with their current name and coordinates."""
    return stations.station_directory(HISTORY.read(spark, data_dir))


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated history of station name and location changes."""
    return stations.station_versions(HISTORY.read(spark, data_dir))


def current_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest board, in order of expected time."""
    return boards.current_board(HISTORY.read(spark, data_dir))


def delay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to an announced delay."""
    return boards.delay_changes(HISTORY.read(spark, data_dir))


def platform_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List departure platform changes and how much notice passengers got."""
    return boards.platform_changes(HISTORY.read(spark, data_dir))


def vanished_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departures that disappeared from an active board well before they were due."""
    return boards.vanished_trains(HISTORY.read(spark, data_dir))


def observed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the timetable from the boards: times of day, service days and usual platforms."""
    return boards.observed_timetable(HISTORY.read(spark, data_dir))


def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled departure times that changed between consecutive service days."""
    return boards.timetable_changes(HISTORY.read(spark, data_dir))


def announced_delay_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare announced delays with the last observed delay, by lead time."""
    return boards.announced_delay_accuracy(HISTORY.read(spark, data_dir))


def station_hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality and delay percentiles per station, direction and hour."""
    return punctuality.station_hourly_punctuality(HISTORY.read(spark, data_dir))


def punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrival punctuality by date, train type and station, with all subtotals."""
    return punctuality.punctuality_rollup(HISTORY.read(spark, data_dir))


def most_delayed_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed trains per day."""
    return punctuality.most_delayed_trains(HISTORY.read(spark, data_dir))


def route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by the arrival delays at their stops."""
    return punctuality.route_delays(HISTORY.read(spark, data_dir))


def dwell_and_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times and the delay gained at each station."""
    return punctuality.dwell_and_delay_gain(HISTORY.read(spark, data_dir))


def chronic_late_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains that ran late on three or more consecutive days."""
    return punctuality.chronic_late_trains(HISTORY.read(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's late arrivals into disruption episodes."""
    return punctuality.disruption_episodes(HISTORY.read(spark, data_dir))


def delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily arrival delays by map grid cell."""
    return punctuality.delay_map(HISTORY.read(spark, data_dir))


def train_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each train's observations into journeys."""
    return journeys.train_journeys(HISTORY.read(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and actual running times between consecutive stations."""
    return journeys.segment_performance(HISTORY.read(spark, data_dir))


def train_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each running train's position at one-minute intervals."""
    return journeys.train_positions(HISTORY.read(spark, data_dir))


def headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways between departures to the same destination, with bunching and overtaking."""
    return traffic.headways(HISTORY.read(spark, data_dir))


def platform_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains listed at the same platform at the same time."""
    return platforms.platform_conflicts(HISTORY.read(spark, data_dir))


def platform_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly platform occupancy, to show where there is no capacity for late trains."""
    return platforms.platform_occupancy(HISTORY.read(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled connections missed because of delays, per station and day."""
    return traffic.missed_connections(HISTORY.read(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the observed station network."""
    return network.network_components(HISTORY.read(spark, data_dir))


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest scheduled running time from the busiest station to every other."""
    return network.travel_times_from_hub(HISTORY.read(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest possible arrival at each station from the busiest one, per day."""
    return network.earliest_arrivals(HISTORY.read(spark, data_dir))


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by their centrality in the train network."""
    return network.station_importance(HISTORY.read(spark, data_dir))


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late arrival and departure back to the origin of its delay."""
    return network.delay_root_causes(HISTORY.read(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of all announced arrival delays, per station and overall."""
    return estimates.approx_delay_percentiles(HISTORY.read(spark, data_dir))


def approx_late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with a large share of all late departures."""
    return estimates.approx_late_hotspots(HISTORY.read(spark, data_dir))


def approx_distinct_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per station and day, then estimate daily and weekly distinct train counts."""
    sketches = estimates.daily_train_sketches(HISTORY.read(spark, data_dir))
    return estimates.distinct_trains(
        write_and_reload(sketches, scratch_folder(spark, "train-sketches"))
    )
