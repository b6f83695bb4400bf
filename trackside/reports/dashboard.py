"""A compact metrics table that backs every chart on the monitoring dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    lit,
    lpad,
    row_number,
    struct,
    try_divide,
    when,
)

from trackside.functions.labels import is_valid_position, train_type
from trackside.functions.times import HOUR_S, MINUTE_S, period_start, seconds_between
from trackside.operators.stops import is_late, stop_events
from trackside.reports.table_health import PLAUSIBLE_DELAYS_S
from trackside.scratch import materialize

_POINT_KEY = ("chart", "direction", "hour_start", "label")
_LAST_BIN_MINUTES = 30


def monitoring_dashboard(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return dashboard metrics as rows of ``(chart, direction, hour_start, label, metric, value)``.

    ``headline``, ``hourly_punctuality``, ``train_types``, ``delay_distribution``, ``station_map``
    and the ``top_n`` entries of ``worst_stations`` and ``worst_trains`` aggregate all stop events
    with a non-null delay, and count the ``implausible`` delays among them. ``station_positions``
    provides coordinates for the map, and ``feed_health`` summarizes the stored rows per snapshot
    hour. Unused dimensions are null.
    """
    charts = [_punctuality_charts(history, top_n), *_feed_and_station_charts(history)]
    return reduce(DataFrame.unionByName, map(_unpivot_metrics, charts))


def _unpivot_metrics(chart: DataFrame) -> DataFrame:
    metrics = {
        name: col(name).cast("double")
        for name in chart.columns
        if name not in _POINT_KEY
    }
    return chart.withColumns(metrics).unpivot(
        list(_POINT_KEY), list(metrics), "metric", "value"
    )


def _chart_dimensions(
    chart: str, hour_start: Column | None = None, label: Column | None = None
) -> Column:
    return struct(
        lit(chart).alias("chart"),
        lit(hour_start).cast("timestamp").alias("hour_start"),
        lit(label).cast("string").alias("label"),
    )


def _punctuality_charts(history: DataFrame, top_n: int) -> DataFrame:
    """Compute all punctuality charts with one pass over the stop events and one aggregation."""
    lost_s = greatest("delay_s", lit(0))
    minutes_late = floor(lost_s / MINUTE_S)
    minute_bin = when(minutes_late < _LAST_BIN_MINUTES, lpad(minutes_late, 2, "0"))
    dimensions = array(
        _chart_dimensions("headline"),
        _chart_dimensions(
            "hourly_punctuality", hour_start=period_start("last_seen", HOUR_S)
        ),
        _chart_dimensions("train_types", label=train_type("vehicle")),
        _chart_dimensions(
            "delay_distribution", label=minute_bin.otherwise(f"{_LAST_BIN_MINUTES}+")
        ),
        _chart_dimensions("station_map", label=col("id")),
        _chart_dimensions("worst_trains", label=col("vehicle")),
    )
    points = materialize(
        stop_events(history)
        .filter(col("delay_s").isNotNull())
        .select("direction", "delay_s", inline(dimensions))
        .groupBy(*_POINT_KEY)
        .agg(
            count("*").alias("trains"),
            count_if(is_late()).alias("late"),
            count_if(~col("delay_s").between(*PLAUSIBLE_DELAYS_S)).alias("implausible"),
            avg((~is_late()).cast("int")).alias("punctuality"),
            avg("delay_s").alias("mean_delay_s"),
            F.sum(lost_s).alias("lost_s"),
        )
    )
    is_train_chart = col("chart") == "worst_trains"
    stations = points.filter("chart = 'station_map'").withColumn(
        "chart", lit("worst_stations")
    )
    rank_window = Window.partitionBy("chart", "direction").orderBy(
        desc("lost_s"), "label"
    )
    candidates = points.filter(is_train_chart).unionByName(stations)
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    return points.filter(~is_train_chart).unionByName(
        ranked.filter(col("place") <= top_n).drop("place")
    )


def _feed_and_station_charts(history: DataFrame) -> list[DataFrame]:
    """Compute feed health metrics and the latest station positions in one table scan."""
    hour_start = period_start("timestamp", HOUR_S).alias("hour_start")
    lag_s = seconds_between("timestamp", "loaded_at")
    hourly = materialize(
        history.groupBy(hour_start, "id", "locationx", "locationy").agg(
            count("*").alias("rows"),
            count_if(col("timearr").isNull() != col("timedep").isNull()).alias(
                "half_rows"
            ),
            count(lag_s).alias("lags"),
            F.sum(lag_s).alias("lag_s"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    health = hourly.groupBy(
        _chart_dimensions("feed_health", hour_start=col("hour_start")).alias("axes")
    ).agg(
        F.sum("rows").alias("observations"),
        count_distinct("id").alias("stations"),
        (F.sum("half_rows") / F.sum("rows")).alias("half_row_share"),
        try_divide(F.sum("lag_s"), F.sum("lags")).alias("mean_load_lag_s"),
    )
    latest_position = F.max(struct("last_seen", "locationx", "locationy"))
    positions = (
        hourly.filter(is_valid_position(col("locationx"), col("locationy")))
        .groupBy(_chart_dimensions("station_positions", label=col("id")).alias("axes"))
        .agg(
            *[latest_position[axis].alias(axis) for axis in ("locationx", "locationy")]
        )
    )
    null_direction = lit(None).cast("string").alias("direction")
    return [
        chart.select("axes.*", null_direction, "*").drop("axes")
        for chart in (health, positions)
    ]
