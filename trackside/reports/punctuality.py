"""Train punctuality reports by station, hour, day, train, route and location.

Each arrival or departure is counted once, using the delay from its latest observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from trackside.functions.labels import is_valid_position, train_type
from trackside.functions.times import (
    HOUR_S,
    period_index,
    period_start,
    seconds_between,
    within_seconds,
)
from trackside.operators import percentiles
from trackside.operators.ordering import OrderedRows
from trackside.operators.skew import SkewAwareLookup
from trackside.operators.stops import (
    complete_calls,
    final_arrivals,
    is_late,
    stop_events,
)
from trackside.scratch import materialize


def _punctuality_rate(total_col: str) -> Column:
    return (1 - col("late") / col(total_col)).alias("punctuality")


def daily_punctuality(history: DataFrame) -> DataFrame:
    """Aggregate arrivals, late arrivals and total delay per service date and station."""
    return (
        final_arrivals(history)
        .groupBy("service_date", "id")
        .agg(
            count("*").alias("arrivals"),
            count_if(is_late("delayarr")).alias("late"),
            F.sum("delayarr").alias("delay_sum_s"),
        )
    )


def station_hourly_punctuality(history: DataFrame) -> DataFrame:
    """Compute punctuality and exact delay percentiles per station, direction and scheduled hour."""
    keys = ["id", "direction", "hour_start"]
    events = (
        stop_events(history)
        .filter(col("delay_s").isNotNull())
        .withColumn("hour_start", period_start("listed_at", HOUR_S))
    )
    late_count = percentiles.count_where(is_late())
    return (
        percentiles.build_histogram(events, keys, "delay_s")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("trains"),
            late_count.alias("late"),
            (1 - late_count / F.sum("n")).alias("punctuality"),
            percentiles.mean("delay_s").alias("mean_delay_s"),
            percentiles.percentile("delay_s", 50).alias("p50_delay_s"),
            percentiles.percentile("delay_s", 90).alias("p90_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def usual_delays(history: DataFrame, percent: int = 95) -> DataFrame:
    """Compute the arrival delay percentile given by ``percent`` for each station."""
    histogram = percentiles.build_histogram(final_arrivals(history), ["id"], "delayarr")
    delay_percentile = percentiles.percentile("delayarr", percent)
    return histogram.groupBy("id").agg(delay_percentile.alias("usual_delay_s"))


def punctuality_rollup(history: DataFrame) -> DataFrame:
    """Build a cube of arrival punctuality by date, train type and station. Nulls mark subtotals."""
    keys = ["service_date", "train_type", "id"]
    return (
        final_arrivals(history)
        .withColumn("train_type", train_type("vehicle"))
        .cube(*keys)
        .agg(
            count("*").alias("arrivals"),
            count_distinct("vehicle").alias("vehicles"),
            count_if(is_late("delayarr")).alias("late"),
            avg("delayarr").alias("mean_delay_s"),
        )
        .select(
            *keys,
            "arrivals",
            "vehicles",
            "late",
            _punctuality_rate("arrivals"),
            "mean_delay_s",
        )
    )


def most_delayed_trains(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most delayed trains per day, each with its most delayed arrival."""
    sort_key = struct(-col("delayarr"), "timearr", "id", "delayarr")
    rank_window = Window.partitionBy("service_date").orderBy(
        desc("delayarr"), "vehicle"
    )
    # Spark also pushes the rank limit down to each task before the shuffle.
    return (
        final_arrivals(history)
        .filter(col("delayarr") > 0)
        .groupBy("service_date", "vehicle")
        .agg(F.min(sort_key).alias("worst"))
        .select(
            "service_date", "vehicle", "worst.id", "worst.timearr", "worst.delayarr"
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("service_date", "rank_no", "vehicle", "id", "timearr", "delayarr")
    )


def route_delays(history: DataFrame) -> DataFrame:
    """Rank all origin-destination routes by the sum of positive arrival delays at their stops."""
    valid_rows = history.dropna(subset=["idarr", "iddep", "delayarr"])
    routes = materialize(
        final_arrivals(valid_rows, "idarr", "iddep")
        .groupBy("idarr", "iddep")
        .agg(
            count("*").alias("calls"),
            count_distinct("vehicle").alias("vehicles"),
            count_distinct("id").alias("stations"),
            count_if(is_late("delayarr")).alias("late"),
            avg("delayarr").alias("mean_delay_s"),
            F.sum(greatest("delayarr", lit(0))).alias("lost_s"),
        )
    )
    # Many routes can tie, so rank the distinct totals and join the ranks back.
    totals = OrderedRows(routes.groupBy("lost_s").count(), [], [-col("lost_s")])
    ranks = totals.with_number("rank_no", weight=col("count")).drop("count")
    return (
        SkewAwareLookup(ranks, ["lost_s"])
        .join_to(routes)
        .select(*routes.columns, "rank_no")
    )


def dwell_and_delay_gain(history: DataFrame) -> DataFrame:
    """Compute dwell times and the change in delay from arrival to departure per station."""
    planned_dwell = seconds_between("timearr", "timedep")
    delay_gain = col("delaydep").cast("long") - col("delayarr")
    return (
        complete_calls(history)
        .filter(planned_dwell.between(0, HOUR_S))
        .groupBy("id")
        .agg(
            count("*").alias("calls"),
            count_if(delay_gain > 0).alias("lost_time"),
            count_if(delay_gain < 0).alias("recovered"),
            avg(planned_dwell).alias("mean_planned_s"),
            avg(planned_dwell + delay_gain).alias("mean_actual_s"),
            avg(delay_gain).alias("mean_gain_s"),
            F.max(planned_dwell + delay_gain).alias("max_actual_s"),
        )
    )


def chronic_late_trains(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which a train had a late arrival."""
    late_day_no = row_number().over(
        Window.partitionBy("vehicle").orderBy("service_date")
    )
    return (
        final_arrivals(history)
        .filter(is_late("delayarr"))
        .groupBy("vehicle", "service_date")
        .agg(F.max("delayarr").alias("worst_s"))
        .withColumn("streak", unix_date("service_date") - late_day_no)
        .groupBy("vehicle", "streak")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            count("*").cast("int").alias("late_days"),
            F.max("worst_s").alias("max_delay_s"),
            avg("worst_s").alias("mean_worst_s"),
        )
        .filter(col("late_days") >= min_days)
        .drop("streak")
    )


def disruption_episodes(
    history: DataFrame, max_gap_s: int = 900, min_arrivals: int = 3
) -> DataFrame:
    """Sessionize each station's late arrivals into disruption episodes.

    An episode has at least ``min_arrivals`` late arrivals, with gaps of at most ``max_gap_s``.
    A time bucket of ``max_gap_s`` cannot contain a larger gap, so episodes are detected on one row
    per bucket. This avoids shuffling all of a busy station's arrivals into a single task.
    """
    late_arrivals = final_arrivals(history).filter(is_late("delayarr"))
    late_arrivals = materialize(
        late_arrivals.withColumn("period", period_index("timearr", max_gap_s))
    )
    period_window = Window.partitionBy("id").orderBy("period")
    is_same_episode = within_seconds(
        lag("last").over(period_window), "first", max_gap_s
    )
    periods = (
        late_arrivals.groupBy("id", "period")
        .agg(F.min("timearr").alias("first"), F.max("timearr").alias("last"))
        .withColumn("starts", when(is_same_episode, None).otherwise(col("first")))
        .select("id", "period", F.max("starts").over(period_window).alias("started_at"))
    )
    return (
        late_arrivals.join(periods, ["id", "period"])
        .groupBy("id", "started_at")
        .agg(
            F.max("timearr").alias("ended_at"),
            count("*").alias("arrivals"),
            count_distinct("vehicle").alias("vehicles"),
            F.sum("delayarr").alias("delay_sum_s"),
            F.max("delayarr").alias("max_delay_s"),
        )
        .filter(col("arrivals") >= min_arrivals)
    )


def delay_map(history: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Aggregate daily arrival delays on a longitude/latitude grid."""
    cells = [
        floor(col(f"location{axis}") * cells_per_degree)
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in "xy"
    ]
    return (
        final_arrivals(history, "locationx", "locationy")
        .filter(is_valid_position(col("locationx"), col("locationy")))
        .groupBy("service_date", *cells)
        .agg(
            count_distinct("id").alias("stations"),
            count("*").alias("arrivals"),
            count_if(is_late("delayarr")).alias("late"),
            avg("delayarr").alias("mean_delay_s"),
        )
    )
