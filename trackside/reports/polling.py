"""Polling health reports, built from the log of HTTP attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    min_by,
    try_divide,
    unix_millis,
    unix_seconds,
    when,
)

from trackside.functions.times import MINUTE_S, period_index, seconds_between
from trackside.operators import percentiles
from trackside.operators.parsing import with_header
from trackside.operators.polling import (
    OK,
    POLL_KEY,
    REQUEST_KEY,
    get_listed_stations,
    outcome,
)
from trackside.operators.skew import SkewAwareLookup
from trackside.schemas import ARRIVAL, DEPARTURE, DIRECTIONS

_STATION_KEY = ["poller_id", "station_id"]


def _count_boards_per_poll(responses: DataFrame) -> DataFrame:
    """Count the successfully fetched boards (0 to 2) per station and attempted polling cycle."""
    succeeded = when(outcome() == OK, col("direction")).alias("succeeded")
    has_arrival, has_departure = (
        F.max(col("succeeded").eqNullSafe(direction).cast("int"))
        for direction in DIRECTIONS
    )
    polls = responses.select(*POLL_KEY, succeeded).groupBy(*POLL_KEY)
    return polls.agg((has_arrival + has_departure).alias("boards"))


def _get_schedule_bounds(
    station_list: DataFrame, responses: DataFrame, how: str
) -> DataFrame:
    """Join each listed station to its poller's first and last cycle numbers."""
    cycle_bounds = responses.groupBy("poller_id").agg(
        F.min("cycle_no").alias("first_run"), F.max("cycle_no").alias("last_run")
    )
    return SkewAwareLookup(cycle_bounds, ["poller_id"]).join_to(
        get_listed_stations(station_list), how
    )


def poll_coverage(station_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the complete, one-sided, failed and skipped polling cycles per listed station."""
    boards_by_status = {"complete": 2, "one_sided": 1, "failed": 0}
    poll_counts = (
        _count_boards_per_poll(responses)
        .groupBy(*_STATION_KEY)
        .agg(
            *[
                count_if(col("boards") == n).alias(status)
                for status, n in boards_by_status.items()
            ]
        )
    )
    expected = coalesce(col("last_run") - col("first_run") + 1, lit(0))
    attempted = col("complete") + col("one_sided") + col("failed")
    return (
        _get_schedule_bounds(station_list, responses, "left")
        .join(poll_counts, _STATION_KEY, "left")
        .fillna(0, list(boards_by_status))
        .select(
            *_STATION_KEY,
            expected.alias("expected"),
            *boards_by_status,
            (expected - attempted).alias("skipped"),
            try_divide("complete", expected).alias("coverage"),
        )
    )


def poll_outages(station_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the ranges of consecutive cycles in which a listed station had no complete poll.

    Outages are computed as gaps between complete polls, which avoids generating the full schedule.
    """
    schedules = _get_schedule_bounds(station_list, responses, "inner")
    sentinel_cycles = explode(array(col("first_run") - 1, col("last_run") + 1))
    sentinels = schedules.select(
        *_STATION_KEY, sentinel_cycles.alias("cycle_no"), "last_run"
    )
    complete_polls = (
        _count_boards_per_poll(responses)
        .filter(col("boards") == len(DIRECTIONS))
        .drop("boards")
    )
    cycle_window = Window.partitionBy(*_STATION_KEY).orderBy("cycle_no")
    return (
        sentinels.unionByName(complete_polls, allowMissingColumns=True)
        .select(
            *_STATION_KEY,
            (col("cycle_no") + 1).alias("first_cycle"),
            (lead("cycle_no").over(cycle_window) - 1).alias("last_cycle"),
            F.max("last_run").over(cycle_window).alias("last_run"),
        )
        .withColumn("cycles", col("last_cycle") - col("first_cycle") + 1)
        .withColumn("ongoing", col("last_cycle") == col("last_run"))
        # Only listed stations have sentinel rows, so last_run is null for unlisted stations.
        .filter((col("cycles") > 0) & col("last_run").isNotNull())
        .drop("last_run")
    )


def api_health(responses: DataFrame) -> DataFrame:
    """Compute outcome counts and the latency of successful attempts per minute and direction."""
    keys = ["cycle_no", "direction"]
    outcome_columns = {
        "timeout": "timeouts",
        "transport": "transport_errors",
        "http": "http_errors",
        "bad_body": "bad_bodies",
        OK: "successes",
    }
    attempts = (
        responses.select("response_id", *keys, outcome().alias("outcome"), "elapsed_ms")
        .distinct()
        .withColumn("elapsed_ms", when(col("outcome") == OK, col("elapsed_ms")))
    )
    return (
        percentiles.build_histogram(attempts, keys, "elapsed_ms", also_by=["outcome"])
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("attempts"),
            *[
                percentiles.count_where(col("outcome") == outcome_type).alias(name)
                for outcome_type, name in outcome_columns.items()
            ],
            percentiles.percentile("elapsed_ms", 50).alias("p50_ms"),
            percentiles.percentile("elapsed_ms", 95).alias("p95_ms"),
        )
    )


def frozen_boards(responses: DataFrame) -> DataFrame:
    """Find stale snapshots that the API served in multiple cycles, with their maximum age."""
    parsed = with_header(responses.withColumnRenamed("body", "value"), "timestamp")
    return (
        parsed.filter((outcome(col("is_object")) == OK) & col("timestamp").isNotNull())
        .groupBy(*_STATION_KEY, "direction", col("timestamp").alias("snapshot_at"))
        .agg(
            count_distinct("cycle_no").alias("cycles"),
            F.min("cycle_no").alias("first_cycle"),
            F.max("cycle_no").alias("last_cycle"),
        )
        .filter(col("cycles") > 1)
        .withColumn("age_s", col("last_cycle") * MINUTE_S - unix_seconds("snapshot_at"))
    )


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Report how often retries succeeded, grouped by the failure type of the first attempt.

    ``rescue_rate`` is the fraction of retried requests that eventually succeeded, and
    ``mean_rescue_s`` is the mean time from their first attempt to their first successful one.
    """
    success_id = when(col("outcome") == OK, col("response_id"))
    sent_ms = unix_millis("requested_at")
    time_to_success_ms = min_by(sent_ms, success_id) - min_by(sent_ms, "response_id")
    return (
        responses.select(
            *REQUEST_KEY, "response_id", "requested_at", outcome().alias("outcome")
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            min_by("outcome", "response_id").alias("first_outcome"),
            (F.max("response_id") > F.min("response_id")).alias("was_retried"),
            time_to_success_ms.alias("waited_ms"),
        )
        .filter(col("first_outcome") != OK)
        .groupBy("first_outcome")
        .agg(
            count("*").alias("requests"),
            count_if("was_retried").alias("retried"),
            count("waited_ms").alias("rescued"),
            try_divide(count("waited_ms"), count_if("was_retried")).alias(
                "rescue_rate"
            ),
            (avg("waited_ms") / 1000).alias("mean_rescue_s"),
        )
    )


def split_polls(responses: DataFrame) -> DataFrame:
    """Count complete polls whose two snapshots fall in different minutes, per poller and station.

    The boards of such a poll cannot be paired with each other. Frequent splits mean the station is
    polled too close to the end of the minute, or its two requests are too far apart.
    """
    parsed = with_header(responses.withColumnRenamed("body", "value"), "timestamp")
    snapshot_times = [
        min_by("timestamp", when(col("direction") == d, col("response_id"))).alias(d)
        for d in DIRECTIONS
    ]
    is_split = period_index(ARRIVAL, MINUTE_S) != period_index(DEPARTURE, MINUTE_S)
    gap_s = F.abs(seconds_between(ARRIVAL, DEPARTURE))
    return (
        parsed.filter(outcome(col("is_object")) == OK)
        .groupBy(*POLL_KEY)
        .agg(*snapshot_times)
        .dropna(subset=DIRECTIONS)
        .groupBy(*_STATION_KEY)
        .agg(
            count("*").alias("polls"),
            count_if(is_split).alias("split"),
            avg(gap_s).alias("mean_apart_s"),
            F.max(gap_s).alias("max_apart_s"),
        )
    )
