"""Build poll requests from station lists and convert complete polls into messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    struct,
    url_encode,
    when,
)

from trackside.functions.documents import is_json_object
from trackside.operators.skew import SkewAwareLookup
from trackside.schemas import DIRECTIONS
from trackside.session import shuffle_partitions

# API query string, formatted with a station id and a direction.
QUERY_TEMPLATE = "?id=%s&arrdep=%s&format=json&alerts=true"
DEADLINE_MS = 30_000

OK = "ok"
RUN_KEY = ("poller_id", "cycle_no")
POLL_KEY = (*RUN_KEY, "station_id")
REQUEST_KEY = (*POLL_KEY, "direction")


def get_listed_stations(station_list: DataFrame) -> DataFrame:
    """Return each poller's distinct stations. Empty ids are dropped; others are not normalized."""
    valid_stations = station_list.filter(col("station_id") != "")
    return valid_stations.select("poller_id", "station_id").distinct()


def build_poll_requests(station_list: DataFrame) -> DataFrame:
    """Build one request per poller, station and direction, with its query string in ``url``."""
    url = format_string(QUERY_TEMPLATE, url_encode("station_id"), "direction")
    return (
        get_listed_stations(station_list)
        .withColumn("direction", explode(lit(list(DIRECTIONS))))
        .withColumn("url", url)
    )


def build_run_requests(station_list: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the requests for every run, where a run is a distinct ``(poller_id, cycle_no)``."""
    # Runs are small but fan out to many requests, so Spark must not coalesce their partitions.
    num_partitions = shuffle_partitions(runs.sparkSession)
    distinct_runs = (
        runs.select(*RUN_KEY).distinct().repartition(num_partitions, *RUN_KEY)
    )
    request_lookup = SkewAwareLookup(build_poll_requests(station_list), ["poller_id"])
    return request_lookup.join_to(distinct_runs).select(*REQUEST_KEY, "url")


def outcome(body_is_object: Column | None = None) -> Column:
    """Classify an attempt as ``timeout``, ``transport``, ``http``, ``bad_body`` or ``ok``.

    Callers that already parse the body can pass ``body_is_object`` to avoid parsing it twice.
    """
    if body_is_object is None:
        body_is_object = is_json_object("body")
    return (
        when((col("error") == "timeout") | (col("elapsed_ms") > DEADLINE_MS), "timeout")
        .when(col("error").isNotNull(), "transport")
        .when(col("status").isNull() | ~col("status").between(200, 299), "http")
        .when(~body_is_object, "bad_body")
        .otherwise(OK)
    )


def answers(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each request's first successful attempt, else its last attempt, else ``missing``.

    The body is kept only for successful attempts. An attempt logged twice is counted once.
    Bodies are shuffled once, by poll key, which is the partitioning ``filter_complete_polls`` needs.
    """
    succeeded = col("outcome") == OK
    ranking_struct = struct(
        (~succeeded).alias("failed"),
        when(succeeded, col("response_id")).otherwise(bitwise_not("response_id")),
        "outcome",
        "response_id",
        when(succeeded, col("body")).alias("body"),
    )
    is_direction = {
        direction: col("direction") == direction for direction in DIRECTIONS
    }
    # Deduplicate attempts without their bodies, then union both sets for a single aggregation.
    classified = attempts.withColumn("outcome", outcome()).withColumn(
        "best", ranking_struct
    )
    distinct_attempts = attempts.select(*REQUEST_KEY, "response_id").distinct()
    best = col("best")
    is_count_row = col("best").isNull()
    polls = (
        classified.select(*REQUEST_KEY, "best")
        .unionByName(distinct_attempts.drop("response_id"), allowMissingColumns=True)
        .groupBy(*POLL_KEY)
        .agg(
            *[
                F.min(when(cond, best)).alias(f"best_{d}")
                for d, cond in is_direction.items()
            ],
            *[
                count_if(cond & is_count_row).alias(f"tries_{d}")
                for d, cond in is_direction.items()
            ],
        )
    )

    def select_by_direction(name: str) -> Column:
        return coalesce(
            *[when(cond, col(f"{name}_{d}")) for d, cond in is_direction.items()]
        )

    # Force a sort-merge join: bodies compress so well that Spark would otherwise broadcast them.
    return requests.join(polls.hint("merge"), list(POLL_KEY), "left").select(
        *REQUEST_KEY,
        coalesce(select_by_direction("best")["outcome"], lit("missing")).alias(
            "outcome"
        ),
        coalesce(select_by_direction("tries"), lit(0)).alias("attempts"),
        select_by_direction("best")["response_id"].alias("response_id"),
        select_by_direction("best")["body"].alias("body"),
    )


def filter_complete_polls(responses: DataFrame) -> DataFrame:
    """Keep the responses for stations where both board requests succeeded in the same run."""
    board_count = count("*").over(Window.partitionBy(*POLL_KEY))
    successful = responses.filter(col("outcome") == OK).withColumn(
        "_boards", board_count
    )
    return successful.filter(col("_boards") == len(DIRECTIONS)).drop("_boards")


def to_messages(polls: DataFrame) -> DataFrame:
    """Build messages keyed by direction, with the unmodified body, poll key and response id."""
    return polls.select(
        col("direction").cast("binary").alias("key"),
        col("body").cast("binary").alias("value"),
        *POLL_KEY,
        "response_id",
    )
