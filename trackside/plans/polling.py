"""Polling jobs and reports, using the recorded ``poll_responses`` in place of the API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from trackside.jobs import poller
from trackside.operators import polling
from trackside.reports import polling as reports
from trackside.reports import stations
from trackside.schemas import LONG, TEXT
from trackside.scratch import scratch_folder
from trackside.sources.datasets import (
    HISTORY,
    RESPONSES,
    STATION_LIST,
    load_recorded_runs,
)
from trackside.sources.station_lists import (
    TEXT_FORMATS,
    read_station_list,
    write_station_list,
)
from trackside.sources.topics import ParquetTopic


def load_station_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the station lists through JSON and CSV, and count the ids read from each."""
    folder, dfs = scratch_folder(spark, "lists"), []
    for file_format in TEXT_FORMATS:
        path = f"{folder}/stations.{file_format}"
        write_station_list(STATION_LIST.read(spark, data_dir), path)
        dfs.append(
            read_station_list(spark, path).withColumn("list_format", lit(file_format))
        )
    valid_df = DataFrame.union(*dfs).filter(col("station_id") != "")
    grouped = valid_df.groupBy("list_format", "poller_id", "station_id")
    return grouped.agg(count("*").alias("times_listed"))


def poll_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one API request per poller, listed station and direction."""
    return polling.build_poll_requests(STATION_LIST.read(spark, data_dir))


def fetch_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every run's requests, each with its response or failure type."""
    return poller.fetch_boards(
        *load_recorded_runs(spark, data_dir), scratch_folder(spark, "answers")
    )


def poll_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete pairs from every run, and return the messages decoded as strings."""
    topic = ParquetTopic(spark, scratch_folder(spark, "topic"))
    poller.poll_and_publish(*load_recorded_runs(spark, data_dir), topic)
    key = col("key").cast("string")
    value = col("value").cast("string")
    published = topic.read(
        poller_id=LONG, cycle_no=LONG, station_id=TEXT, response_id=LONG
    )
    return published.select(*polling.POLL_KEY, key, "response_id", value)


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled minutes with a complete pair of boards, per listed station."""
    station_list = STATION_LIST.read(spark, data_dir)
    return reports.poll_coverage(station_list, RESPONSES.read(spark, data_dir))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of consecutive minutes in which nothing was published for a listed station."""
    station_list = STATION_LIST.read(spark, data_dir)
    return reports.poll_outages(station_list, RESPONSES.read(spark, data_dir))


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API failures and response times per minute and direction."""
    return reports.api_health(RESPONSES.read(spark, data_dir))


def frozen_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale boards that the API kept serving with the same snapshot time."""
    return reports.frozen_boards(RESPONSES.read(spark, data_dir))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries succeeded per failure type, to decide which types to retry."""
    return reports.retry_outcomes(RESPONSES.read(spark, data_dir))


def split_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose two boards are often fetched in different minutes, preventing pairing."""
    return reports.split_polls(RESPONSES.read(spark, data_dir))


def station_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in the hand-edited station lists that waste requests or leave coverage gaps."""
    station_list = STATION_LIST.read(spark, data_dir)
    return stations.station_list_audit(station_list, HISTORY.read(spark, data_dir))
