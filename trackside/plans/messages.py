"""Batch processing of the topic: parsing, routing, pairing, republishing and payload reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from trackside.jobs import republishing
from trackside.operators import encoding, pairing, parsing
from trackside.reports import payloads, topic_health
from trackside.schemas import (
    ARRIVAL,
    BOARD_KEY,
    DEPARTURE,
    INSTANT,
    LONG,
    MESSAGE_ID,
    TEXT,
)
from trackside.scratch import scratch_folder
from trackside.sources.datasets import HISTORY, MESSAGES
from trackside.sources.topics import ParquetTopic


def parse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's header fields as strings, and count the trains on its boards."""
    return parsing.parse_snapshots(MESSAGES.read(spark, data_dir))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages by content, quarantining those without entries."""
    folder = scratch_folder(spark, "routes")
    routes = republishing.route_and_quarantine(MESSAGES.read(spark, data_dir), folder)
    return routes.select(*MESSAGE_ID, "route", "key_agrees")


def flatten_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each arrival board into one typed row per train."""
    return parsing.flatten_board(MESSAGES.read(spark, data_dir), ARRIVAL)


def flatten_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each departure board into one typed row per train."""
    return parsing.flatten_board(MESSAGES.read(spark, data_dir), DEPARTURE)


def entry_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each entry's train details and status flags."""
    return parsing.entry_details(MESSAGES.read(spark, data_dir))


def pair_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair arrival and departure entries, keeping unmatched entries from both sides."""
    return pairing.pair_entries(
        parsing.explode_board_entries(MESSAGES.read(spark, data_dir))
    )


def pair_boards_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair entries by nearest snapshot time, across platform changes and minute boundaries."""
    columns = [*BOARD_KEY, "platform", "delay_s", "listed_at"]
    return pairing.pair_nearest(
        parsing.explode_board_entries(MESSAGES.read(spark, data_dir), columns)
    )


def rekey_topic_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the topic keyed by station, and return each new message with its source offset."""
    folder = scratch_folder(spark, "rekeyed")
    topic = ParquetTopic(spark, f"{folder}/topic")
    republishing.rekey_by_station(
        MESSAGES.read(spark, data_dir), topic, f"{folder}/stationless"
    )
    return topic.read(
        source_partition=LONG, source_offset=LONG, sequence_no=LONG
    ).select(
        col("source_partition").alias("msg_partition"),
        col("source_offset").alias("msg_offset"),
        col("key").cast("string"),
        "sequence_no",
        "value",
    )


def republish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the history as board messages, and return them decoded as strings."""
    topic = ParquetTopic(spark, scratch_folder(spark, "republished"))
    topic.publish(encoding.history_to_messages(HISTORY.read(spark, data_dir)))
    key = col("key").cast("string")
    value = col("value").cast("string")
    published = topic.read(timestamp=INSTANT, id=TEXT, vehicles=ArrayType(TEXT))
    return published.select("timestamp", "id", key, "vehicles", value)


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric payload values that the lenient casts accept, truncate or set to null."""
    return payloads.cast_audit(MESSAGES.read(spark, data_dir))


def local_board_times(
    spark: SparkSession, data_dir: str, zone: str = payloads.DISPLAY_ZONE
) -> DataFrame:
    """Format scheduled times in the local time zone for display."""
    return payloads.local_board_times(MESSAGES.read(spark, data_dir), zone)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields missing from the declared schema, and when they appeared."""
    return payloads.payload_schema_drift(MESSAGES.read(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load skew across the topic's partitions, per minute."""
    return topic_health.topic_partition_load(MESSAGES.scan(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the stored messages, to detect data loss."""
    return topic_health.topic_offset_gaps(MESSAGES.scan(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boards that each allowed-lateness threshold would drop, to help tune it."""
    return topic_health.lateness_tradeoff(MESSAGES.read(spark, data_dir))


def half_row_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why entries remain unmatched, per station and direction."""
    return payloads.half_row_causes(MESSAGES.read(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancelled, extra and moved trains per station and direction."""
    return payloads.cancellation_rates(MESSAGES.read(spark, data_dir))


def service_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the service alerts on the boards and how widely each was shown."""
    return payloads.service_alerts(MESSAGES.read(spark, data_dir))
