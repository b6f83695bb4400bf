"""Auxiliary streaming jobs, each run to completion on the retained messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from trackside.reports.punctuality import usual_delays
from trackside.scratch import scratch_folder
from trackside.sources.datasets import HISTORY, MESSAGES
from trackside.streaming.live_tables import UnusualDelays
from trackside.streaming.monitors import MONITORS, MonitorFactory
from trackside.streaming.replay import Replay, in_arrival_order
from trackside.streaming.runtime import AVAILABLE_NOW_TRIGGER, drain_and_stop


def _run_monitor_on_replay(
    replay: Replay, monitor_factory: MonitorFactory
) -> DataFrame:
    """Run a monitor that depends on message order, and return its output."""
    folder = scratch_folder(replay.spark, "monitor")
    monitor = monitor_factory(replay.spark, f"{folder}/result")
    replay.run(lambda messages: monitor.start(messages, f"{folder}/checkpoint"))
    return monitor.read()


def _run_monitor_on_stream(
    messages: DataFrame, monitor_factory: MonitorFactory
) -> DataFrame:
    """Run a monitor that accepts messages in any order, and return its output."""
    folder = scratch_folder(messages.sparkSession, "monitor")
    monitor = monitor_factory(messages.sparkSession, f"{folder}/result")
    drain_and_stop(
        monitor.start(messages, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER)
    )
    return monitor.read()


def stream_pair_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs and unmatched entries emitted by the streaming pairing job."""
    return _run_monitor_on_replay(
        Replay(MESSAGES.read(spark, data_dir), end_records=1), MONITORS["pairs"]
    )


def stream_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's delays over five-minute windows that slide every minute."""
    return _run_monitor_on_replay(
        Replay(MESSAGES.read(spark, data_dir)), MONITORS["delay_windows"]
    )


def stream_closed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each continuous period in which a train was listed on a board."""
    return _run_monitor_on_replay(
        Replay(MESSAGES.read(spark, data_dir)), MONITORS["closed_listings"]
    )


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by value, and return metadata for each message written."""
    replay = Replay(MESSAGES.read(spark, data_dir), end_records=0)
    deduplicated = _run_monitor_on_replay(replay, MONITORS["distinct_messages"])
    return deduplicated.select(
        "digest", octet_length("value").alias("value_bytes"), "timestamp", "id"
    )


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic partitioned by date and hour, and return the archive."""
    return _run_monitor_on_stream(MESSAGES.stream(spark, data_dir), MONITORS["archive"])


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boards that arrived more than a minute late."""
    replay = Replay(MESSAGES.read(spark, data_dir), in_arrival_order, end_records=0)
    return _run_monitor_on_replay(replay, MONITORS["late_boards"])


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of raised and cleared delay alerts."""
    return _run_monitor_on_replay(
        Replay(MESSAGES.read(spark, data_dir)), MONITORS["delay_alerts"]
    )


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which no boards arrived for a station, including ongoing ones."""
    return _run_monitor_on_replay(
        Replay(MESSAGES.read(spark, data_dir)), MONITORS["silences"]
    )


def stream_current_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's live board after the last message."""
    return _run_monitor_on_stream(
        MESSAGES.stream(spark, data_dir), MONITORS["live_boards"]
    )


def stream_delay_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live arrivals whose delay exceeds their station's historical 95th percentile."""
    monitor_factory = partial(
        UnusualDelays, baseline=usual_delays(HISTORY.read(spark, data_dir))
    )
    return _run_monitor_on_stream(MESSAGES.stream(spark, data_dir), monitor_factory)
