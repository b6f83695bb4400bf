"""Streaming and batch loads of the board table. Each load reads the table back and returns it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from trackside.jobs.backfill import backfill
from trackside.jobs.poller import poll_and_publish
from trackside.operators import upserts
from trackside.operators.parsing import find_rejects
from trackside.scratch import scratch_folder
from trackside.sources.datasets import HISTORY, MESSAGES, WRITES, load_recorded_runs
from trackside.sources.tables import board_table, versioned_board_table
from trackside.sources.topics import ParquetTopic
from trackside.streaming.board_job import start_board_job, start_table_sink
from trackside.streaming.lateness import LateMessageSplitter
from trackside.streaming.replay import Replay, departures_lagging, in_arrival_order
from trackside.streaming.runtime import AVAILABLE_NOW_TRIGGER, drain_and_stop

_log = logging.getLogger(__name__)


class _Destination:
    """A new board table with its own rejects and checkpoint directories."""

    def __init__(self, spark: SparkSession) -> None:
        self.folder = scratch_folder(spark, "boards")
        self.table = board_table(spark, f"{self.folder}/table")
        self.rejects_path = f"{self.folder}/rejects"

    def start_job(
        self, messages: DataFrame, pairs_at_once: bool = False
    ) -> StreamingQuery:
        sink_args = self.table, self.rejects_path, f"{self.folder}/checkpoint"
        return start_board_job(messages, *sink_args, pairs_at_once=pairs_at_once)


def backfill_board_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from all retained messages in one batch run."""
    target = _Destination(spark)
    backfill(MESSAGES.read(spark, data_dir), target.table, target.rejects_path)
    return target.table.read()


def replay_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the history from retained messages, and report each row's outcome."""
    target = _Destination(spark)
    target.table.upsert(HISTORY.read(spark, data_dir))
    base_version = target.table.version()
    backfill(MESSAGES.read(spark, data_dir), target.table, target.rejects_path)
    return target.table.read_changes(since_version=base_version)


def stream_boards_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the board job on the retained messages, ordered so that none is late."""
    target = _Destination(spark)
    Replay(MESSAGES.read(spark, data_dir), end_records=1).run(target.start_job)
    return target.table.read()


def stream_pairs_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the board job, emitting pairs eagerly. The latest unmatched entries remain in state."""
    target = _Destination(spark)
    replay = Replay(MESSAGES.read(spark, data_dir), end_records=0)
    replay.run(lambda messages: target.start_job(messages, pairs_at_once=True))
    return target.table.read()


def stream_boards_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the board job on the messages in arrival order, quarantining late boards."""
    target = _Destination(spark)
    splitter = LateMessageSplitter(spark, f"{target.folder}/gate")
    Replay(
        MESSAGES.read(spark, data_dir), in_arrival_order, slices=3, end_records=1
    ).run(
        lambda messages: splitter.start(messages, f"{target.folder}/gate-checkpoint"),
        lambda _: target.start_job(splitter.passed()),
    )
    if late_count := splitter.late_entry_count():
        _log.warning(
            "%d entries were left out as late; see %s/gate", late_count, target.folder
        )
    return target.table.read()


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the board job with unmatched arrivals in state, then resume from its checkpoint."""
    target = _Destination(spark)
    replay = Replay(MESSAGES.read(spark, data_dir), departures_lagging, end_records=1)
    replay.run(target.start_job, slices=1)
    replay.deliver()
    replay.run(target.start_job)
    return target.table.read()


def poll_to_board_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete pairs from every recorded run, then run the board job on that topic."""
    target = _Destination(spark)
    topic = ParquetTopic(spark, f"{target.folder}/topic")
    poll_and_publish(*load_recorded_runs(spark, data_dir), topic)
    Replay(topic.read(), end_records=1).run(target.start_job)
    return target.table.read()


def stream_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of writes, versioned by batch id, into a copy of the history."""
    folder = scratch_folder(spark, "sink")
    table = versioned_board_table(spark, f"{folder}/table")
    table.upsert(
        HISTORY.read(spark, data_dir).withColumn("batch_id", lit(None).cast("long"))
    )
    writes = WRITES.stream(spark, data_dir)
    checkpoint = f"{folder}/checkpoint"
    drain_and_stop(
        start_table_sink(
            writes, table, f"{folder}/rejects", checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read()


def conform_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the writes to the table schema, adding a reject reason where the key is incomplete."""
    return upserts.conform_to_schema(WRITES.read(spark, data_dir))


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the writes by key, and count the writes per key."""
    return upserts.deduplicate_writes(WRITES.read(spark, data_dir))


def board_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages and entries rejected during loading, each with its reason."""
    return find_rejects(MESSAGES.read(spark, data_dir)).drop("key", "value")
