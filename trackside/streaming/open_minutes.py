"""Buffer entries across micro-batches until they can be paired.

Spark can only track a separate watermark per direction by reading and parsing the source once
for each, and its state store cannot split a hot key. Each micro-batch is therefore processed as a
batch job that saves the entries of open minute windows to Parquet, with each direction's progress.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when
from pyspark.sql.types import StructType

from trackside.functions.times import MINUTE_S
from trackside.operators.parsing import explode_board_entries
from trackside.schemas import DIRECTIONS
from trackside.sources.batch_log import BatchLog
from trackside.sources.topics import end_record_timestamp, is_end_record


class Progress(NamedTuple):
    """Event-time progress after a micro-batch, in epoch seconds.

    Snapshot times are never negative, so 0 is used for "no data yet".
    """

    arrival_s: int = 0
    departure_s: int = 0
    # Boards with an earlier snapshot time are late.
    watermark_s: int = 0

    def closed_s(self, retention_s: int = 0) -> int:
        """Return the start of the first window that is open, or was within ``retention_s``."""
        return (self.watermark_s - retention_s) // MINUTE_S * MINUTE_S


def seen_before(cutoff_s: int) -> Column:
    """Return whether a row's snapshot time is before ``cutoff_s``, given in epoch seconds."""
    return col("timestamp") < timestamp_seconds(lit(cutoff_s))


def get_timestamped_entries(messages: DataFrame) -> DataFrame:
    """Return the entries with a snapshot time. End-record entries get a far-future timestamp."""
    timestamp = when(is_end_record(), end_record_timestamp()).otherwise(
        col("timestamp")
    )
    return (
        explode_board_entries(messages)
        .withColumn("timestamp", timestamp)
        .dropna(subset=["timestamp"])
    )


class MinuteWindowBuffer:
    """A persistent buffer of a stream's entries in one-minute windows.

    A window closes when both directions are ``lateness_s`` past it. Its entries are retained for
    another ``retention_s``, up to and including the micro-batch in which that period expires.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        lateness_s: int,
        retention_s: int = 0,
    ) -> None:
        self._log = BatchLog(spark, path, schema)
        self._lateness_s = lateness_s
        self._held_s = retention_s

    def progress(self, batch_id: int) -> Progress:
        """Return the stream's event-time progress after the given micro-batch."""
        batch = self._log.batch(batch_id)
        return Progress(*batch.notes) if batch else Progress()

    def advance(
        self,
        batch_id: int,
        merge_entries: Callable[[DataFrame], DataFrame],
        watermark_limit_s: int | None = None,
    ) -> DataFrame:
        """Apply ``merge_entries`` to the buffered entries, then commit and return the result.

        If the batch is already committed, its stored result is returned. The watermark does not
        advance past ``watermark_limit_s``.
        """
        if not self._log.batch(batch_id):
            previous_progress = self.progress(batch_id - 1)
            buffered = self._log.read(batch_id - 1).filter(
                ~seen_before(previous_progress.closed_s(self._held_s))
            )
            staged = self._log.stage(
                merge_entries(buffered).select(*self._log.schema.names), batch_id
            )
            max_times = list(
                map(
                    max,
                    previous_progress,
                    _get_max_snapshot_times(self._log.read_folders([staged.folder])),
                )
            )
            watermark_s = min(max_times) - self._lateness_s
            watermark_s = (
                watermark_s
                if watermark_limit_s is None
                else min(watermark_s, watermark_limit_s)
            )
            new_progress = Progress(
                *max_times, max(watermark_s, previous_progress.watermark_s)
            )
            self._log.commit(staged._replace(notes=new_progress))
        for expired_folder in self._log.folders(batch_id - 1):
            self._log.discard(expired_folder)
        return self._log.read(batch_id)


def _get_max_snapshot_times(entries: DataFrame) -> list[int]:
    snapshot_s = unix_seconds("timestamp")
    max_times = entries.agg(
        *[F.max(when(col("direction") == d, snapshot_s)) for d in DIRECTIONS]
    )
    return [max_time or 0 for max_time in max_times.first()]
