"""Streaming jobs that archive a topic, deduplicate it, or filter its future-dated boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.times import HOUR_S, plus_seconds, utc_date, utc_hour
from trackside.operators.parsing import with_header
from trackside.operators.upserts import materialize_with_time_filter
from trackside.schemas import INSTANT, MESSAGE, TEXT, extended, make_struct
from trackside.sources.batch_log import BatchLog
from trackside.sources.tables import KeyedTable
from trackside.sources.topics import is_end_record
from trackside.streaming.live_tables import compact_periodically
from trackside.streaming.runtime import PROCESSING_TIME_TRIGGER, Trigger, for_each_batch

ARCHIVE_PARTITION_COLUMNS = ("append_date", "append_hour")


def dated_messages(messages: DataFrame) -> DataFrame:
    """Drop end records and add archive partition columns for the UTC append date and hour."""
    return messages.filter(~is_end_record()).withColumns(
        {"append_date": utc_date("appended_at"), "append_hour": utc_hour("appended_at")}
    )


def _filter_by_future_timestamp(
    messages: DataFrame, ahead_s: int, keep_future: bool
) -> DataFrame:
    is_future = (col("timestamp") > plus_seconds("appended_at", ahead_s)).eqNullSafe(
        True
    )
    return (
        with_header(messages, "timestamp")
        .filter(is_future == keep_future)
        .select(*messages.columns)
    )


def future_boards(messages: DataFrame, ahead_s: int = HOUR_S) -> DataFrame:
    """Return messages whose snapshot time is over ``ahead_s`` seconds after their append time."""
    return _filter_by_future_timestamp(messages, ahead_s, True)


def drop_future_boards(messages: DataFrame, ahead_s: int = HOUR_S) -> DataFrame:
    """Filter out ``future_boards``, which would advance the watermark past subsequent messages."""
    return _filter_by_future_timestamp(messages, ahead_s, False)


class MessageDeduplicator:
    """Deduplicates messages by value, adding ``digest``, ``timestamp`` and station ``id`` columns.

    Messages without a snapshot time are dropped. Duplicates share a snapshot time, so digests
    are partitioned by date and each micro-batch reads only those in its own time range.
    Messages are deduplicated no matter how late they arrive.
    """

    _PASSED = extended(MESSAGE, digest=TEXT, timestamp=INSTANT, id=TEXT)
    _SEEN = make_struct(digest=TEXT, timestamp=INSTANT)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._passed = BatchLog(spark, f"{path}/messages", self._PASSED)
        key_cols = self._SEEN.names
        time_col = col("timestamp")
        self._seen = KeyedTable(
            spark, f"{path}/digests", self._SEEN, key_cols, "snapshot_date", time_col
        )

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query that writes deduplicated messages to ``<path>/messages``."""
        parsed = with_header(messages, "timestamp", "id").dropna(subset=["timestamp"])
        hashed = parsed.withColumn("digest", sha2("value", 256)).select(
            *self._PASSED.names
        )
        return for_each_batch(hashed, self._advance, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the deduplicated messages written so far."""
        return self._passed.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped, time_filter = materialize_with_time_filter(
            batch_df.dropDuplicates(["digest"])
        )
        seen_digests = self._seen.read(self._seen.dates_of(deduped)).filter(time_filter)
        self._passed.write(deduped.join(seen_digests, "digest", "left_anti"), batch_id)
        # Read the digests back from the written batch so a retry completes a partial attempt.
        self._seen.upsert(self._passed.read(batch_id))
        compact_periodically(self._seen, batch_id)
