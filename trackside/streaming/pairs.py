"""Streaming versions of ``pair_entries``, for consumers that need every pair with low latency.

A pair is emitted by the micro-batch that completes it, and an unmatched entry once its window has
closed. Entries that arrive after that are dropped; an upstream ``LateMessageSplitter`` retains
their boards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackside.operators.pairing import join_sides, pair_stored_entries, with_minute
from trackside.operators.parsing import explode_board_entries
from trackside.schemas import (
    BOARD_ROW,
    BOOLEAN,
    DIRECTIONS,
    INT,
    LONG,
    SHARED_STRUCT,
    SIDE_STRUCT,
    LOAD_TIME_COLUMNS,
    TEXT,
    make_struct,
)
from trackside.sources.batch_log import BatchLog
from trackside.sources.topics import is_end_record
from trackside.streaming.open_minutes import (
    MinuteWindowBuffer,
    seen_before,
    get_timestamped_entries,
)
from trackside.streaming.runtime import (
    PROCESSING_TIME_TRIGGER,
    EVENT_TIME,
    LATENESS_S,
    Trigger,
    for_each_batch,
    apply_watermark,
)

_ORIGIN_SCHEMA = make_struct(
    msg_partition=LONG, msg_offset=LONG, direction=TEXT, entry_no=INT
)
_ENTRY_SCHEMA = StructType(
    [
        *_ORIGIN_SCHEMA,
        *SHARED_STRUCT,
        *SIDE_STRUCT,
        *make_struct(minute=LONG, is_new=BOOLEAN),
    ]
)
_PAIR_SCHEMA = make_struct(
    **{f.name: f.dataType for f in BOARD_ROW if f.name not in LOAD_TIME_COLUMNS},
    sides=TEXT,
)


class PairLog:
    """An append-only log of pairs. Each micro-batch detects its hot keys and salts only those."""

    def __init__(
        self, spark: SparkSession, path: str, lateness_s: int = LATENESS_S
    ) -> None:
        self._minutes = MinuteWindowBuffer(
            spark, f"{path}/waiting", _ENTRY_SCHEMA, lateness_s
        )
        self._pairs = BatchLog(spark, f"{path}/pairs", _PAIR_SCHEMA)

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start pairing arrivals with departures."""
        return for_each_batch(messages, self._advance, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return all pairs and unmatched entries emitted so far, each exactly once."""
        return self._pairs.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = seen_before(self._minutes.progress(batch_id - 1).closed_s())
        new_entries = (
            with_minute(get_timestamped_entries(batch_df))
            .filter(~is_late)
            .withColumn("is_new", lit(True))
        )
        entries = self._minutes.advance(
            batch_id,
            lambda buffered: buffered.withColumn("is_new", lit(False)).unionByName(
                new_entries
            ),
        )
        is_new_expr = "arrival.is_new OR departure.is_new AS is_new"
        pairs = pair_stored_entries(
            entries.filter(~is_end_record()), keep=[is_new_expr]
        )
        is_window_closed = seen_before(self._minutes.progress(batch_id).closed_s())
        should_emit = when(col("sides") == "both", col("is_new")).otherwise(
            is_window_closed
        )
        self._pairs.write(pairs.filter(should_emit).drop("is_new"), batch_id)


def pair_streams(messages: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Return the same rows as ``PairLog`` using a stream-stream join, for use with any sink.

    This reads the source once per direction and processes each join key in a single task. Use
    ``PairLog`` if one train can produce enough entries in a minute to skew the join.
    """

    def build_join_side(direction: str) -> DataFrame:
        entries = explode_board_entries(messages, directions=[direction])
        return with_minute(apply_watermark(entries, [], lateness_s))

    # Joining on the minute already implies this, but Spark needs a range condition to evict state.
    time_range_condition = expr(
        f"arrival.{EVENT_TIME} >= departure.{EVENT_TIME} - INTERVAL 1 MINUTE"
        f" AND arrival.{EVENT_TIME} <= departure.{EVENT_TIME} + INTERVAL 1 MINUTE"
    )
    return join_sides(*map(build_join_side, DIRECTIONS), also=time_range_condition)
