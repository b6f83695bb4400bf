"""Route late boards to a side output instead of dropping them.

Spark's watermark drops late rows silently, and which rows it drops depends on micro-batch
boundaries. ``LateMessageSplitter`` uses a deterministic watermark derived only from the messages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.times import seconds_between
from trackside.operators.parsing import explode_board_counts
from trackside.operators.progress import (
    is_behind_watermark,
    progress_by_minute,
    event_times_by_direction,
    with_timing,
)
from trackside.operators.skew import SkewAwareLookup
from trackside.schemas import (
    INSTANT,
    INT,
    LONG,
    MESSAGE,
    MESSAGE_ID,
    TEXT,
    extended,
    make_struct,
)
from trackside.scratch import cached
from trackside.sources.batch_log import BatchLog
from trackside.streaming.runtime import (
    PROCESSING_TIME_TRIGGER,
    LATENESS_S,
    Trigger,
    for_each_batch,
)

_CLASSIFIED_MESSAGE_SCHEMA = extended(
    MESSAGE,
    id=TEXT,
    timestamp=INSTANT,
    arrivals=INT,
    departures=INT,
    watermark_at=INSTANT,
)
# One row per minute of append time: its watermark, and each direction's max event time by its end.
_PROGRESS_SCHEMA = make_struct(
    minute=LONG, watermark_at=INSTANT, arrival=INSTANT, departure=INSTANT
)


class _ProgressBatchRange(NamedTuple):
    """The range of minutes covered by a progress batch.

    A batch stores every minute from ``first_minute`` on, plus one aggregate of the preceding
    minutes. Those are stored in batch ``earlier``, which links back in turn; -1 ends the chain.
    """

    first_minute: int
    earlier: int


class LateMessageSplitter:
    """Splits a stream, read in append order, into late messages and all others.

    A direction's progress is its maximum snapshot time among the boards appended in earlier
    minutes. A board is late if it is more than ``lateness_s`` behind the slower direction.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness_s: int = LATENESS_S
    ) -> None:
        self._judged = BatchLog(
            spark, f"{path}/messages", _CLASSIFIED_MESSAGE_SCHEMA, divided_by="verdict"
        )
        self._progress = BatchLog(spark, f"{path}/progress", _PROGRESS_SCHEMA)
        self._lateness_s = lateness_s

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start classifying ``messages`` as late or passed."""
        return for_each_batch(messages, self._judge, checkpoint, trigger)

    def passed(self) -> DataFrame:
        """Return a stream of the non-late messages, with the ``watermark_at`` applied to each."""
        return self._judged.stream("passed").select(*MESSAGE.names, "watermark_at")

    def late_messages(self) -> DataFrame:
        """Return the late messages so far, with their raw payload and the watermark they missed."""
        return self._judged.read(part="late")

    def read(self) -> DataFrame:
        """Return one row per late board, with its lag behind the watermark and its entry count."""
        boards = (
            self.late_messages()
            .select("*", explode_board_counts())
            .filter(col("entries") > 0)
        )
        return boards.select(
            *MESSAGE_ID,
            "direction",
            "id",
            "timestamp",
            "watermark_at",
            seconds_between("timestamp", "watermark_at").alias("behind_s"),
            col("entries").cast("long"),
        )

    def late_entry_count(self) -> int:
        """Return the number of entries excluded as late."""
        return self.read().agg(F.sum("entries")).first()[0] or 0

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_timing(batch_df)) as messages:
            self._record_progress(event_times_by_direction(messages), batch_id)
            watermarks = self._progress.read(batch_id).select("minute", "watermark_at")
            classification = (
                when(is_behind_watermark(), "late").otherwise("passed").alias("verdict")
            )
            with_watermarks = SkewAwareLookup(watermarks, ["minute"]).join_to(messages)
            self._judged.write(
                with_watermarks.select(
                    *_CLASSIFIED_MESSAGE_SCHEMA.names, classification
                ),
                batch_id,
            )

    def _record_progress(self, event_times: DataFrame, batch_id: int) -> None:
        """Recompute and write progress from the micro-batch's earliest minute on, however old."""
        (first_minute,) = event_times.agg(F.min("minute")).first()
        folders_to_read = []
        earlier_batch_id = batch_id - 1
        while batch := self._progress.batch(earlier_batch_id):
            folders_to_read.append(batch.folder)
            batch_range = _ProgressBatchRange(*batch.notes)
            first_minute = (
                batch_range.first_minute if first_minute is None else first_minute
            )
            if batch_range.first_minute <= first_minute:
                break
            earlier_batch_id = batch_range.earlier
        batch_range = _ProgressBatchRange(first_minute or 0, earlier_batch_id)
        clamped_minute = greatest("minute", lit(batch_range.first_minute - 1))
        stored_progress = self._progress.read_folders(folders_to_read).withColumn(
            "minute", clamped_minute
        )
        stored_progress = stored_progress.drop("watermark_at")
        progress = progress_by_minute(
            event_times.unionByName(stored_progress), self._lateness_s
        )
        self._progress.write(progress, batch_id, batch_range)
