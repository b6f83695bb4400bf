"""Tables that are updated incrementally after every micro-batch.

The updates are idempotent and order-independent, so these jobs need no watermark and accept
arbitrarily late messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    inline_outer,
    min_by,
    rank,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from trackside.operators.parsing import explode_board_entries
from trackside.operators.skew import SkewAwareLookup
from trackside.schemas import ARRIVAL, INSTANT, INT, LATE_THRESHOLD_S, TEXT, make_struct
from trackside.scratch import cached
from trackside.sources.batch_log import BatchLog
from trackside.sources.tables import KeyedTable
from trackside.streaming.runtime import PROCESSING_TIME_TRIGGER, Trigger, for_each_batch

# Retain recent versions of the live boards for readers that are still using them.
_RETAINED_VERSIONS = 10
_BATCHES_PER_COMPACTION = 60


def compact_periodically(table: KeyedTable, batch_id: int) -> None:
    """Vacuum and compact every ``_BATCHES_PER_COMPACTION`` batches to limit the table's layers."""
    if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
        # Vacuum first, so superseded files remain readable until the next compaction.
        table.vacuum()
        table.compact()


class LiveBoards:
    """Maintains the latest board per station and direction, merging boards from the same second."""

    _BOARD = ("id", "direction", "timestamp")
    _STORED = make_struct(
        id=TEXT,
        direction=TEXT,
        timestamp=INSTANT,
        trains=ArrayType(make_struct(vehicle=TEXT, delay_s=INT)),
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = BatchLog(spark, path, self._STORED)

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start updating the table from ``messages``."""
        entries = explode_board_entries(
            messages, ["id", "timestamp", "vehicle", "delay_s"], outer=True
        )
        valid_entries = entries.dropna(subset=self._BOARD).select(
            *self._BOARD, "vehicle", "delay_s"
        )
        return for_each_batch(valid_entries, self._update, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the boards as of the last micro-batch, with their vehicles and delay metrics."""
        delays = col("trains.delay_s")
        return self._versions.read(self._versions.latest()).select(
            *self._BOARD,
            col("trains.vehicle").alias("vehicles"),
            size(F.filter(delays, lambda delay: delay >= LATE_THRESHOLD_S)).alias(
                "late_vehicles"
            ),
            array_max(delays).alias("max_delay_s"),
        )

    def _update(self, entries: DataFrame, batch_id: int) -> None:
        stored_boards = self._versions.read(batch_id - 1)
        train = when(col("vehicle").isNotNull(), struct("vehicle", "delay_s"))
        recency_window = Window.partitionBy("id", "direction").orderBy(
            desc("timestamp")
        )
        # Spark also applies the rank limit before the shuffle, which prunes older boards early.
        boards = (
            entries.unionByName(
                stored_boards.select(*self._BOARD, inline_outer("trains"))
            )
            .groupBy(*self._BOARD, "vehicle")
            .agg(F.max("delay_s").alias("delay_s"))
            .withColumn("age", rank().over(recency_window))
            .filter("age = 1")
            .groupBy(*self._BOARD)
            .agg(sort_array(collect_list(train)).alias("trains"))
        )
        self._versions.write(boards, batch_id)
        for expired_folder in self._versions.folders(batch_id - _RETAINED_VERSIONS):
            self._versions.discard(expired_folder)


class UnusualDelays:
    """Flags arrivals whose delay exceeds their station's baseline.

    ``baseline`` has rows of ``(id, usual_delay_s)``, and is read once when the job starts.
    """

    _ARRIVAL = ("id", "vehicle", "timearr")
    _FLAG = make_struct(
        id=TEXT,
        vehicle=TEXT,
        timearr=INSTANT,
        usual_delay_s=INT,
        first_flagged=INSTANT,
        max_delay_s=INT,
    )

    def __init__(self, spark: SparkSession, path: str, baseline: DataFrame) -> None:
        listed_at = col("timearr")
        self._table = KeyedTable(
            spark, path, self._FLAG, self._ARRIVAL, "service_date", listed_at
        )
        self._baseline = baseline

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start flagging arrivals."""
        baseline_lookup = SkewAwareLookup(self._baseline, ["id"])
        columns = ["timestamp", "id", "vehicle", "listed_at", "delay_s"]
        entries = explode_board_entries(messages, columns, [ARRIVAL]).dropna(
            subset=columns
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            flagged_arrivals = baseline_lookup.join_to(batch_df).filter(
                col("delay_s") > col("usual_delay_s")
            )
            column_mapping = {
                "listed_at": "timearr",
                "timestamp": "first_flagged",
                "delay_s": "max_delay_s",
            }
            self._merge(
                self._combined(flagged_arrivals.withColumnsRenamed(column_mapping))
            )
            compact_periodically(self._table, batch_id)

        return for_each_batch(entries, process_batch, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the flagged arrivals, with when each was first flagged and its maximum delay."""
        return self._table.read()

    def _combined(self, flags: DataFrame) -> DataFrame:
        return flags.groupBy(*self._ARRIVAL).agg(
            min_by("usual_delay_s", "first_flagged").alias("usual_delay_s"),
            F.min("first_flagged").alias("first_flagged"),
            F.max("max_delay_s").alias("max_delay_s"),
        )

    def _merge(self, flags: DataFrame) -> None:
        with cached(flags):
            if dates := self._table.dates_of(flags):
                stored_flags = self._table.read(dates).join(
                    flags, list(self._ARRIVAL), "left_semi"
                )
                self._table.upsert(self._combined(flags.unionByName(stored_flags)))
