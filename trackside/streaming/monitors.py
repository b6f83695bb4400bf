"""A common interface and registry for the jobs that consume the topic alongside the main job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackside.schemas import MESSAGE
from trackside.sources.batch_log import empty_dataframe
from trackside.streaming import topic_jobs, windows
from trackside.streaming.alerts import DelayAlerts, SilenceAlerts
from trackside.streaming.lateness import LateMessageSplitter
from trackside.streaming.live_tables import LiveBoards
from trackside.streaming.pairs import PairLog, pair_streams
from trackside.streaming.runtime import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    append_to_parquet,
)


class Monitor(Protocol):
    """A streaming job that writes its results to its own directory."""

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start consuming ``messages``, or resume if ``checkpoint`` has saved progress."""

    def read(self) -> DataFrame:
        """Return the results so far. Works from any session, even while the job is running."""


MonitorFactory = Callable[..., Monitor]
"""Creates a monitor from a session, an output path and monitor-specific keyword arguments."""


class ParquetSinkMonitor:
    """A monitor that writes each row that ``transform`` emits to Parquet, exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        transform: Callable[..., DataFrame],
        partition_by: Sequence[str] = (),
        **transform_kwargs: int,
    ) -> None:
        self._spark = spark
        self._path = path
        self._transform = partial(transform, **transform_kwargs)
        self._partition_by = partition_by
        self._schema: StructType | None = None

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start appending the transformed rows to Parquet."""
        output_df = self._transform(messages)
        self._schema = output_df.schema
        return append_to_parquet(
            output_df, self._path, checkpoint, trigger, self._partition_by
        )

    def read(self) -> DataFrame:
        """Return all rows emitted so far."""
        schema = (
            self._schema
            or self._transform(empty_dataframe(self._spark, MESSAGE)).schema
        )
        return self._spark.read.schema(schema.toDDL()).parquet(self._path)


MONITORS: dict[str, MonitorFactory] = {
    "archive": partial(
        ParquetSinkMonitor,
        transform=topic_jobs.dated_messages,
        partition_by=topic_jobs.ARCHIVE_PARTITION_COLUMNS,
    ),
    "distinct_messages": topic_jobs.MessageDeduplicator,
    "future_boards": partial(ParquetSinkMonitor, transform=topic_jobs.future_boards),
    "pairs": PairLog,
    "joined_streams": partial(ParquetSinkMonitor, transform=pair_streams),
    "delay_windows": partial(ParquetSinkMonitor, transform=windows.delay_windows),
    "closed_listings": partial(ParquetSinkMonitor, transform=windows.closed_listings),
    "late_boards": LateMessageSplitter,
    "delay_alerts": DelayAlerts,
    "silences": SilenceAlerts,
    "live_boards": LiveBoards,
}
