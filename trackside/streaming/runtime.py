"""Shared streaming utilities for event time, sinks and query lifecycle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trackside.session import (
    PARQUET_TIMESTAMPS,
    POSIX_CHECKPOINTS,
    ROCKSDB_STATE,
    shuffle_partitions,
)
from trackside.sources.files import Folder
from trackside.sources.topics import end_record_timestamp, is_end_record

Trigger = Mapping[str, Any]
"""Arguments for ``DataStreamWriter.trigger``."""

PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

LATENESS_S = 60
EVENT_TIME = "event_time"

# Messages per state partition per micro-batch. Below the minimum, a partition isn't worth its
# fixed overhead; above the maximum, its state should move off-heap.
_MIN_MESSAGES_PER_PARTITION = 2_000
_MAX_ON_HEAP_MESSAGES = 20_000


def build_stream_settings(
    spark: SparkSession, checkpoint: str, messages_per_batch: float
) -> dict[str, str]:
    """Build Spark settings for a new stream, sized for the expected ``messages_per_batch``.

    A stream's partition count is fixed on its first run, and small partitions are never coalesced.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions_for_cores = min(
        cores, ceil(messages_per_batch / _MIN_MESSAGES_PER_PARTITION)
    )
    partitions_for_heap = ceil(messages_per_batch / _MAX_ON_HEAP_MESSAGES)
    num_partitions = min(
        shuffle_partitions(spark), max(1, partitions_for_cores, partitions_for_heap)
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        **PARQUET_TIMESTAMPS,
        **(ROCKSDB_STATE if partitions_for_heap > min(cores, num_partitions) else {}),
        **(POSIX_CHECKPOINTS if Folder(spark, checkpoint).is_posix() else {}),
    }


def apply_watermark(
    df: DataFrame, required_columns: Sequence[str], lateness_s: int
) -> DataFrame:
    """Drop rows with a null ``timestamp`` or required column, and add a watermarked ``EVENT_TIME``.

    A topic's end record is always kept. It advances the watermark past every real row. The
    watermark never passes the end record itself, so it never appears in watermark-triggered output.
    """
    not_null_checks = [
        col(name).isNotNull() for name in ("timestamp", *required_columns)
    ]
    # Spark's initial watermark is the epoch itself, and would drop a snapshot time of exactly 0.
    snapshot_time = col("timestamp") + expr("INTERVAL 1 MILLISECOND")
    return (
        df.filter(least(lit(True), *not_null_checks) | is_end_record())
        .withColumn(
            EVENT_TIME,
            when(is_end_record(), end_record_timestamp()).otherwise(snapshot_time),
        )
        .withWatermark(EVENT_TIME, f"{lateness_s} seconds")
    )


def _create_stream_writer(
    df: DataFrame, checkpoint: str, trigger: Trigger
) -> DataStreamWriter:
    writer = df.writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger)


def append_to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start appending a stream to a Parquet directory with exactly-once semantics."""
    writer = (
        _create_stream_writer(df, checkpoint, trigger)
        .format("parquet")
        .partitionBy(*partition_by)
    )
    return writer.start(path)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    Delivery is at-least-once: the last micro-batch is reprocessed after a failure.
    """
    return (
        _create_stream_writer(df, checkpoint, trigger)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def running(
    queries: StreamingQuery | Sequence[StreamingQuery],
) -> Iterator[Callable[[], None]]:
    """Yield a function that blocks until the queries have processed all available data.

    The queries are stopped on exit. Dependent queries must be listed upstream first.
    """
    queries = [queries] if isinstance(queries, StreamingQuery) else queries

    def drain() -> None:
        for query in queries:
            query.processAllAvailable()

    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)
        yield drain


def drain_and_stop(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait until the queries have processed all available data, then stop them."""
    with running(queries) as drain:
        drain()
