"""Replay a stored backlog through a streaming job.

A backlog cannot simply be read as a file stream. Its files are not ordered by time, so a
watermark would drop most of it as late, and processing it in one micro-batch would load all of it
into state. ``Replay`` partitions it into time slices and feeds them to the job one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    percentile_approx,
    size,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.times import plus_seconds
from trackside.operators.parsing import with_header
from trackside.schemas import MESSAGE
from trackside.scratch import scratch_folder, write_parquet
from trackside.session import (
    shuffle_partitions,
    small_task_settings,
    temporary_settings,
)
from trackside.sources.files import Folder
from trackside.sources.topics import ParquetTopic, create_end_record
from trackside.streaming.runtime import (
    LATENESS_S,
    drain_and_stop,
    running,
    build_stream_settings,
)

Job = Callable[[DataFrame], StreamingQuery | Sequence[StreamingQuery]]
"""Starts one or more queries on a stream of messages."""

Schedule = Callable[[DataFrame], DataFrame]
"""Adds ``due_at`` to messages: the timestamp that determines their delivery order."""

# Maximum messages per slice, which roughly bounds the size of a job's state.
STATE_BUDGET_SETTING = "spark.trackside.replay.stateMessages"
_STATE_MESSAGES_PER_PARTITION = 20_000
_MIN_SLICES = 2
_SAMPLES_PER_SLICE = 200
# A row group cannot be split across tasks, so write small files to distribute a slice evenly.
_SMALL_FILES_CONF = {"spark.sql.files.maxRecordsPerFile": "5000"}


def in_snapshot_order(messages: DataFrame) -> DataFrame:
    """Schedule messages by snapshot time, so that none is late."""
    due_at = coalesce("timestamp", "appended_at")
    return with_header(messages, "timestamp").withColumn("due_at", due_at)


def in_arrival_order(messages: DataFrame) -> DataFrame:
    """Schedule messages by broker append time, so that late messages stay late."""
    return messages.withColumn("due_at", col("appended_at"))


def departures_lagging(messages: DataFrame) -> DataFrame:
    """Schedule by snapshot time, delaying departure boards by half the allowed lateness."""
    lag_s = when(col("departures") > 0, LATENESS_S // 2).otherwise(0)
    due_at = plus_seconds(coalesce("timestamp", "appended_at"), lag_s)
    return with_header(messages, "timestamp", count_entries=True).withColumn(
        "due_at", due_at
    )


class Replay:
    """A backlog of messages, partitioned into slices of roughly equal size.

    ``slices`` is a minimum, increased as needed to keep each within ``STATE_BUDGET_SETTING``. The
    last data slice includes the first of the ``end_records``, which makes a job flush its buffered
    state. A job with a Spark watermark needs a second end record, because Spark applies the new
    watermark one micro-batch later.
    """

    def __init__(
        self,
        messages: DataFrame,
        schedule: Schedule = in_snapshot_order,
        slices: int = _MIN_SLICES,
        end_records: int = 2,
    ) -> None:
        self.spark = spark = messages.sparkSession
        self._folder = Folder(spark, scratch_folder(spark, "replay"))
        self._topic = ParquetTopic(spark, self._folder / "topic")

        message_count = messages.count()
        default_budget = shuffle_partitions(spark) * _STATE_MESSAGES_PER_PARTITION
        state_budget = int(spark.conf.get(STATE_BUDGET_SETTING, str(default_budget)))
        slices = max(_MIN_SLICES, slices, ceil(message_count / state_budget))
        boundaries = (
            _estimate_slice_boundaries(messages, message_count, schedule, slices)
            if message_count
            else []
        )
        self._write_slices(schedule(messages), boundaries, end_records)
        slice_folders = self._folder.glob("backlog/slice=*")
        self._waiting = sorted(int(name.rpartition("=")[2]) for name in slice_folders)
        self._settings = {
            **build_stream_settings(spark, self._folder.path, message_count / slices),
            **small_task_settings(spark),
            # The next slice follows immediately and applies the new watermark anyway.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }

    def _write_slices(
        self, scheduled_messages: DataFrame, boundaries: list[int], end_records: int
    ) -> None:
        due_s = unix_seconds("due_at")
        passed_boundaries = F.filter(
            lit(boundaries).cast("array<long>"), lambda boundary: boundary <= due_s
        )
        sliced_messages = scheduled_messages.select(
            *MESSAGE.names, size(passed_boundaries).alias("slice")
        )
        if end_records:
            end_slice_id = explode(
                lit(list(range(len(boundaries), len(boundaries) + end_records)))
            )
            sliced_messages = sliced_messages.unionByName(
                create_end_record(self.spark).withColumn("slice", end_slice_id)
            )
        with temporary_settings(
            self.spark, _SMALL_FILES_CONF | small_task_settings(self.spark)
        ):
            write_parquet(
                sliced_messages, self._folder / "backlog", partition_by=["slice"]
            )

    def deliver(self) -> None:
        """Publish the next pending slice, if any, to the topic for the next run to consume."""
        for name in [f"slice={slice_id}" for slice_id in self._waiting[:1]]:
            if self._folder.has(f"backlog/{name}"):
                self._folder.rename(f"backlog/{name}", f"topic/{name}")

    def run(self, *jobs: Job, slices: int | None = None) -> None:
        """Start the jobs, feed them ``slices`` slices (all remaining by default), and stop them.

        Dependent jobs must be listed upstream first. On an object store, renames are not atomic and
        a running job could read a partial slice, so each job is restarted for every slice. The copy
        of the backlog is deleted after the last slice.
        """
        with ExitStack() as stack:
            if self._folder.renames_atomically():
                drain_callbacks = [
                    stack.enter_context(running(self._start(job))) for job in jobs
                ]
            else:
                drain_callbacks = [
                    lambda job=job: drain_and_stop(self._start(job)) for job in jobs
                ]
            for _ in self._waiting[:slices]:
                self.deliver()
                for drain in drain_callbacks:
                    drain()
                del self._waiting[0]
        if not self._waiting:
            self._folder.remove("topic")

    def _start(self, job: Job) -> StreamingQuery | Sequence[StreamingQuery]:
        with temporary_settings(self.spark, self._settings):
            return job(self._topic.stream())


def _estimate_slice_boundaries(
    messages: DataFrame, message_count: int, schedule: Schedule, slices: int
) -> list[int]:
    """Estimate the boundaries between slices, in epoch seconds.

    Every message is delivered regardless of the boundaries, so a small sample is sufficient.
    """
    sampled_messages = messages.sample(
        min(1.0, _SAMPLES_PER_SLICE * slices / message_count), seed=1
    )
    quantiles = [slice_id / slices for slice_id in range(1, slices)]
    return (
        schedule(sampled_messages)
        .agg(percentile_approx(unix_seconds("due_at"), quantiles))
        .first()[0]
    )
