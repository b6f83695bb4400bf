"""Track the topic's watermark in event (snapshot) time and detect late boards.

Progress is measured per calendar minute of append time. It therefore depends only on the messages,
not on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from trackside.functions.times import MINUTE_S, period_index, plus_seconds
from trackside.operators.parsing import with_header
from trackside.schemas import DIRECTIONS


def with_timing(messages: DataFrame) -> DataFrame:
    """Add ``id``, ``timestamp``, both boards' entry counts, and the append-time ``minute``."""
    parsed = with_header(messages, "id", "timestamp", count_entries=True)
    return parsed.withColumn("minute", period_index("appended_at", MINUTE_S))


def event_times_by_direction(timed_messages: DataFrame) -> DataFrame:
    """Return each message's ``minute`` and its event time for each direction that has entries."""
    event_times = [
        when(col(f"{d}s") > 0, col("timestamp")).alias(d) for d in DIRECTIONS
    ]
    return timed_messages.select("minute", *event_times)


def progress_by_minute(event_times: DataFrame, lateness_s: int) -> DataFrame:
    """Compute each minute's ``watermark_at`` and running maximum event time per direction.

    Takes the output of ``event_times_by_direction``. The watermark is the slower direction's maximum
    event time before that minute, minus ``lateness_s``. It is null until both directions have data.
    """
    # This unpartitioned window processes only one row per minute, regardless of message volume.
    minute_window = Window.orderBy("minute")
    prior_minutes = minute_window.rowsBetween(Window.unboundedPreceding, -1)
    arrival, departure = (
        F.max(direction).over(prior_minutes) for direction in DIRECTIONS
    )
    min_progress = when(
        arrival.isNotNull() & departure.isNotNull(), least(arrival, departure)
    )
    return (
        event_times.groupBy("minute")
        .agg(*[F.max(direction).alias(direction) for direction in DIRECTIONS])
        .select(
            "minute",
            plus_seconds(min_progress, -lateness_s).alias("watermark_at"),
            *[
                F.max(direction).over(minute_window).alias(direction)
                for direction in DIRECTIONS
            ],
        )
    )


def is_behind_watermark() -> Column:
    """Check whether a ``with_timing`` message has entries and is older than its ``watermark_at``."""
    return (greatest("arrivals", "departures") > 0) & (
        col("timestamp") < col("watermark_at")
    )
