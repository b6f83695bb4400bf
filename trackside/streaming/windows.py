"""Windowed aggregations over snapshot time. Each row is emitted once, after its window closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, session_window

from trackside.operators.parsing import explode_board_entries
from trackside.operators.stops import is_late
from trackside.streaming.runtime import EVENT_TIME, LATENESS_S, apply_watermark


def delay_windows(
    messages: DataFrame,
    length_s: int = 300,
    step_s: int = 60,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Aggregate delay statistics per station and direction over sliding windows."""
    columns = ["timestamp", "id", "delay_s"]
    window = F.window(EVENT_TIME, f"{length_s} seconds", f"{step_s} seconds")
    return (
        apply_watermark(explode_board_entries(messages, columns), columns, lateness_s)
        .groupBy("id", "direction", window)
        .agg(
            col("window.start").alias("window_start"),
            count("*").alias("entries"),
            count_if(is_late()).alias("late_entries"),
            avg("delay_s").alias("mean_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
        .drop("window")
    )


def closed_listings(
    messages: DataFrame, gap_s: int = 180, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Summarize each listing of a train on a board, using session windows with a ``gap_s`` gap.

    Entries are first aggregated to one row per snapshot, so an open listing needs only a small,
    constant amount of state regardless of its duration.
    """
    listing_key = ("id", "vehicle", "direction")
    entries = explode_board_entries(messages, ["timestamp", "id", "vehicle", "delay_s"])
    snapshots = (
        apply_watermark(entries, listing_key, lateness_s)
        .groupBy(*listing_key, "timestamp", EVENT_TIME)
        .agg(F.max("delay_s").alias("delay_s"))
    )
    return (
        snapshots.groupBy(*listing_key, session_window(EVENT_TIME, f"{gap_s} seconds"))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            count("*").alias("snapshots"),
            max_by("delay_s", "timestamp").alias("final_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
        .drop("session_window")
    )
