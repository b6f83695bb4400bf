"""Topic health reports: partition skew, offset gaps and late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    octet_length,
    when,
)

from trackside.functions.times import MINUTE_S, period_start, plus_seconds
from trackside.operators.ordering import OrderedRows
from trackside.operators.progress import (
    is_behind_watermark,
    progress_by_minute,
    event_times_by_direction,
    with_timing,
)
from trackside.operators.skew import SkewAwareLookup
from trackside.schemas import MESSAGE_ID
from trackside.scratch import materialize


def topic_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's share of messages per minute, including idle partitions."""
    keys = ["msg_partition", "minute_start"]
    partition_stats = materialize(
        messages.withColumn("minute_start", period_start("appended_at", MINUTE_S))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.sum(octet_length("value")).alias("value_bytes"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    # Safe to collect: the partition count is a topic setting and doesn't grow with message volume.
    partitions = partition_stats.agg(collect_set("msg_partition")).scalar()
    share = (col("messages") / col("total")).alias("message_share")
    return (
        partition_stats.groupBy("minute_start")
        .agg(F.sum("messages").alias("total"))
        .withColumn("partitions", partitions)
        .select("minute_start", "total", explode("partitions").alias("msg_partition"))
        .join(partition_stats, keys, "left")
        .fillna(0, ["messages", "value_bytes"])
        .select(*keys, "messages", "value_bytes", "last_offset", share)
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the append times of the adjacent messages.

    A gap starting at offset 0 is marked ``expired``: retention deleted it. In an archive or another
    copy of the topic, any other gap indicates possible message loss.
    """
    offsets = messages.select(*MESSAGE_ID, "appended_at")
    expected_offset = coalesce(col("previous.msg_offset") + 1, lit(0))
    return (
        OrderedRows(offsets, ["msg_partition"], ["msg_offset"])
        .with_previous(["msg_offset", "appended_at"])
        .select(
            "msg_partition",
            expected_offset.alias("first_offset"),
            (col("msg_offset") - expected_offset).alias("offsets"),
            col("previous.appended_at").alias("appended_before"),
            col("appended_at").alias("appended_after"),
            col("previous").isNull().alias("expired"),
        )
        .filter(col("offsets") > 0)
    )


def lateness_tradeoff(
    messages: DataFrame, candidates_s: Sequence[int] = (0, 30, 60, 120, 300, 600, 900)
) -> DataFrame:
    """Count the messages and entries that would be behind the watermark at each allowed lateness.

    A higher allowed lateness drops less data, but delays every row's load by the same amount.
    """
    has_entries = greatest("arrivals", "departures") > 0
    snapshots = materialize(
        with_timing(messages)
        .filter(has_entries & col("timestamp").isNotNull())
        .fillna(0, ["arrivals", "departures"])
        .groupBy("minute", "timestamp")
        .agg(
            F.count("*").alias("messages"),
            *[F.sum(name).alias(name) for name in ("arrivals", "departures")],
        )
    )
    progress = progress_by_minute(event_times_by_direction(snapshots), lateness_s=0)
    entry_count = col("arrivals") + col("departures")
    late_messages, late_entries = (
        F.sum(when(is_behind_watermark(), count).otherwise(0))
        for count in (col("messages"), entry_count)
    )
    return (
        SkewAwareLookup(progress.select("minute", "watermark_at"), ["minute"])
        .join_to(snapshots)
        .withColumn("lateness_s", explode(lit(list(candidates_s))))
        .withColumn("watermark_at", plus_seconds("watermark_at", -col("lateness_s")))
        .groupBy("lateness_s")
        .agg(
            late_messages.alias("late_messages"),
            late_entries.alias("late_entries"),
            (late_entries / F.sum(entry_count)).alias("late_share"),
        )
    )
