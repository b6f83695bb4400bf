"""Jobs that route, quarantine and rekey topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from trackside.operators.encoding import keyed_by_station
from trackside.operators.parsing import ROUTES_WITH_ENTRIES, route_messages
from trackside.operators.skew import spread
from trackside.scratch import write_and_reload, stored_briefly
from trackside.session import small_task_settings, temporary_settings
from trackside.sources.topics import Topic


def route_and_quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Write each message's route to ``path`` in a single pass and return the written rows.

    Messages without entries go to the ``quarantined=true`` partition with their raw payload. Their
    ``route`` column gives the quarantine reason.
    """
    is_quarantined = ~col("route").isin(*ROUTES_WITH_ENTRIES)
    routes = route_messages(messages).withColumns(
        {"value": when(is_quarantined, col("value")), "quarantined": is_quarantined}
    )
    return write_and_reload(routes, path, partition_by=["quarantined"])


def rekey_by_station(messages: DataFrame, topic: Topic, dead_letter_path: str) -> None:
    """Republish messages keyed by station, dead-lettering those without a station with a reason.

    In a file-backed topic, each station's offsets follow ``sequence_no`` order. A broker
    interleaves writes from the tasks handling a high-volume station, so its consumers should read
    with ``stream(sequence_no=LONG)``.
    """
    spark = messages.sparkSession
    sort_cols = ["key", "sequence_no"]
    with temporary_settings(spark, small_task_settings(spark)):
        rekeyed, rejected = keyed_by_station(messages)
        write_and_reload(rejected, dead_letter_path)
        # Materialize first, because sorting scans its input more than once.
        with stored_briefly(rekeyed) as staged:
            topic.publish(
                spread(staged, sort_cols, in_ranges=True).sortWithinPartitions(
                    *sort_cols
                )
            )
