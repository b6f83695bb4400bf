"""Poll the API for each listed station's boards and publish the complete pairs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.times import MINUTE_S
from trackside.operators.polling import (
    answers,
    filter_complete_polls,
    build_poll_requests,
    to_messages,
)
from trackside.scratch import write_and_reload
from trackside.sources.api import Api
from trackside.sources.topics import Topic
from trackside.streaming.runtime import Trigger, for_each_batch

EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}


def fetch_boards(requests: DataFrame, api: Api, path: str) -> DataFrame:
    """Write each request's response or error to ``path`` and return the written rows."""
    return write_and_reload(answers(requests, api.attempts(requests)), path)


def poll_and_publish(requests: DataFrame, api: Api, topic: Topic) -> None:
    """Fetch and publish both boards for each station, skipping stations missing either one."""
    topic.publish(
        to_messages(filter_complete_polls(answers(requests, api.attempts(requests))))
    )


def poll_once(station_list: DataFrame, api: Api, topic: Topic) -> None:
    """Run a single poll cycle for the current minute."""
    cycle_no = lit(int(time.time()) // MINUTE_S).cast("long")
    poll_and_publish(
        build_poll_requests(station_list).withColumn("cycle_no", cycle_no), api, topic
    )


def start_poller(
    spark: SparkSession,
    read_station_list: Callable[[], DataFrame],
    api: Api,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Start a streaming query that runs one poll cycle per trigger.

    Cycles never overlap, and missed cycles are not backfilled. The station list is reloaded on
    every cycle, so changes take effect without a restart.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return for_each_batch(
        ticks,
        lambda _df, _batch_id: poll_once(read_station_list(), api, topic),
        checkpoint,
        trigger,
    )
