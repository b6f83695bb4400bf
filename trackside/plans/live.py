"""Run the poller and the board job concurrently, as in production."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackside.jobs.poller import poll_and_publish, start_poller
from trackside.scratch import scratch_folder
from trackside.sources.api import HttpApi
from trackside.sources.datasets import STATION_LIST, load_recorded_runs
from trackside.sources.tables import open_board_table
from trackside.sources.topics import ParquetTopic, Topic, open_topic
from trackside.streaming.board_job import start_board_job
from trackside.streaming.replay import Job, Replay
from trackside.streaming.runtime import running

API_SETTING = "spark.trackside.api"
TOPIC_SETTING = "spark.trackside.topic"
TABLE_SETTING = "spark.trackside.table"
POLLS_SETTING = "spark.trackside.polls"


def live_api_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the poller and the board job from the API to the database, and return the table.

    Configured by ``spark.trackside.api``, ``.topic``, ``.table`` and ``.polls`` (the number of
    polls, 5 by default). The topic and table default to new scratch directories.

    If no API, topic or table is set, this is a dry run that replays ``poll_responses`` through
    scratch directories. Setting a topic or table without an API raises ``ValueError``, so recorded
    boards are never written to a real topic or table.
    """
    url = spark.conf.get(API_SETTING, None)
    configured_keys = [
        key for key in (TOPIC_SETTING, TABLE_SETTING) if spark.conf.get(key, None)
    ]
    if configured_keys and not url:
        raise ValueError(
            f"{configured_keys[0]} is set, so {API_SETTING} must be set too"
        )
    folder = scratch_folder(spark, "live")
    topic = open_topic(spark, spark.conf.get(TOPIC_SETTING, f"{folder}/topic"))
    table = open_board_table(spark, spark.conf.get(TABLE_SETTING, f"{folder}/table"))

    def start_consumer(messages: DataFrame) -> StreamingQuery:
        return start_board_job(
            messages, table, f"{folder}/rejects", f"{folder}/consumer"
        )

    def start_producer() -> StreamingQuery:
        api = HttpApi(url, f"{folder}/attempts")
        read_station_list = partial(STATION_LIST.read, spark, data_dir)
        return start_poller(spark, read_station_list, api, topic, f"{folder}/poller")

    if url:
        sentinel_topic = ParquetTopic(spark, f"{folder}/ending")
        _poll_and_consume(
            start_producer,
            topic,
            start_consumer,
            sentinel_topic,
            int(spark.conf.get(POLLS_SETTING, "5")),
        )
    else:
        poll_and_publish(*load_recorded_runs(spark, data_dir), topic)
        Replay(topic.read(), end_records=1).run(start_consumer)
    return table.read()


def _poll_and_consume(
    start_producer: Callable[[], StreamingQuery],
    topic: Topic,
    start_consumer: Job,
    sentinel_topic: ParquetTopic,
    num_polls: int,
) -> None:
    """Consume while polling. ``sentinel_topic`` hides the end marker from other consumers."""
    with running(
        start_consumer(topic.stream().unionByName(sentinel_topic.stream()))
    ) as drain:
        # Resolve the "latest" starting offsets before polling, so the first poll is not missed.
        drain()
        poller = start_producer()
        with running(poller):
            while not poller.awaitTermination(1):
                if poller.lastProgress and poller.lastProgress.batchId + 1 >= num_polls:
                    break
        drain()
        sentinel_topic.close()
        drain()
