"""Tests for Parquet topic partitions and offsets, and for the republishing jobs."""

from __future__ import annotations

import json

from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.building import arrival, make_board, messages, values
from trackside.jobs.republishing import rekey_by_station, route_and_quarantine
from trackside.operators import skew
from trackside.operators.encoding import keyed_by_station
from trackside.reports.topic_health import topic_offset_gaps, topic_partition_load
from trackside.schemas import LONG, MESSAGE_ID
from trackside.sources.topics import ParquetTopic
from trackside.streaming.runtime import append_to_parquet, drain_and_stop


def test_repeated_multi_task_publish_keeps_partition_count_and_contiguous_offsets(
    spark, tmp_path
):
    df = spark.range(200, numPartitions=4).selectExpr(
        "binary(string(nullif(id % 7, 0))) AS key", "binary(string(id)) AS value"
    )
    for num_partitions in (3, 3, 50):
        topic = ParquetTopic(spark, str(tmp_path), num_partitions)
        topic.publish(df)
    stored_df = topic.read()
    assert stored_df.select(*MESSAGE_ID).distinct().count() == 600
    assert topic_offset_gaps(stored_df).isEmpty()
    assert set(values(topic_partition_load(stored_df), "msg_partition")) == {
        (0,),
        (1,),
        (2,),
    }
    assert stored_df.select("key", "msg_partition").dropna().distinct().count() == 6


def test_rekeyed_topic_delivers_hot_key_in_order(spark, tmp_path):
    count = 400_000
    payload = json.dumps({"stationinfo": {"id": "HUB"}}).encode()
    hot_key_df = spark.range(count, numPartitions=4).select(
        (col("id") % 3).alias("msg_partition"),
        col("id").alias("msg_offset"),
        timestamp_seconds(count - col("id")).alias("appended_at"),
        lit(b"arrival").alias("key"),
        lit(payload).alias("value"),
    )
    # The truncated message is synthetic test data.
    no_station_df = messages(spark, b"{", b"{}")
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    rekey_by_station(hot_key_df.union(no_station_df), topic, f"{tmp_path}/aside")

    stream = topic.stream(sequence_no=LONG, source_offset=LONG)
    drain_and_stop(
        append_to_parquet(stream, f"{tmp_path}/consumed", f"{tmp_path}/state")
    )
    in_order = f"sequence_no = msg_offset + 1 AND sequence_no = {count} - source_offset"
    assert spark.read.parquet(f"{tmp_path}/consumed").filter(in_order).count() == count
    rejects = values(spark.read.parquet(f"{tmp_path}/aside"), "reason", "value")
    assert rejects == [("bad_json", b"{"), ("no_station", b"{}")]


def test_rekeying_distributes_large_messages_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "TASK_BYTES", 50_000)
    large_df = messages(spark, *[arrival(n, platform="9" * 2000) for n in range(400)])
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    publish = topic.publish
    row_counts = keyed_by_station(large_df)[0].rdd.glom().map(len).collect()

    def publish_spy(df):
        row_counts.extend(df.rdd.glom().map(len).collect())
        publish(df)

    monkeypatch.setattr(topic, "publish", publish_spy)
    rekey_by_station(large_df, topic, f"{tmp_path}/aside")
    assert max(row_counts) < 100
    offsets = values(topic.read(), "source_offset", "msg_offset", "sequence_no")
    assert offsets == [(n, n, n + 1) for n in range(400)]


def test_quarantine_preserves_raw_bytes_and_reasons(spark, tmp_path):
    # The malformed messages are synthetic test data.
    empty_board = json.dumps(make_board("arrival", 5)).encode()
    messages_df = messages(spark, arrival(5), b"\xff", empty_board, b"{}", None)
    route_and_quarantine(messages_df, f"{tmp_path}/all")
    assert values(
        spark.read.parquet(f"{tmp_path}/all/quarantined=true"), "route", "value"
    ) == [
        ("bad_json", b"\xff"),
        ("empty_board", empty_board),
        ("no_board", b"{}"),
        ("no_value", None),
    ]
