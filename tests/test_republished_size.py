"""Tests that republishing a large history limits task size and disk usage."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.building import make_arrival_history, values
from trackside.operators import skew
from trackside.operators.encoding import history_to_messages
from trackside.session import small_task_settings, temporary_settings
from trackside.sources.topics import ParquetTopic


def test_messages_are_built_in_small_partitions_and_compressed(
    spark, tmp_path, monkeypatch
):
    history_df = make_arrival_history(spark, 200)
    topic = ParquetTopic(spark, str(tmp_path))
    expected = values(history_to_messages(history_df), "key", "value")
    monkeypatch.setattr(skew, "TASK_BYTES", 20_000)
    messages_df = history_to_messages(history_df)
    assert max(messages_df.rdd.glom().map(len).collect()) < 300
    topic.publish(messages_df)
    assert values(topic.read(), "key", "value") == expected and len(expected) == 2000
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_small_task_settings_never_increase_max_partition_bytes(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    for session_value, should_lower in [
        ("1m", False),
        ("4096", False),
        ("1GB", True),
        ("134217728b", True),
    ]:
        with temporary_settings(spark, {config_key: session_value}):
            assert (config_key in small_task_settings(spark)) == should_lower
