"""Test the CLI with topics and tables stored in local directories."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from tests.building import arrival, at, departure, messages, values
from trackside.cli import main
from trackside.schemas import MESSAGE
from trackside.sources.batch_log import BatchLog
from trackside.sources.topics import ParquetTopic
from trackside.streaming.monitors import MONITORS


def topic_and_work_dir_args(base_dir: Path) -> list[str]:
    return ["--topic", f"{base_dir}/topic", "--work-dir", f"{base_dir}/work"]


@pytest.mark.parametrize("command", [["backfill"], ["stream", "--once"]], ids=" ".join)
def test_load_maintain_and_query(spark, tmp_path, command):
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    topic.publish(messages(spark, arrival(5), departure(8)))
    topic.close()
    table_args = ["--table", f"{tmp_path}/table"]

    main([*command, *table_args, *topic_and_work_dir_args(tmp_path)], spark)
    main(["maintain", *table_args, "--keep-hours", "72"], spark)
    query = "SELECT vehicle, delayarr, delaydep FROM board_history"
    main(["sql", *table_args, "--output", f"{tmp_path}/answer", query], spark)

    assert values(spark.read.parquet(f"{tmp_path}/answer")) == [("TR.1", 120, 60)]
    main(
        [
            "report",
            "dwell_and_delay_gain",
            *table_args,
            "--output",
            f"{tmp_path}/dwell",
        ],
        spark,
    )
    assert values(spark.read.parquet(f"{tmp_path}/dwell"), "id", "mean_gain_s") == [
        ("ST.1", -60)
    ]
    main(["publish", *table_args, "published_boards", f"{tmp_path}/published"], spark)
    assert values(spark.table("published_boards"), "vehicle") == [("TR.1",)]


def test_keep_late_routes_late_boards_to_side_output(spark, tmp_path):
    messages_df = messages(spark, arrival(200), departure(208), arrival(5))
    appended_at = lit(at(200)) + make_dt_interval(mins=col("msg_offset").cast("int"))
    log = BatchLog(spark, f"{tmp_path}/topic", MESSAGE)
    log.write(messages_df.withColumn("appended_at", appended_at))
    ParquetTopic(spark, f"{tmp_path}/topic").close()
    table_args = ["--table", f"{tmp_path}/table"]
    work_dir_args = ["--work-dir", f"{tmp_path}/work"]

    main(
        [
            "stream",
            "--once",
            "--keep-late",
            *table_args,
            *topic_and_work_dir_args(tmp_path),
        ],
        spark,
    )
    main(["show", "late_boards", *work_dir_args, "--output", f"{tmp_path}/late"], spark)
    main(
        [
            "sql",
            *table_args,
            "--output",
            f"{tmp_path}/stored",
            "SELECT * FROM board_history",
        ],
        spark,
    )

    assert values(spark.read.parquet(f"{tmp_path}/late"), "timestamp") == [(at(5),)]
    assert values(spark.read.parquet(f"{tmp_path}/stored"), "timestamp") == [(at(200),)]


@pytest.mark.parametrize("monitor", MONITORS)
def test_watch_and_show_support_every_monitor(spark, tmp_path, monitor):
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    topic.publish(messages(spark, arrival(5), departure(8, delay="300"), arrival(600)))
    topic.close()
    main(["watch", monitor, "--once", *topic_and_work_dir_args(tmp_path)], spark)
    main(
        [
            "show",
            monitor,
            "--work-dir",
            f"{tmp_path}/work",
            "--output",
            f"{tmp_path}/rows",
        ],
        spark,
    )
    is_anomaly_monitor = monitor in ("late_boards", "future_boards")
    assert spark.read.parquet(f"{tmp_path}/rows").isEmpty() == is_anomaly_monitor


def test_max_ahead_prevents_future_board_from_suppressing_monitor_output(
    spark, tmp_path
):
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    next_century = 100 * 365 * 86400
    watch_args = ["watch", "closed_listings", "--once", "--max-ahead", "3600"]
    for event_times in [(5, next_century), (65,), (125, 900)]:
        topic.publish(messages(spark, *map(arrival, event_times)))
        main([*watch_args, *topic_and_work_dir_args(tmp_path)], spark)
    monitor_dir = f"{tmp_path}/work/closed_listings"
    listings_df = spark.read.parquet(f"{monitor_dir}/result")
    assert values(listings_df, "last_seen", "snapshots") == [(at(125), 3)]
    assert spark.read.parquet(f"{monitor_dir}/future_boards/result").count() == 1


def test_matched_pairs_are_immediately_queryable_by_sql_name(spark, tmp_path):
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    topic.publish(
        messages(spark, arrival(5), departure(8), arrival(5, vehicle="ALONE"))
    )
    stream_args = ["stream", "--once", "--pairs-at-once", "--sql-name", "live_boards"]
    main(
        [
            *stream_args,
            "--table",
            f"{tmp_path}/table",
            *topic_and_work_dir_args(tmp_path),
        ],
        spark,
    )
    assert values(spark.newSession().table("live_boards"), "vehicle") == [("TR.1",)]


def test_watch_passes_parameters_to_monitor(spark, tmp_path):
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    topic.publish(messages(spark, arrival(65)))
    topic.close()
    watch_args = ["watch", "delay_windows", "--once", "--set", "length_s=120"]
    main([*watch_args, *topic_and_work_dir_args(tmp_path)], spark)
    windows_df = spark.read.parquet(f"{tmp_path}/work/delay_windows/result")
    assert values(windows_df, "window_start") == [(at(0),), (at(60),)]


def test_report_error_names_missing_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="needs --table"):
        main(["report", "reconcile_topic_with_table", "--topic", str(tmp_path)], spark)


def test_run_prints_plan_result(spark, awkward_dir, capsys):
    main(["run", "board_count", awkward_dir], spark)
    assert "observations" in capsys.readouterr().out
