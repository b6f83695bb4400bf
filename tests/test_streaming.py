"""Tests for streaming job behavior across micro-batches and restarts."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
    timestamp_seconds,
)

from tests.building import (
    arrival,
    at,
    make_board,
    departure,
    encode,
    entry,
    make_df,
    messages,
    place,
    values,
)
from tests.comparing import assert_same_rows, connect_duckdb
from trackside.functions.times import DAY_S
from trackside.operators.pairing import JOIN_KEY, board_rows
from trackside.operators.parsing import explode_board_entries
from trackside.plans.sql import statement
from trackside.reports.punctuality import usual_delays
from trackside.schemas import MESSAGE, MESSAGE_ID, LOAD_TIME_COLUMNS
from trackside.session import ROCKSDB_STATE, temporary_settings
from trackside.sources.batch_log import BatchLog
from trackside.sources.datasets import HISTORY, MESSAGES, WRITES
from trackside.sources.tables import board_table, versioned_board_table
from trackside.sources.topics import ParquetTopic
from trackside.streaming import topic_jobs
from trackside.streaming.alerts import DelayAlerts, SilenceAlerts
from trackside.streaming.board_job import start_board_job, start_table_sink
from trackside.streaming.lateness import LateMessageSplitter
from trackside.streaming.live_tables import LiveBoards, UnusualDelays
from trackside.streaming.monitors import MONITORS
from trackside.streaming.pairs import PairLog
from trackside.streaming.replay import (
    STATE_BUDGET_SETTING,
    Replay,
    departures_lagging,
    in_arrival_order,
)
from trackside.streaming.runtime import (
    append_to_parquet,
    drain_and_stop,
    for_each_batch,
    running,
)


@pytest.fixture
def topic(spark, tmp_path) -> ParquetTopic:
    return ParquetTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def publish(spark, topic) -> Callable[..., None]:
    return lambda *documents: topic.publish(messages(spark, *documents))


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_shuffled_stream(df: DataFrame, path: str) -> DataFrame:
    """Stream ``df`` in three arbitrary micro-batches, then redeliver the first."""
    for bucket in (0, 1, 2, 0):
        batch_df = df.filter(pmod(F.hash(*df.columns), lit(3)) == bucket)
        batch_df.coalesce(1).write.mode("append").parquet(path)
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", 1
    )
    return reader.parquet(path)


@pytest.mark.parametrize(
    ("monitor", "state_store"),
    [("pairs", {}), ("joined_streams", {}), ("joined_streams", ROCKSDB_STATE)],
    ids=["log", "heap", "rocksdb"],
)
def test_join_emits_matches_immediately_and_unmatched_rows_after_both_watermarks_advance(
    spark, topic, publish, tmp_path, monitor, state_store
):
    def process_and_collect() -> list[tuple]:
        process_available()
        return values(pairs.read().filter("vehicle != 'LATER'"), "vehicle", "sides")

    pairs = MONITORS[monitor](spark, f"{tmp_path}/pairs")
    with temporary_settings(spark, state_store):
        query = pairs.start(topic.stream(), f"{tmp_path}/state")
    with running(query) as process_available:
        publish(arrival(5), departure(8), arrival(5, vehicle="TR.2"))
        assert process_and_collect() == [("TR.1", "both")]
        publish(arrival(600, vehicle="LATER"))
        assert process_and_collect() == [("TR.1", "both")]
        publish(departure(600, vehicle="LATER"))
        assert process_and_collect() == [("TR.1", "both"), ("TR.2", "arrival")]
        publish(departure(8, vehicle="TR.2"))
        assert process_and_collect() == [("TR.1", "both"), ("TR.2", "arrival")]
        if monitor == "pairs":
            assert spark.read.parquet(f"{tmp_path}/pairs/waiting").count() == 2
        else:
            assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_board_job_pairs_across_restarts_and_replays_batches_idempotently(
    spark, topic, publish, tmp_path
):
    table = board_table(spark, f"{tmp_path}/table")
    rejects_path = f"{tmp_path}/rejects"

    def run_job() -> list[tuple]:
        drain_and_stop(
            start_board_job(topic.stream(), table, rejects_path, f"{tmp_path}/state")
        )
        return values(table.read())

    # The truncated message is synthetic test data.
    publish(arrival(5), b"{")
    assert run_job() == []

    publish(
        departure(8), arrival(130, vehicle="LATER"), departure(130, vehicle="LATER")
    )
    stored_rows = run_job()
    assert values(table.read(), "timestamp", "delayarr", "delaydep") == [
        (at(5), 120, 60)
    ]

    write_count = len(list(tmp_path.glob("table/batch=*")))
    assert run_job() == stored_rows
    assert len(list(tmp_path.glob("table/batch=*"))) == write_count

    delete_last_commit(tmp_path / "state" / "rows")
    assert run_job() == stored_rows
    assert len(list(tmp_path.glob("table/batch=*"))) == write_count + 1
    assert values(spark.read.parquet(rejects_path), "reason", "value") == [
        ("bad_json", b"{")
    ]


def test_mid_minute_batch_boundaries_do_not_affect_late_messages_or_table(
    spark, awkward_dir, tmp_path
):
    splitter = LateMessageSplitter(spark, f"{tmp_path}/gate")
    table = board_table(spark, f"{tmp_path}/table")
    messages_df = (
        MESSAGES.read(spark, awkward_dir).orderBy("appended_at", *MESSAGE_ID).limit(330)
    )

    def start_queries(stream: DataFrame) -> list:
        board_query = start_board_job(
            splitter.passed(), table, f"{tmp_path}/rejects", f"{tmp_path}/main"
        )
        return [splitter.start(stream, f"{tmp_path}/state"), board_query]

    Replay(messages_df, in_arrival_order, slices=12).run(start_queries)

    connection = connect_duckdb(awkward_dir)
    connection.register("board_messages", messages_df.toArrow())
    expected_late = connection.sql(statement("stream_late_messages"))
    assert_same_rows(splitter.read(), expected_late)
    assert (
        splitter.late_entry_count() == expected_late.sum("entries").fetchall()[0][0] > 0
    )
    on_time_df = messages_df.join(
        splitter.late_messages(), [*MESSAGE_ID, "value"], "left_anti"
    )
    assert_same_rows(
        table.read().drop(*LOAD_TIME_COLUMNS),
        board_rows(explode_board_entries(on_time_df)).drop(*LOAD_TIME_COLUMNS),
    )


def test_bulk_published_backlog_is_replayed_in_evenly_sized_batches(
    topic, publish, tmp_path
):
    publish(*[arrival(seconds) for seconds in range(60, 0, -1)])
    batches = []

    def record_batch(batch_df: DataFrame, _: int) -> None:
        batches.append(values(explode_board_entries(batch_df), "timestamp"))

    replay = Replay(topic.read(), slices=3, end_records=0)
    replay.run(lambda stream: for_each_batch(stream, record_batch, f"{tmp_path}/state"))
    assert [len(batch) for batch in batches] == pytest.approx([20] * 3, abs=1)
    assert [row for batch in batches for row in batch] == [
        (at(n),) for n in range(1, 61)
    ]


def test_table_sink_handles_out_of_order_and_duplicate_delivery(
    spark, awkward_dir, tmp_path
):
    table = versioned_board_table(spark, f"{tmp_path}/table")
    table.upsert(
        HISTORY.read(spark, awkward_dir).withColumn("batch_id", lit(None).cast("long"))
    )
    stream = make_shuffled_stream(WRITES.read(spark, awkward_dir), f"{tmp_path}/writes")
    drain_and_stop(
        start_table_sink(stream, table, f"{tmp_path}/rejects", f"{tmp_path}/state")
    )
    assert_same_rows(
        table.read(), connect_duckdb(awkward_dir).sql(statement("stream_table_sink"))
    )
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/rejects").select("reject_reason").distinct()
    )
    assert values(reasons_df) == [("null_id",), ("null_timestamp",), ("null_vehicle",)]


def test_live_tables_are_unaffected_by_order_duplicates_and_compaction(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("trackside.streaming.live_tables._BATCHES_PER_COMPACTION", 2)
    stream = make_shuffled_stream(
        MESSAGES.read(spark, data_dir), f"{tmp_path}/messages"
    )
    boards = LiveBoards(spark, f"{tmp_path}/boards")
    unusual_delays = UnusualDelays(
        spark, f"{tmp_path}/flags", usual_delays(HISTORY.read(spark, data_dir))
    )
    drain_and_stop(
        [
            boards.start(stream, f"{tmp_path}/a"),
            unusual_delays.start(stream, f"{tmp_path}/b"),
        ]
    )
    connection = connect_duckdb(data_dir)
    assert_same_rows(boards.read(), connection.sql(statement("stream_current_board")))
    assert_same_rows(
        unusual_delays.read(), connection.sql(statement("stream_delay_vs_baseline"))
    )


def test_archive_writes_each_message_once_after_crash(spark, topic, publish, tmp_path):
    def run_archive() -> DataFrame:
        archive = MONITORS["archive"](spark, f"{tmp_path}/archive")
        drain_and_stop(archive.start(topic.stream(), f"{tmp_path}/state"))
        return archive.read()

    # These unparseable values are synthetic test data.
    publish(b"\xff", None)
    run_archive()
    delete_last_commit(tmp_path / "state")
    publish(b"\xff")
    assert values(run_archive(), "value") == [(b"\xff",)] * 2 + [(None,)]
    assert list(tmp_path.glob("archive/append_date=*/append_hour=*"))


def test_deduplicator_drops_only_duplicates_regardless_of_lateness(
    spark, topic, publish, tmp_path
):
    month_s = 30 * DAY_S
    batches = (
        [arrival(5), arrival(month_s)],
        [arrival(month_s + 60)],
        [arrival(5), departure(5)],
    )
    for documents in batches:
        publish(*documents)
        deduplicator = topic_jobs.MessageDeduplicator(spark, f"{tmp_path}/unique")
        drain_and_stop(deduplicator.start(topic.stream(), f"{tmp_path}/state"))
        delete_last_commit(tmp_path / "state")
    timestamps = values(deduplicator.read(), "timestamp")
    assert timestamps == [(at(seconds),) for seconds in (5, 5, month_s, month_s + 60)]


def test_board_job_reads_input_once_and_limits_state_to_about_one_batch(
    spark, topic, publish, tmp_path
):
    publish(
        *[make_doc(n * 60 + 5) for n in range(100) for make_doc in (arrival, departure)]
    )
    table = board_table(spark, f"{tmp_path}/table")
    queries = []
    state_sizes = []
    original_upsert = table.upsert

    def record_state_size_and_upsert(df: DataFrame) -> None:
        state_sizes.append(spark.read.parquet(f"{tmp_path}/state/waiting").count())
        original_upsert(df)

    def start_queries(stream: DataFrame) -> list:
        queries.append(
            start_board_job(stream, table, f"{tmp_path}/rejects", f"{tmp_path}/state")
        )
        return queries

    table.upsert = record_state_size_and_upsert
    with temporary_settings(spark, {STATE_BUDGET_SETTING: "20"}):
        Replay(topic.read(), end_records=1).run(start_queries)
    assert (
        sum(progress.numInputRows for progress in queries[0].recentProgress) == 200 + 1
    )
    assert len(state_sizes) == 10 and max(state_sizes) <= 30
    expected_df = board_rows(explode_board_entries(topic.read()))
    assert_same_rows(
        table.read().drop(*LOAD_TIME_COLUMNS), expected_df.drop(*LOAD_TIME_COLUMNS)
    )


def test_minute_window_waits_for_both_directions_then_rejects_late_boards(
    spark, topic, publish, tmp_path
):
    table = board_table(spark, f"{tmp_path}/table")
    rejects_path = f"{tmp_path}/rejects"
    batches = [
        [arrival(5), arrival(600)],
        [departure(8), departure(119)],
        [departure(120)],
    ]
    with running(
        start_board_job(topic.stream(), table, rejects_path, f"{tmp_path}/state")
    ) as process_available:
        for documents in batches:
            assert table.read().isEmpty()
            publish(*documents)
            process_available()
        publish(arrival(59), arrival(60))
        process_available()
    assert values(table.read(), "timestamp", "delaydep") == [(at(5), 60)]
    assert values(spark.read.parquet(rejects_path), "reason", "value") == [
        ("late", encode(arrival(59)))
    ]


def test_lagging_departures_split_pairs_across_batches(spark, sample_dir, tmp_path):
    keys_by_batch = []

    def record_join_keys(batch_df: DataFrame, _: int) -> None:
        entries_df = explode_board_entries(batch_df).withColumn(
            "minute", date_trunc("minute", "timestamp")
        )
        keys_by_batch.append(values(entries_df.select("direction", *JOIN_KEY).dropna()))

    replay = Replay(MESSAGES.read(spark, sample_dir), departures_lagging, end_records=0)
    replay.run(
        lambda stream: for_each_batch(stream, record_join_keys, f"{tmp_path}/state")
    )
    expected_departures = {
        ("departure", *key)
        for direction, *key in keys_by_batch[0]
        if direction == "arrival"
    }
    assert expected_departures & set(keys_by_batch[1]) - set(keys_by_batch[0])


def test_pair_log_spreads_distinct_hot_key_entries_across_files(
    spark, topic, publish, tmp_path
):
    pairs = PairLog(spark, f"{tmp_path}/log")
    publish(make_board("arrival", 5, *[entry(delay=str(n)) for n in range(20_000)]))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for prepare_batch in [
            lambda: None,
            lambda: publish(departure(8), departure(9)),
            topic.close,
        ]:
            prepare_batch()
            drain_and_stop(pairs.start(topic.stream(), f"{tmp_path}/state"))
    assert values(pairs.read().groupBy("sides").count()) == [("both", 40_000)]
    assert max(values(pairs.read().groupBy(input_file_name()).count(), "count")) <= (
        20_000,
    )


def test_late_board_is_detected_in_partition_lagging_by_days(spark, tmp_path):
    def append_and_process(*timed_documents: tuple[int, dict]) -> None:
        rows = [
            {"appended_at": at(minute * 60), "value": encode(doc)}
            for minute, doc in timed_documents
        ]
        source.write(make_df(spark, rows, MESSAGE).fillna(0))
        drain_and_stop(splitter.start(source.stream(), f"{tmp_path}/state"))

    source = BatchLog(spark, f"{tmp_path}/in", MESSAGE)
    splitter = LateMessageSplitter(spark, f"{tmp_path}/gate")
    for minutes in (range(1500), range(1500, 3000), [3000]):
        append_and_process(
            *[
                (n, make_doc(n * 60))
                for n in minutes
                for make_doc in (arrival, departure)
            ]
        )
    assert (
        spark.read.parquet(f"{tmp_path}/gate/progress").filter("batch = 2").count() == 2
    )
    append_and_process((10, arrival(479)), (10, arrival(480)))
    assert values(splitter.read(), "timestamp", "watermark_at") == [(at(479), at(480))]


def test_delay_windows_and_closed_listings_handle_boundary_timestamps(
    spark, topic, publish, tmp_path
):
    observations = [(0, "299"), (180, "300"), (180, "0"), (361, "60"), (362, None)]
    publish(*[arrival(seconds, delay=delay) for seconds, delay in observations])
    topic.close()
    windows = MONITORS["delay_windows"](
        spark, f"{tmp_path}/windows", length_s=360, step_s=180
    )
    listings = MONITORS["closed_listings"](spark, f"{tmp_path}/listings")
    drain_and_stop(windows.start(topic.stream(), f"{tmp_path}/a"))
    drain_and_stop(listings.start(topic.stream(), f"{tmp_path}/b"))
    assert [row[2:] for row in values(windows.read())] == [
        (at(-180), 1, 0, 299, 299),
        (at(0), 3, 1, 599 / 3, 300),
        (at(180), 3, 1, 120, 300),
        (at(360), 1, 0, 60, 60),
    ]
    assert [row[3:] for row in values(listings.read())] == [
        (at(0), at(180), 2, 300, 300),
        (at(361), at(362), 2, None, 60),
    ]


def test_micro_batch_writes_only_affected_alerts(spark, topic, publish, tmp_path):
    alerts = DelayAlerts(spark, f"{tmp_path}/alerts")
    with running(
        alerts.start(topic.stream(), f"{tmp_path}/state")
    ) as process_available:
        for i in range(4):
            publish(departure(i * 100, delay="300", vehicle=f"TR.{i}"))
            process_available()
    stored_rows = values(spark.read.parquet(f"{tmp_path}/alerts/states"), "vehicle")
    assert (
        stored_rows
        == values(alerts.open_alerts(), "vehicle")
        == [("TR.0",), ("TR.1",), ("TR.2",)]
    )


def test_alerts_follow_snapshot_order_and_do_not_flap(spark, topic, publish, tmp_path):
    def run_alerts() -> DelayAlerts:
        alerts = DelayAlerts(spark, f"{tmp_path}/alerts")
        drain_and_stop(alerts.start(topic.stream(), f"{tmp_path}/state"))
        return alerts

    publish(departure(30, delay="240"), departure(60, delay="360"))
    run_alerts()
    publish(departure(10, delay="300"), departure(200, delay="180"))
    assert values(run_alerts().open_alerts(), "vehicle", "delaydep") == [("TR.1", 360)]
    delete_last_commit(tmp_path / "state")
    topic.close()
    alerts = run_alerts()
    actions = values(alerts.read(), "timestamp", "action")
    assert actions == [(at(10), "raised"), (at(200), "cleared")]
    assert alerts.open_alerts().isEmpty()


def test_stale_alerts_expire_after_ttl(spark, topic, publish, tmp_path):
    alerts = DelayAlerts(spark, f"{tmp_path}/alerts", forget_after_s=600)
    with running(
        alerts.start(topic.stream(), f"{tmp_path}/state")
    ) as process_available:
        late_trains = [
            departure(0, delay="300"),
            departure(700, delay="300", vehicle="TR.2"),
        ]
        publish(*late_trains, departure(800, vehicle="TR.3"))
        process_available()
        topic.close()
        process_available()
    assert alerts.read().count() == 2
    assert values(alerts.open_alerts(), "vehicle") == [("TR.2",)]


def test_silence_alerts_report_ongoing_and_resolved_gaps(
    spark, topic, publish, tmp_path
):
    def make_other_station_boards(*times_s: int) -> list[dict]:
        return [
            make_board("arrival", seconds, stationinfo=place(2)) for seconds in times_s
        ]

    alerts = SilenceAlerts(spark, f"{tmp_path}/silences")
    with running(
        alerts.start(topic.stream(), f"{tmp_path}/state")
    ) as process_available:
        publish(arrival(0), *make_other_station_boards(0, 180, 200, 320))
        process_available()
        assert values(alerts.read()) == [("ST.1", "arrival", at(0), None, 200)]
        publish(make_board("arrival", 330), *make_other_station_boards(480))
        process_available()
        assert values(alerts.read()) == [("ST.1", "arrival", at(0), at(330), 330)]


def test_replay_splits_large_partition_across_tasks(spark, tmp_path):
    backlog_df = spark.range(60_000, numPartitions=1).select(
        lit(0).cast("long").alias("msg_partition"),
        col("id").alias("msg_offset"),
        timestamp_seconds("id").alias("appended_at"),
        lit(b"arrival").alias("key"),
        lit(encode(arrival(5))).alias("value"),
    )
    partition_sizes = []

    def record_partition_sizes(batch_df: DataFrame, _: int) -> None:
        counts_df = (
            batch_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes.extend(count for _, count in counts_df.collect())

    replay = Replay(backlog_df, in_arrival_order, end_records=0)
    replay.run(
        lambda stream: for_each_batch(
            stream, record_partition_sizes, f"{tmp_path}/state"
        )
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) <= 20_000
