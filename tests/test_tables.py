"""Tests for the keyed Parquet table and the batch jobs that maintain it."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.building import (
    arrival,
    at,
    departure,
    make_df,
    history,
    messages,
    observation,
    values,
)
from tests.comparing import assert_same_rows
from trackside.functions.times import DAY_S
from trackside.jobs import retention, serving, summaries
from trackside.jobs.backfill import backfill
from trackside.jobs.cleaning import clean_history
from trackside.operators.stops import EVENT_KEY, stop_events
from trackside.reports.punctuality import daily_punctuality
from trackside.schemas import BOARD_ROW, BOARD_WRITE
from trackside.scratch import write_and_reload
from trackside.sources.batch_log import Batch, BatchLog
from trackside.sources.datasets import HISTORY
from trackside.sources.tables import board_table


@pytest.fixture
def table(spark, tmp_path):
    return board_table(spark, f"{tmp_path}/table")


def test_new_table_is_empty(table):
    assert table.read().columns == BOARD_ROW.names
    assert table.read().isEmpty()


def test_upsert_replaces_entire_row(spark, table):
    table.upsert(
        history(spark, observation(0, platform="9"), observation(1, platform="1"))
    )
    before_df, version = table.read(), table.version()
    table.upsert(history(spark, observation(0), observation(DAY_S)))
    assert values(table.read_changes(version), "timestamp", "platform", "action") == [
        (at(0), None, "replaced"),
        (at(1), "1", "kept"),
        (at(DAY_S), None, "inserted"),
    ]
    assert values(before_df, "platform") == [("1",), ("9",)]


def test_commit_metadata_and_chain_length_stay_bounded(spark, table, tmp_path):
    offsets_s = [i % 3 * DAY_S + i for i in range(16)]
    for seconds in offsets_s:
        table.upsert(history(spark, observation(seconds)))
    log = BatchLog(spark, f"{tmp_path}/table", BOARD_ROW)
    assert sum(len(log.batch(batch_id).notes) for batch_id in range(16)) <= 16 * 4
    assert max(len(log.chain(batch_id)) for batch_id in range(16)) <= 4
    assert values(table.read(), "timestamp") == [
        (at(seconds),) for seconds in sorted(offsets_s)
    ]

    table.replace_dates(["2024-01-01"], history(spark))
    expected = [(at(seconds),) for seconds in sorted(offsets_s) if seconds >= DAY_S]
    assert (
        values(board_table(spark, f"{tmp_path}/table").read(), "timestamp") == expected
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(history(spark, observation(0)))
    error_col = when(col("timestamp") > at(1), raise_error(lit("lost"))).cast("string")
    df = (
        history(spark, observation(1), observation(2))
        .repartition(2)
        .withColumn("name", error_col)
    )
    with pytest.raises(PySparkException):
        table.replace_dates(table.dates(), df)
    assert values(table.read(), "timestamp") == [(at(0),)]


def test_compaction_preserves_rows_and_avoids_shuffle_on_read(spark, table, capsys):
    for platform in "12":
        table.upsert(
            history(
                spark, observation(0, platform=platform), observation(int(platform))
            )
        )
    before = values(table.read())
    table.compact()
    assert table.vacuum() == []
    assert values(table.read()) == before
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_vacuum_lists_but_does_not_delete_files_from_earlier_runs(
    spark, table, tmp_path
):
    table.upsert(history(spark, observation(0)))
    reopened_table = board_table(spark, f"{tmp_path}/table")
    reopened_table.upsert(history(spark, observation(1)))
    reopened_table.compact()
    (stale_path,) = reopened_table.vacuum()
    assert "batch=0" in stale_path and Path(stale_path).exists()
    assert not list(tmp_path.glob("table/batch=1/*/snapshot_date=*"))


def test_backfill_is_idempotent(spark, table, tmp_path):
    # The truncated message is synthetic test data.
    messages_df = messages(spark, arrival(5), departure(8), b"{", arrival(DAY_S))
    results = []
    for _ in range(2):
        backfill(messages_df, table, f"{tmp_path}/rejects", clock=lit(at(99)))
        results.append(values(table.read()))
    assert results[0] == results[1] and len(results[0]) == 2
    assert table.dates() == ["2024-01-01", "2024-01-02"]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert values(rejected_df, "batch", "reason") == [(0, "bad_json"), (1, "bad_json")]


def test_retention_preserves_stop_events_and_rerun_writes_nothing(
    spark, table, awkward_dir, tmp_path
):
    history_df = HISTORY.read(spark, awkward_dir)
    table.upsert(history_df)
    retention.expire_observations(table)
    retained_df = table.read()
    assert retained_df.count() < history_df.count()
    cols = [*EVENT_KEY, "last_seen", "delay_s"]
    assert_same_rows(
        stop_events(retained_df).select(cols), stop_events(history_df).select(cols)
    )
    files = set(tmp_path.rglob("*"))
    retention.expire_observations(table)
    assert_same_rows(table.read(), retained_df)
    assert set(tmp_path.rglob("*")) == files


def test_retention_drops_outdated_rows_before_shuffle(
    spark, table, monkeypatch, capsys
):
    rows = [
        observation(60 * minute, timearr=at(600), timedep=at(660))
        for minute in range(10)
    ]
    table.upsert(
        history(spark, *rows, observation(600, timedep=at(660)), observation(4 * DAY_S))
    )
    replace_dates = table.replace_dates

    def explain_and_replace(dates, df, version):
        df.explain()
        replace_dates(dates, df, version)

    monkeypatch.setattr(table, "replace_dates", explain_and_replace)
    retention.expire_observations(table)
    plan = capsys.readouterr().out.splitlines()
    assert any("WindowGroupLimit" in step and "Partial" in step for step in plan)
    assert values(table.read(), "timestamp") == [
        (at(540),),
        (at(600),),
        (at(4 * DAY_S),),
    ]


def test_retention_can_empty_date_partition(spark, table):
    table.upsert(history(spark, observation(0), observation(4 * DAY_S)))
    retention.expire_observations(table)
    assert values(table.read(), "timestamp") == [(at(4 * DAY_S),)]


def test_refresh_rewrites_only_affected_dates_and_drops_empty_groups(spark, tmp_path):
    rows = [
        observation(day * DAY_S, timearr=at(day * DAY_S), delayarr=300)
        for day in range(2)
    ]
    history_df = history(spark, *rows)
    update = observation(0, batch_id=1, timearr="2024-01-05 10:00:00", delayarr=60)
    summary = summaries.daily_punctuality_table(spark, str(tmp_path))
    summary.upsert(daily_punctuality(history_df))
    for _ in range(2):
        summaries.refresh_daily_punctuality(
            summary, history_df, make_df(spark, [update], BOARD_WRITE)
        )
        assert values(summary.read()) == [
            (date(2024, 1, 2), "ST.1", 1, 1, 300),
            (date(2024, 1, 5), "ST.1", 1, 0, 60),
        ]
    assert [path.parts[-3] for path in tmp_path.rglob("day=2024-01-02")] == ["batch=0"]


def test_refresh_pushes_down_filter_on_affected_dates(
    spark, tmp_path, monkeypatch, capsys
):
    history_df = write_and_reload(
        history(spark, observation(0, timearr=at(0))), f"{tmp_path}/history"
    )
    update = observation(9, batch_id=1, timearr="2024-01-05 10:00:00", delayarr=60)
    summary = summaries.daily_punctuality_table(spark, f"{tmp_path}/summary")
    monkeypatch.setattr(summary, "replace_dates", lambda _, df: df.explain("formatted"))
    summaries.refresh_daily_punctuality(
        summary, history_df, make_df(spark, [update], BOARD_WRITE)
    )
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert scans and all(
        "GreaterThanOrEqual(timearr,2024-01-0" in scan for scan in scans
    )
    assert all("LessThanOrEqual(timearr,2024-01-0" in scan for scan in scans)


def test_published_table_has_board_schema_and_prunes_by_timestamp(spark, tmp_path):
    offsets_s = [day * DAY_S + second for day in range(4) for second in range(50)]
    serving.publish_table(
        history(spark, *map(observation, offsets_s)), "plain", f"{tmp_path}/table"
    )
    df = spark.sql(
        "SELECT * FROM plain WHERE timestamp > :since", {"since": at(3 * DAY_S + 9)}
    )
    assert df.schema == BOARD_ROW and len(df.collect()) == 40
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 50


def test_catalog_table_upserts_are_visible_to_other_sessions(spark, table):
    catalog_table = serving.CatalogTable(spark, table, "followed")
    client = spark.newSession()
    assert (
        client.table("followed").schema == BOARD_ROW
        and client.table("followed").isEmpty()
    )
    for offsets_s, platform in [((0, 60, DAY_S), "1"), ((60, 90), None)]:
        catalog_table.upsert(
            history(spark, *[observation(s, platform=platform) for s in offsets_s])
        )
        assert_same_rows(client.sql("SELECT * FROM followed"), table.read())


def test_cleaning_quarantines_duplicate_keys_unchanged(spark, tmp_path):
    rows = [observation(0, vehicle=train, platform="03") for train in ("tr.1", " TR.1")]
    rows += [observation(1, delayarr=21601), observation(1, vehicle=" tr.1")]
    history_df = history(spark, *rows)
    cleaned_df = clean_history(history_df, f"{tmp_path}/clean")
    assert values(cleaned_df, "vehicle", "platform", "repaired") == [
        ("TR.1", "3", ["vehicle", "platform"]),
        ("TR.1", None, ["delayarr"]),
    ]
    duplicates_df = spark.read.parquet(f"{tmp_path}/clean/collided=true")
    assert values(duplicates_df, "vehicle", "platform") == [
        (" tr.1", None),
        ("tr.1", "03"),
    ]


def test_query_recent_prunes_date_partitions(spark, tmp_path, capsys):
    offsets_s = [day * DAY_S + second for day in range(4) for second in (5, 6)]
    history_df = history(spark, *map(observation, offsets_s))
    serving.publish_table(history_df, "boards_for_clients", f"{tmp_path}/table")
    recent_df = serving.query_recent(spark, "boards_for_clients", span_s=DAY_S + 1)
    assert values(recent_df, "timestamp") == [
        (at(seconds),) for seconds in (2 * DAY_S + 6, 3 * DAY_S + 5, 3 * DAY_S + 6)
    ]
    recent_df.explain("formatted")
    plan = capsys.readouterr().out
    (partition_filters,) = [
        line for line in plan.splitlines() if "PartitionFilters" in line
    ]
    assert ">= 2024-01-03" in partition_filters


def test_republishing_switches_clients_to_new_data(spark, tmp_path):
    for platform in "12":
        history_df = history(spark, observation(0, platform=platform))
        serving.publish_table(
            history_df, "republished_boards", f"{tmp_path}/{platform}"
        )
        assert values(spark.sql("SELECT platform FROM republished_boards")) == [
            (platform,)
        ]
    assert spark.read.parquet(f"{tmp_path}/1").count() == 1
    table_types = [
        t.tableType for t in spark.catalog.listTables(pattern="republished_boards*")
    ]
    assert sorted(table_types) == ["EXTERNAL", "VIEW", "VIEW"]


def test_read_shuffles_only_rows_where_upserts_overlap(spark, table, capsys):
    table.upsert(history(spark, *[observation(seconds) for seconds in (0, 60, 120)]))
    table.upsert(
        history(spark, *[observation(seconds, platform="2") for seconds in (120, 180)])
    )
    assert values(table.read(), "platform") == [("2",), ("2",), (None,), (None,)]
    table.read().explain("formatted")
    assert "GreaterThanOrEqual(timestamp,2024-01-01" in capsys.readouterr().out


def test_batch_log_tracks_latest_and_rejects_gaps_and_duplicates(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), BOARD_ROW)
    for batch_id in range(18):
        assert log.latest() == batch_id - 1
        log.commit(Batch(batch_id, f"batch={batch_id}", []))
    with pytest.raises(ValueError, match="lacks batch 18"):
        log.commit(Batch(19, "batch=19", []))
    with pytest.raises(OSError):
        log.commit(Batch(17, "batch=17", []))
