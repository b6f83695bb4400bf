"""Compare every plan with its reference SQL on realistic and edge-case data."""

from __future__ import annotations

from concurrent.futures import Future

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows, connect_duckdb
from tests.running import run_selected_plans
from trackside.plans import catalog
from trackside.plans.sql import statement, load_statements
from trackside.schemas import BOARD_KEY, BOARD_ROW, LOAD_TIME_COLUMNS
from trackside.sources.datasets import HISTORY

PLANS = catalog.plans()

ALL_MESSAGES = "FROM board_messages"
ON_TIME_MESSAGES = f"""
FROM board_messages
ANTI JOIN ({statement("stream_late_messages")}) USING (msg_partition, msg_offset)
"""
PUBLISHED_MESSAGES = f"""
SELECT 0 AS msg_partition, response_id AS msg_offset, NULL AS appended_at, encode(value) AS value
FROM ({statement("poll_and_publish")})
"""


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir) -> dict[str, Future[DataFrame]]:
    return run_selected_plans(request, spark, data_dir)


def drop_timestamps(df: DataFrame) -> DataFrame:
    assert df.dtypes[:21] == [
        (field.name, field.dataType.simpleString()) for field in BOARD_ROW
    ]
    return df.drop(*LOAD_TIME_COLUMNS)


def assert_recent_timestamps(df: DataFrame) -> None:
    is_recent = expr("loaded_at_df BETWEEN now() - INTERVAL 1 HOUR AND loaded_at")
    assert df.filter(is_recent).count() == df.count() > 0


def expected_board_table(data_dir: str, messages_sql: str) -> duckdb.DuckDBPyRelation:
    connection = connect_duckdb(data_dir)
    connection.sql(f"CREATE TABLE consumed AS {messages_sql}")
    connection.sql("CREATE OR REPLACE VIEW board_messages AS FROM consumed")
    return connection.sql(statement("unstamped_board_table"))


@pytest.mark.parametrize("name", [name for name in load_statements() if name in PLANS])
def test_plan_matches_reference_sql(outcomes, data_dir, name):
    expected = connect_duckdb(data_dir).sql(statement(name))
    assert len(expected) > 0
    assert_same_rows(outcomes[name].result(), expected)


@pytest.mark.parametrize(
    ("name", "messages_sql"),
    [
        ("backfill_board_table", ALL_MESSAGES),
        ("stream_boards_to_table", ALL_MESSAGES),
        ("stream_restart_recovery", ALL_MESSAGES),
        ("stream_boards_in_arrival_order", ON_TIME_MESSAGES),
        ("poll_to_board_table", PUBLISHED_MESSAGES),
        ("live_api_to_database", PUBLISHED_MESSAGES),
    ],
    ids=lambda value: value if value in PLANS else "",
)
def test_loaded_table_matches_consumed_messages(outcomes, data_dir, name, messages_sql):
    table_df = outcomes[name].result()
    assert_same_rows(
        drop_timestamps(table_df), expected_board_table(data_dir, messages_sql)
    )
    assert_recent_timestamps(table_df)


def test_paused_stream_has_written_all_pairs_and_buffers_latest_unmatched_rows(
    spark, data_dir
):
    table_df = PLANS["stream_pairs_at_once"](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(statement("unstamped_paused_table"))
    assert_same_rows(drop_timestamps(table_df), expected)
    assert_recent_timestamps(table_df)


def test_replay_upserts_history_and_leaves_other_rows_unchanged(spark, data_dir):
    merged_df = PLANS["replay_into_history"](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(statement("unstamped_replayed_history"))
    assert_same_rows(drop_timestamps(merged_df), expected)
    assert_recent_timestamps(merged_df.filter("action != 'kept'"))
    unchanged_df = merged_df.filter("action = 'kept'").drop("action")
    original_df = HISTORY.read(spark, data_dir).join(
        unchanged_df, list(BOARD_KEY), "left_semi"
    )
    assert_same_rows(unchanged_df, original_df.select(*BOARD_ROW.names))
