"""Tests for transforming messages into table rows. Malformed messages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, collect_list, lit, min_by, sort_array, struct

from tests.building import (
    arrival,
    at,
    make_board,
    departure,
    encode,
    entry,
    messages,
    place,
    values,
)
from tests.comparing import assert_same_rows
from trackside.operators import encoding, pairing, parsing, stops
from trackside.schemas import SIDE_FIELDS
from trackside.sources.datasets import HISTORY
from trackside.sources.topics import ParquetTopic


def pairs(spark, *documents):
    return pairing.pair_entries(
        parsing.explode_board_entries(messages(spark, *documents))
    )


def build_board_rows(spark, *documents):
    return pairing.board_rows(
        parsing.explode_board_entries(messages(spark, *documents)), lit(at(99))
    )


def test_matched_pair_populates_all_21_columns(spark):
    assert values(build_board_rows(spark, arrival(5), departure(8))) == [
        (
            *(at(99), at(5), "ST.1", "Station 1", 4.125, 50.0625, "TR.1", "3"),
            *("ST.2", "Station 2", 4.25, 50.125, 120, at(300)),
            *("ST.4", "Station 4", 4.5, 50.25, 60, at(420), at(99)),
        )
    ]


@pytest.mark.parametrize(
    ("documents", "sides"),
    [
        ([arrival(5)], ["arrival"]),
        ([departure(8)], ["departure"]),
        ([arrival(5), departure(8, platform="4")], ["arrival", "departure"]),
        (
            [arrival(5, platform=None), departure(8, platform=None)],
            ["arrival", "departure"],
        ),
        ([arrival(59), departure(61)], ["arrival", "departure"]),
        ([arrival(0), departure(59)], ["both"]),
        ([arrival(5), departure(8), arrival(25), departure(28)], ["both"] * 4),
    ],
)
def test_entries_match_on_train_platform_and_minute(spark, documents, sides):
    assert [side for (side,) in values(pairs(spark, *documents), "sides")] == sides


def test_repeated_poll_in_same_minute_produces_one_row_per_snapshot(spark):
    board_df = build_board_rows(
        spark, arrival(5), departure(8), arrival(25), departure(28, delay="180")
    )
    assert values(board_df, "timestamp", "delaydep") == [(at(5), 180), (at(25), 180)]


def test_deduplication_prefers_more_complete_row_over_greater_delay(spark):
    unnamed_station = place(1) | {"name": None}
    board_df = build_board_rows(
        spark,
        make_board("arrival", 5, entry(), stationinfo=unnamed_station),
        make_board("arrival", 6, entry()),
        make_board("departure", 8, entry(delay="60")),
        make_board("departure", 9, entry(delay="600"), stationinfo=unnamed_station),
    )
    assert values(board_df, "timestamp", "name", "delaydep") == [
        (at(5), "Station 1", 60),
        (at(6), "Station 1", 600),
    ]


def test_deduplication_keeps_arrival_when_unmatched_rows_share_key(spark):
    board_df = build_board_rows(spark, arrival(5), departure(5, platform="4"))
    assert values(board_df, "platform", "timearr", "timedep") == [("3", at(300), None)]


def test_flatten_board_handles_unicode_escaped_field_names(spark):
    escaped = encode(arrival(5)).replace(b'"arrival', b'"\\u0061rrival')
    assert parsing.flatten_board(messages(spark, escaped), "arrival").count() == 1


@pytest.mark.parametrize(
    "prepare", [lambda df: df, parsing.preparse], ids=["raw", "preparsed"]
)
def test_rejects_have_reason_and_include_payload_once_per_message(spark, prepare):
    null_key_board = make_board("departure", 5, entry(), entry(vehicle=None), None)
    documents = [
        None,
        b'{"arriv',
        {},
        make_board("arrival", 5),
        null_key_board,
        arrival(5),
    ]
    rejects_df = parsing.find_rejects(prepare(messages(spark, *documents)))
    assert values(rejects_df, "msg_offset", "entry_no", "reason", "value") == [
        (0, None, "no_value", None),
        (1, None, "bad_json", b'{"arriv'),
        (2, None, "no_board", b"{}"),
        (3, None, "empty_board", encode(documents[3])),
        (4, 1, "null_vehicle", encode(null_key_board)),
        (4, 2, "null_vehicle", None),
    ]


def test_pair_nearest_prefers_later_departure_on_tie(spark):
    documents = [departure(30), arrival(59), departure(88, platform="4"), arrival(149)]
    paired_df = pairing.pair_nearest(
        parsing.explode_board_entries(messages(spark, *documents))
    )
    assert values(paired_df, "arrival_seen", "departure_seen") == [
        (at(59), at(88)),
        (at(149), None),
        (None, at(30)),
    ]


def test_history_round_trips_through_topic(spark, data_dir, tmp_path):
    history_df = HISTORY.read(spark, data_dir)
    topic = ParquetTopic(spark, str(tmp_path))
    topic.publish(encoding.history_to_messages(history_df))
    entries_df = parsing.explode_board_entries(topic.read())

    columns = ["timestamp", "id", "direction", "vehicle", "platform", *SIDE_FIELDS]
    expected_df = stops.sides(history_df).dropna(how="all", subset=SIDE_FIELDS)
    assert_same_rows(entries_df.select(*columns), expected_df.select(*columns))

    board_key = ["timestamp", "id", "direction"]
    station = struct("name", "locationx", "locationy")
    boards_df = expected_df.groupBy(*board_key).agg(
        sort_array(collect_list("vehicle")).alias("vehicles"),
        min_by(station, "vehicle").alias("station"),
    )
    published_df = topic.read().withColumn("direction", col("key").cast("string"))
    assert_same_rows(
        published_df.select(*board_key, "vehicles"), boards_df.drop("station")
    )
    assert_same_rows(
        entries_df.filter("entry_no = 0").select(
            *board_key, "name", "locationx", "locationy"
        ),
        boards_df.select(*board_key, "station.*"),
    )
