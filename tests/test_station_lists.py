"""Tests for reading and writing station lists. The malformed lists are synthetic test data."""

from __future__ import annotations

import pytest

from tests.building import make_df, values
from trackside.schemas import STATION_LIST
from trackside.sources.station_lists import read_station_list, write_station_list


@pytest.mark.parametrize("form", ["json", "csv", "parquet"])
def test_round_trip_preserves_arbitrary_station_ids(spark, tmp_path, form):
    ids = [
        " a ",
        "007",
        "a,b",
        '"',
        'say "hi"',
        "a\nb",
        "a\r\nb",
        "\\",
        "null",
        "#",
        None,
    ]
    ids += ["é", "e\u0301"]
    rows = [
        {"station_id": station_id, "poller_id": i % 2 - 1, "description": station_id}
        for i, station_id in enumerate(ids)
    ]
    stations_df = make_df(spark, rows * 2, STATION_LIST)
    write_station_list(stations_df, f"{tmp_path}/list.{form}")
    reloaded_df = read_station_list(spark, f"{tmp_path}/list.{form}")
    assert values(reloaded_df, "poller_id", "station_id") == values(
        stations_df, "poller_id", "station_id"
    )


def test_reads_multiline_json_and_uses_default_without_path(spark, tmp_path):
    (tmp_path / "list.json").write_text('\ufeff[\n  "A",\n  8001\n]\n')
    expected = [("8001", 0, None), ("A", 0, None)]
    assert (
        values(read_station_list(spark, f"{tmp_path}/list.json", default=["B"]))
        == expected
    )
    assert values(read_station_list(spark, None, default=["A", "8001"])) == expected


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("list.json", '["A", "B"'),
        ("list.json", '["A"], ["B"]'),
        ("list.json", '{"A": 1}'),
        ("list.csv", "station_id,poller_id,description\nA,one,\n"),
        ("list.csv", "A,1,no header\nB,1,\n"),
    ],
)
def test_malformed_station_list_raises(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    with pytest.raises(Exception, match=name):
        read_station_list(spark, f"{tmp_path}/{name}").collect()
