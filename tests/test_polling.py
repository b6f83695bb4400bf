"""Tests for the poller using a fake HTTP transport with synthetic responses and failures."""

from __future__ import annotations

import io
import json
import time
import urllib.error
from functools import partial
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.building import make_board, entry, make_df, values
from trackside.jobs import poller
from trackside.operators import polling
from trackside.plans import live
from trackside.schemas import STATION_LIST, TEXT
from trackside.session import temporary_settings
from trackside.sources import api
from trackside.sources.topics import ParquetTopic
from trackside.streaming.runtime import AVAILABLE_NOW_TRIGGER, drain_and_stop

BASE_URL = "https://boards.example/"


def answer_by_station(url: str, deadline_s: float) -> tuple[int, bytes]:
    """Simulate the API. Arrivals always succeed; the station ID selects the departure failure mode."""
    query = {name: value for name, (value,) in parse_qs(urlsplit(url).query).items()}
    failure_mode = query["id"] if query["arrdep"] == "departure" else None
    if failure_mode == "slow":
        raise urllib.error.URLError(TimeoutError())
    if failure_mode == "reset":
        raise ConnectionResetError()
    if failure_mode == "busy":
        return 503, b""
    if failure_mode == "html":
        return 200, b"<html>"
    if failure_mode == "latin":
        return 200, b'{"station":"\xe9"}'
    return (
        200,
        json.dumps(make_board(query["arrdep"], 5, entry(), stationinfo=query)).encode(),
    )


def stations(spark, *ids):
    return make_df(
        spark,
        [{"poller_id": 1, "station_id": station_id} for station_id in ids],
        STATION_LIST,
    )


def test_station_ids_are_form_encoded_and_blank_ids_are_skipped(spark):
    requests_df = polling.build_poll_requests(
        stations(spark, "Süd & a.-*_~", "Süd & a.-*_~", "", None)
    )
    assert values(requests_df, "url") == [
        (f"?id=S%C3%BCd+%26+a.-*_%7E&arrdep={direction}&format=json&alerts=true",)
        for direction in ("arrival", "departure")
    ]


def test_failures_are_recorded_and_only_transient_errors_are_retried(spark, tmp_path):
    source = api.HttpApi(
        BASE_URL, f"{tmp_path}/log", 2, 2, retries=1, transport=answer_by_station
    )
    stations_df = stations(spark, "fine", "slow", "reset", "busy", "html", "latin")
    requests_df = polling.build_poll_requests(stations_df).withColumn(
        "cycle_no", lit(7).cast("long")
    )
    responses_df = poller.fetch_boards(requests_df, source, f"{tmp_path}/answers")
    departures_df = responses_df.filter("direction = 'departure'")
    assert values(departures_df, "station_id", "outcome", "attempts") == [
        ("busy", "http", 2),
        ("fine", "ok", 1),
        ("html", "bad_body", 1),
        ("latin", "bad_body", 1),
        ("reset", "transport", 2),
        ("slow", "timeout", 2),
    ]


def test_only_stations_with_both_boards_are_published(spark, tmp_path):
    source = api.HttpApi(BASE_URL, f"{tmp_path}/log", transport=answer_by_station)
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    stations_df = stations(spark, "fine", "busy")
    poller.poll_once(stations_df, source, topic)
    checkpoint = f"{tmp_path}/ticks"
    drain_and_stop(
        poller.start_poller(
            spark, lambda: stations_df, source, topic, checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    published = values(topic.read(station_id=TEXT), "station_id", "key")
    assert published == [("fine", b"arrival")] * 2 + [("fine", b"departure")] * 2
    attempts_df = spark.read.parquet(f"{tmp_path}/log")
    assert (
        attempts_df.count() == attempts_df.select("response_id").distinct().count() == 8
    )


def test_live_run_loads_polled_boards_into_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        live, "HttpApi", partial(api.HttpApi, transport=answer_by_station)
    )
    stations(spark, "fine", "busy").write.parquet(f"{tmp_path}/station_list.parquet")
    with temporary_settings(
        spark, {live.API_SETTING: BASE_URL, live.POLLS_SETTING: "1"}
    ):
        table_df = live.live_api_to_database(spark, str(tmp_path))
    assert values(table_df, "id", "vehicle", "delayarr", "delaydep") == [
        ("fine", "TR.1", 120, 120)
    ]


@pytest.mark.parametrize("setting", [live.TOPIC_SETTING, live.TABLE_SETTING])
def test_recorded_responses_are_not_written_to_configured_topic_or_table(
    spark, awkward_dir, tmp_path, setting
):
    with temporary_settings(spark, {setting: f"{tmp_path}/real"}):
        with pytest.raises(ValueError, match=live.API_SETTING):
            live.live_api_to_database(spark, awkward_dir)
    assert not list(tmp_path.iterdir())


def test_single_poller_requests_are_balanced_across_partitions(spark):
    runs_df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "1L AS poller_id", "id AS cycle_no"
    )
    requests_df = polling.build_run_requests(stations(spark, "A"), runs_df)
    partition_sizes = values(requests_df.groupBy(spark_partition_id()).count(), "count")
    assert [size for (size,) in partition_sizes] == pytest.approx(
        [500_000] * 4, rel=0.1
    )


class FakeResponse(io.BytesIO):
    status = 200


def test_http_get_enforces_deadline(monkeypatch):
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda request, timeout: FakeResponse(b"{}")
    )
    assert api.http_get(BASE_URL, 30) == (200, b"{}")
    with pytest.raises(TimeoutError):
        api.http_get(BASE_URL, -1)


def test_http_get_times_out_on_stalled_read(monkeypatch):
    monkeypatch.setattr(FakeResponse, "read1", lambda *_: time.sleep(3), raising=False)
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda request, timeout: FakeResponse()
    )
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        api.http_get(BASE_URL, 0.1)
    assert time.monotonic() - start_time < 2


def test_http_get_returns_status_code_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", {}, io.BytesIO()
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert api.http_get(BASE_URL, 30) == (429, b"")
