"""Builders for small test inputs. All stations and trains are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackside.schemas import BOARD_ROW, MESSAGE

# 2024-01-01 00:00:00 UTC. Test times are offsets in seconds from this timestamp.
START_S = 1_704_067_200


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START_S``."""
    return datetime.fromtimestamp(START_S, timezone.utc) + timedelta(seconds=seconds)


def to_arrow(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows``, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    tuples = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(tuples, key=lambda row: [(item is None, item) for item in row])


def place(station_number: int) -> dict:
    """Build a station object in the API's ``stationinfo`` format."""
    return {
        "locationX": str(4 + station_number / 8),
        "locationY": str(50 + station_number / 16),
        "id": f"ST.{station_number}",
        "name": f"Station {station_number}",
    }


def entry(**changes: object) -> dict:
    """Build a board entry for one train, overriding the defaults with ``changes``."""
    defaults = {
        "delay": "120",
        "time": str(START_S + 300),
        "vehicle": "TR.1",
        "platform": "3",
    }
    return defaults | {"stationinfo": place(2)} | changes


def make_board(
    direction: str, seconds: int, *entries: dict | None, **changes: object
) -> dict:
    """Build a board payload for station 1."""
    header = {"timestamp": str(START_S + seconds), "stationinfo": place(1)}
    return header | {f"{direction}s": {direction: list(entries)}} | changes


def arrival(seconds: int, **changes: object) -> dict:
    """Build an arrival board with one train, applying ``changes`` to its entry."""
    return make_board("arrival", seconds, entry(**changes))


def departure(seconds: int, **changes: object) -> dict:
    """Build a departure board with the same train as ``arrival``."""
    defaults = {"delay": "60", "time": str(START_S + 420), "stationinfo": place(4)}
    return make_board("departure", seconds, entry(**defaults | changes))


def encode(document: dict | bytes | None) -> bytes | None:
    """Serialize a dict as a JSON message value. Bytes and None pass through."""
    return json.dumps(document).encode() if isinstance(document, dict) else document


def messages(spark: SparkSession, *documents: dict | bytes | None) -> DataFrame:
    """Build a DataFrame of messages with null keys and sequential offsets starting at 0."""
    rows = [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "appended_at": at(offset),
            "value": value,
        }
        for offset, value in enumerate(map(encode, documents))
    ]
    return make_df(spark, rows, MESSAGE)


def observation(seconds: float, **changes: object) -> dict:
    """Build a board history row for train 1 at station 1."""
    return {"timestamp": at(seconds), "id": "ST.1", "vehicle": "TR.1"} | changes


def history(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a board history DataFrame from ``rows``."""
    return make_df(spark, rows, BOARD_ROW)


def make_arrival_history(spark: SparkSession, num_stations: int) -> DataFrame:
    """Build a board history DataFrame with ten observations of one arrival per station."""
    rows = [
        observation(60 * minute, id=f"ST.{station}", timearr=at(600), delayarr=0)
        for station in range(num_stations)
        for minute in range(10)
    ]
    return history(spark, *rows)
