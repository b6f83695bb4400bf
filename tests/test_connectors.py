"""Test what the Kafka and Cassandra adapters pass to their connectors, using a fake data source.

No broker or database is required. Host names are placeholders.
"""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.building import arrival, at, history, messages, observation, values
from trackside.schemas import BOARD_ROW, LONG, MESSAGE
from trackside.sources.tables import CassandraTable, open_board_table
from trackside.sources.topics import open_topic


class RecordingDataSource(DataSource, DataSourceReader, DataSourceWriter):
    """Fake data source that records its call options to a file and returns one row with Kafka's columns."""

    @classmethod
    def name(cls):
        return "recorder"

    def note(self, **call_details):
        Path(self.options["notes"]).write_text(
            json.dumps({**self.options, **call_details})
        )

    def schema(self):
        self.note()
        base_schema = (
            "key binary, value binary, partition int, offset long, timestamp timestamp"
        )
        return f"{base_schema}, headers array<struct<key: string, value: binary>>"

    def reader(self, schema):
        return self

    def read(self, partition):
        yield b"arrival", b"{}", 2, 7, at(0), [("sequence_no", b"41")]

    def writer(self, schema, overwrite):
        self.note(columns=schema.names, overwrite=overwrite)
        return self

    def write(self, iterator):
        list(iterator)
        return WriterCommitMessage()


def test_kafka_reads_from_earliest_streams_from_latest_and_appends(spark, tmp_path):
    spark.dataSource.register(RecordingDataSource)
    recording_path = tmp_path / "notes.json"
    topic = open_topic(
        spark,
        f"kafka://one.example:9092,two.example:9092/boards?notes={recording_path}",
    )
    assert topic.source == "kafka"
    topic = replace(topic, source=RecordingDataSource.name())
    common_options = {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "notes": str(recording_path),
    }

    assert values(topic.read()) == [(2, 7, at(0), b"arrival", b"{}")]
    read_options = common_options | {
        "subscribe": "boards",
        "startingoffsets": "earliest",
    }
    assert json.loads(recording_path.read_text()) == read_options

    assert values(topic.read(sequence_no=LONG, other=LONG), "sequence_no", "other") == [
        (41, None)
    ]
    assert json.loads(recording_path.read_text()) == read_options | {
        "includeheaders": "true"
    }

    assert topic.stream().columns == MESSAGE.names
    assert json.loads(recording_path.read_text()) == read_options | {
        "startingoffsets": "latest"
    }

    topic.publish(messages(spark, arrival(5)))
    write_options = {
        "topic": "boards",
        "columns": ["key", "value", "headers"],
        "overwrite": False,
    }
    assert json.loads(recording_path.read_text()) == common_options | write_options


def test_cassandra_upsert_appends_only_board_row_columns(spark, tmp_path):
    spark.dataSource.register(RecordingDataSource)
    recording_path = tmp_path / "notes.json"
    table = CassandraTable(
        spark,
        "rail",
        "boards",
        {"notes": str(recording_path)},
        source=RecordingDataSource.name(),
    )
    table.upsert(history(spark, observation(0)).selectExpr("1 AS extra", "*"))
    assert json.loads(recording_path.read_text()) == {
        "keyspace": "rail",
        "table": "boards",
        "notes": str(recording_path),
        "columns": BOARD_ROW.names,
        "overwrite": False,
    }


def test_cassandra_primary_key_is_timestamp_station_and_vehicle(spark):
    ddl_lines = (
        open_board_table(spark, "cassandra://rail/boards")
        .create_statement()
        .splitlines()
    )
    assert ddl_lines[0] == "CREATE TABLE IF NOT EXISTS rail.boards ("
    assert ddl_lines[3:6] == ["  id text,", "  name text,", "  locationx float,"]
    assert ddl_lines[22] == "  PRIMARY KEY (timestamp, id, vehicle)"
