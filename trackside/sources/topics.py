"""Topics backed by Kafka, or by a Parquet directory if no broker is available."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    timestamp_seconds,
    try_element_at,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType

from trackside.operators.skew import salt
from trackside.schemas import MESSAGE, extended
from trackside.scratch import stored_briefly
from trackside.session import small_task_settings, temporary_settings
from trackside.sources.batch_log import BatchLog

# Board documents are highly repetitive, and zstd compresses them far better than the default codec.
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# The start of the year 10001, which is later than any valid board timestamp.
_END_RECORD_EPOCH_S = 253_433_923_200
# One empty entry per direction, so that the end record reaches every branch of a stream.
_END_RECORD_VALUE = '{"arrivals":{"arrival":[{}]},"departures":{"departure":[{}]}}'


def end_record_timestamp() -> Column:
    """Return the event time of an end record."""
    return timestamp_seconds(lit(_END_RECORD_EPOCH_S))


def create_end_record(spark: SparkSession) -> DataFrame:
    """Create the end-of-stream control record that tells consumers to flush buffered state."""
    return spark.range(1, numPartitions=1).select(
        lit(None).cast("long").alias("msg_partition"),
        lit(None).cast("long").alias("msg_offset"),
        end_record_timestamp().alias("appended_at"),
        lit(None).cast("binary").alias("key"),
        lit(_END_RECORD_VALUE).cast("binary").alias("value"),
    )


def is_end_record() -> Column:
    """Return whether a row comes from an end record. Regular messages always have an offset."""
    return col("msg_offset").isNull()


class Topic(Protocol):
    """An interface for publishing messages and reading them back with the ``MESSAGE`` schema."""

    def publish(self, messages: DataFrame) -> None:
        """Append rows of binary ``key`` and ``value``. Extra columns are passed through."""

    def read(self, **extra_cols: DataType) -> DataFrame:
        """Read all retained messages, including ``extra_cols``, which are null where missing."""

    def stream(self, **extra_cols: DataType) -> DataFrame:
        """Stream messages, including ``extra_cols``."""


class ParquetTopic:
    """A topic stored as Parquet files. The first publish fixes its number of partitions.

    A key always maps to the same partition. Offsets are contiguous from 0 within each partition.
    """

    def __init__(self, spark: SparkSession, path: str, num_partitions: int = 8) -> None:
        self._spark = spark
        self._log = BatchLog(spark, path, MESSAGE)
        self._partitions = num_partitions

    def publish(self, messages: DataFrame) -> None:
        """Atomically append rows of binary ``key`` and ``value``. Extra columns are preserved.

        Offsets follow row order. Each task numbers its own rows and is assigned an offset range in
        each topic partition, so there is no shuffle and a hot key stays distributed across tasks.
        """
        batch_number = self._log.latest() + 1
        end_offsets = self._end_offsets(batch_number - 1)
        partition = salt([coalesce("key", "value")], len(end_offsets)).cast("long")
        id_cols = {"_task": spark_partition_id(), "_row": monotonically_increasing_id()}
        numbered_df = (
            messages.withColumns({"msg_partition": partition, **id_cols})
            .sortWithinPartitions("msg_partition", "_row")
            .withColumns(id_cols)
        )
        spark = messages.sparkSession
        settings = _ZSTD_COMPRESSION_CONF | small_task_settings(spark)
        with temporary_settings(spark, settings), stored_briefly(numbered_df) as df:
            ranges = df.groupBy("_task", "msg_partition").agg(
                F.min("_row"), F.count("*")
            )
            ranges = sorted(ranges.collect())
            # The delta from row ID to offset for each task and topic partition.
            deltas = [
                [0] * len(end_offsets)
                for _ in range(ranges[-1]["_task"] + 1 if ranges else 0)
            ]
            for task_id, partition_id, first_row_id, count in ranges:
                deltas[task_id][partition_id] = end_offsets[partition_id] - first_row_id
                end_offsets[partition_id] += count
            delta_lookup = from_json(lit(json.dumps(deltas)), "array<array<long>>")
            metadata = {
                "msg_offset": col("_row")
                + delta_lookup[col("_task")][col("msg_partition")],
                "appended_at": current_timestamp(),
            }
            self._log.write(
                df.withColumns(metadata).drop(*id_cols), batch_number, notes=end_offsets
            )

    def close(self) -> None:
        """Close the topic permanently. Jobs with a watermark treat subsequent messages as late."""
        self._log.write(
            create_end_record(self._spark), notes=self._end_offsets(self._log.latest())
        )

    def read(self, **extra_cols: DataType) -> DataFrame:
        """Read all messages, with ``extra_cols`` if given, otherwise with all published columns."""
        paths = (
            []
            if extra_cols
            else [self._log.folder / name for name in self._log.folders()]
        )
        messages = (
            self._spark.read.parquet(*paths) if paths else self._with(extra_cols).read()
        )
        return messages.filter(~is_end_record())

    def stream(self, **extra_cols: DataType) -> DataFrame:
        """Stream messages from the earliest offset, including ``extra_cols``."""
        return self._with(extra_cols).stream()

    def _with(self, extra_cols: Mapping[str, DataType]) -> BatchLog:
        return BatchLog(
            self._spark, self._log.folder.path, extended(MESSAGE, **extra_cols)
        )

    def _end_offsets(self, batch_number: int) -> list[int]:
        batch = self._log.batch(batch_number)
        return (batch and batch.notes) or [0] * self._partitions


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger``, security
    settings, or ``minPartitions`` to increase parsing parallelism for a topic with few partitions.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    source: str = "kafka"

    def publish(self, messages: DataFrame) -> None:
        """Append rows of binary ``key`` and ``value``. Extra columns become headers."""
        headers = [
            struct(lit(name).alias("key"), _as_bytes(name).alias("value"))
            for name in messages.columns
            if name not in ("key", "value")
        ]
        records = messages.select("key", "value")
        if headers:
            records = messages.select("key", "value", array(*headers).alias("headers"))
        writer = records.write.format(self.source).options(
            **self._options(topic=self.name)
        )
        writer.mode("append").save()

    def read(self, **extra_cols: DataType) -> DataFrame:
        """Read all retained messages, with the headers named in ``extra_cols`` as columns."""
        return self._load(self.spark.read, "earliest", extra_cols)

    def stream(self, **extra_cols: DataType) -> DataFrame:
        """Stream new messages. A job with a checkpoint resumes from its saved offsets instead."""
        return self._load(self.spark.readStream, "latest", extra_cols)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        starting_offsets: str,
        extra_cols: Mapping[str, DataType],
    ) -> DataFrame:
        header_opts = {"includeHeaders": "true"} if extra_cols else {}
        options = self._options(
            subscribe=self.name, startingOffsets=starting_offsets, **header_opts
        )
        return _parse_kafka_records(
            reader.format(self.source).options(**options).load(), extra_cols
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


def _as_bytes(column: str) -> Column:
    return col(column).cast("string").cast("binary")


def _get_header(name: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return try_element_at(matching_headers, lit(-1))["value"].cast("string")


def _parse_kafka_records(
    records: DataFrame, extra_cols: Mapping[str, DataType]
) -> DataFrame:
    return records.select(
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        "key",
        "value",
        *[
            _get_header(name).try_cast(dtype).alias(name)
            for name, dtype in extra_cols.items()
        ],
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a topic from ``kafka://<servers>/<topic>?<option>=<value>&...`` or a Parquet path."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return ParquetTopic(spark, uri)
