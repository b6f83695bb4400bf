"""Spark session creation and configuration for the library's jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep streaming state on local disk instead of the heap, and upload only a changelog per batch.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For checkpoints on a mounted file system, where renames are atomic and Hadoop already keeps
# checksums. Spark's default checkpoint file manager spawns several processes per file there.
POSIX_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Unlike the default INT96, this type has Parquet statistics, so time filters can skip row groups.
PARQUET_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Spark sizes tasks by compressed bytes, and board data expands 10-20x in memory.
_MAX_COMPRESSED_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 24 << 20,
}

DEFAULTS = {
    **PARQUET_TIMESTAMPS,
    # Streams run for months, and the small checkpoints some micro-batches write would accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # Board data compresses about 20x, so even a small file split justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Results do not depend on them."""
    options = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return partition size caps that fit board data in task memory, keeping lower session values."""
    return {
        name: str(max_bytes)
        for name, max_bytes in _MAX_COMPRESSED_BYTES.items()
        if _parse_byte_size(spark.conf.get(name)) > max_bytes
    }


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block. A stream started there keeps them for its lifetime."""
    current = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: value for name, value in current.items() if value != settings[name]
    }
    try:
        for name in to_restore:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
