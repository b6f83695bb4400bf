"""Storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trackside.session import PARQUET_TIMESTAMPS, temporary_settings
from trackside.sources.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trackside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a ``scratch_folder`` path and delete the directory on exit."""
    parent_dir, _, name = scratch_folder(spark, label).rpartition("/")
    try:
        yield f"{parent_dir}/{name}"
    finally:
        Folder(spark, parent_dir).remove(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating the lineage."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _attach_observation(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate global ``aggregates`` in the same pass."""
    rows, observation = _attach_observation(rows, aggregates)
    return materialize(rows), observation.get


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as a new Parquet table, failing if ``path`` already exists."""
    with temporary_settings(rows.sparkSession, PARQUET_TIMESTAMPS):
        rows.write.partitionBy(*partition_by).parquet(path)


def write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` with ``write_parquet`` and read the table back."""
    write_parquet(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, scratch_dir: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but write a Parquet table, under ``scratch_dir`` if given.

    This is slightly more expensive, but enables column pruning and gives Spark accurate size
    statistics, whereas a checkpoint keeps the size estimate of its source plan.
    """
    rows, observation = _attach_observation(rows, aggregates)
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else scratch_folder(rows.sparkSession, "rows")
    )
    return write_and_reload(rows, path), observation.get


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on exit."""
    with scratch_space(rows.sparkSession, "rows") as path:
        yield write_and_reload(rows, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until exit for reuse across actions. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
