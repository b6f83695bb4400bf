"""Materialize a job's intermediate results as tables in the cluster's shared storage.

A materialized result survives executor loss, so its shuffle files are cleaned up immediately.
Joining two materialized tables also lets Spark split skewed join keys across many tasks.
"""

from __future__ import annotations

import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from trackside.scratch import scratch_folder, scratch_space, write_and_reload
from trackside.session import temporary_settings

_STEP_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def _write_intermediate(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, _STEP_SETTINGS):
        return write_and_reload(rows, path)


def saved(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table that outlives any workspace, for the caller to read later."""
    return _write_intermediate(rows, scratch_folder(rows.sparkSession, "result"))


def compute_scalar(rows: DataFrame, agg_expr: Column) -> Any:
    """Return the value of a global aggregate, or 0 if it is null."""
    return rows.agg(agg_expr).first()[0] or 0


class Workspace:
    """Context manager for a temporary directory of intermediate results, deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._space = scratch_space(spark, "steps")

    def __enter__(self) -> Self:
        self._path = self._space.__enter__()
        return self

    def __exit__(self, *exc_info: Any) -> None:
        self._space.__exit__(*exc_info)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that lasts for the lifetime of the workspace."""
        return _write_intermediate(rows, f"{self._path}/{uuid.uuid4().hex}")
