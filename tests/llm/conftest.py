"""Fixtures that make small corpora exercise the same code paths as large ones."""

from __future__ import annotations

import pytest

from trackside.session import temporary_settings


@pytest.fixture
def tiny_batches(spark):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        yield
