"""Run plans concurrently, since a single plan leaves most cores idle on small datasets."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from trackside.plans import catalog
from trackside.scratch import materialize
from trackside.session import temporary_settings


def run_selected_plans(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, str] | None = None,
) -> dict[str, Future[DataFrame]]:
    """Run the plan ``name`` of each selected test that uses the calling fixture and return futures by name."""

    def run_plan(name: str) -> DataFrame:
        session = spark.newSession()
        with temporary_settings(session, settings or {}):
            return materialize(catalog.plans()[name](session, data_dir))

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    plan_names = {test.callspec.params["name"] for test in tests}
    with ThreadPoolExecutor(min(6, spark.sparkContext.defaultParallelism)) as pool:
        return {
            name: pool.submit(run_plan, name)
            for name in catalog.plans()
            if name in plan_names
        }
