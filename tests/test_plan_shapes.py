"""Check Spark physical plans for operations that would not scale to large tables."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from trackside import scratch
from trackside.operators import pairing, parsing
from trackside.plans import catalog
from trackside.sources.datasets import HISTORY, MESSAGES, RESPONSES, STATION_LIST

REPORTS = catalog.reports()
INPUTS = dict(
    zip(
        catalog.REPORT_INPUTS, [HISTORY, MESSAGES, RESPONSES, STATION_LIST], strict=True
    )
)


@pytest.fixture
def explain(capsys) -> Callable[[DataFrame], str]:
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def run_report(spark, awkward_dir) -> Callable[[str], DataFrame]:
    def run(name: str) -> DataFrame:
        required_inputs = catalog.get_required_inputs(REPORTS[name])
        return REPORTS[name](
            *[
                INPUTS[input_name].scan(spark, awkward_dir)
                for input_name in required_inputs
            ]
        )

    return run


def steps(plan: str, operator_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_nested_loops_and_python_udfs(
    spark, run_report, explain, monkeypatch, name
):
    plans, dataframe_class = [], type(spark.range(0))
    checkpoint = dataframe_class.checkpoint
    write_parquet = scratch.write_parquet

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(explain(df))
        return checkpoint(df)

    def explain_and_write(df: DataFrame, *args: object) -> None:
        plans.append(explain(df))
        write_parquet(df, *args)

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    monkeypatch.setattr(scratch, "write_parquet", explain_and_write)
    plans.append(explain(run_report(name)))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", "".join(plans))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("board_count", {"id"}),
        ("most_delayed_trains", {"timestamp", "id", "vehicle", "timearr", "delayarr"}),
        ("approx_late_hotspots", {"id", "delaydep"}),
    ],
)
def test_reports_prune_unused_columns(run_report, explain, name, columns):
    assert columns_read(explain(run_report(name))) == [columns]


def test_preview_range_scan_reads_only_timestamp(run_report, explain):
    assert {"timestamp"} in columns_read(explain(run_report("board_preview")))


def test_delay_predicate_is_pushed_down_to_scan(run_report, explain):
    assert "GreaterThanOrEqual(delaydep,300)" in explain(
        run_report("approx_late_hotspots")
    )


def test_load_plan_has_one_scan_two_shuffles_and_no_joins(spark, awkward_dir, explain):
    plan = explain(
        pairing.board_rows(
            parsing.explode_board_entries(MESSAGES.scan(spark, awkward_dir))
        )
    )
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), steps(plan, r"\w+Join")) == (
        1,
        2,
        0,
    )


def test_entry_filters_do_not_reparse_json(spark, awkward_dir, explain):
    entries_df = parsing.explode_board_entries(
        MESSAGES.scan(spark, awkward_dir), ["id", "delay_s"]
    )
    filtered_plan = explain(entries_df.where("id = 'HUB' AND delay_s > 0"))
    assert (
        filtered_plan.count("from_json") == explain(entries_df).count("from_json") > 0
    )
    assert "vehicleinfo" not in filtered_plan
