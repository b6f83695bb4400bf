"""Tests that the code paths for large or skewed data give the same results as the standard ones."""

from __future__ import annotations

from concurrent.futures import Future

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from tests.building import (
    arrival,
    at,
    departure,
    make_arrival_history,
    messages,
    values,
)
from tests.comparing import assert_same_rows, connect_duckdb
from tests.running import run_selected_plans
from trackside.jobs.retention import unchanged_intervals
from trackside.operators import pairing, parsing, percentiles, skew
from trackside.operators.ordering import MIN, SUM, OrderedRows
from trackside.plans.sql import statement
from trackside.session import temporary_settings

NO_BROADCAST_OR_COALESCE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame: two thirds of the rows have key 0 and a few have a null key."""
    return spark.range(3000).selectExpr(
        "id AS n",
        "if(id % 3 > 0, 0, nullif(id % 100, 7)) AS key",
        "pmod(hash(id), 500) AS value",
    )


def lower_skew_thresholds(patch: pytest.MonkeyPatch) -> None:
    patch.setattr(skew, "BROADCAST_BYTES", -1)
    patch.setattr(skew, "ROWS_PER_TASK", 5)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    lower_skew_thresholds(monkeypatch)
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE):
        yield


@pytest.fixture(scope="module")
def large_outcomes(request, spark, awkward_dir) -> dict[str, Future[DataFrame]]:
    with pytest.MonkeyPatch.context() as patch:
        lower_skew_thresholds(patch)
        return run_selected_plans(request, spark, awkward_dir, NO_BROADCAST_OR_COALESCE)


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in values(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "overall"])
@pytest.mark.parametrize("slice_rows", [1, 1000, 10_000])
def test_range_partitioned_windows_match_native_windows(
    rows, as_if_large, monkeypatch, keys, slice_rows
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", slice_rows)
    ordered = OrderedRows(rows, keys, ["value", -col("n")])
    window = Window.partitionBy(*keys).orderBy("value", desc("n"))
    assert_same_rows(
        ordered.with_previous(["n"]).select("n", "previous.n"),
        rows.select("n", lag("n").over(window).alias("n")),
    )
    assert_same_rows(
        ordered.with_number("number"),
        rows.withColumn("number", row_number().over(window).cast("long")),
    )
    sparse_value = when(col("n") % 400 == 1, -col("value"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    for aggregation in (SUM, MIN):
        assert_same_rows(
            ordered.with_earlier(aggregation, so_far=sparse_value),
            rows.withColumn(
                "so_far", aggregation.aggregate(sparse_value).over(preceding_window)
            ),
        )


def test_rows_with_same_key_and_time_are_spread_across_partitions(rows, as_if_large):
    ordered = OrderedRows(rows.withColumn("time", lit(0)), ["key"], ["time", "n"])
    assert largest_task_share(ordered.with_number("number").filter("number > 0")) < 0.2
    assert (
        largest_task_share(ordered.with_previous(["n"]).filter("previous.n < n")) < 0.2
    )


def test_range_partitioning_scales_to_large_cluster_partition_counts(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "most_pieces", lambda _: 64_000)
    numbered_df = OrderedRows(spark.range(100_000), [], ["id"]).with_number("number")
    assert numbered_df.filter("number = id + 1").count() == 100_000


def test_histogram_percentiles_match_sort_based_percentiles(rows):
    grouped_histogram = percentiles.build_histogram(rows, ["key"], "value").groupBy(
        "key"
    )
    nearest_rank_sql = "element_at(sort_array(collect_list(value)), int(ceil(95 * count(*) / 100))) AS p"
    assert_same_rows(
        grouped_histogram.agg(percentiles.percentile("value", 95).alias("p")),
        rows.groupBy("key").agg(expr(nearest_rank_sql)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, rows, as_if_large, how
):
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = skew.SkewAwareLookup(lookup_df, ["key"]).join_to(rows, how)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.2


def test_large_fan_out_join_spreads_hot_key_across_partitions(spark, rows, as_if_large):
    nodes_df = spark.range(50).selectExpr("id AS key")
    joined_df = skew.FanOutTable(rows, ["key"]).join_to(nodes_df)
    assert_same_rows(joined_df, nodes_df.join(rows, "key"))
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize(
    ("arrivals", "departures"), [(20_000, 2), (2, 20_000), (20_000, 0), (2000, 2000)]
)
def test_pairing_spreads_duplicate_entries_across_partitions(
    spark, arrivals, departures
):
    num_copies = lit([arrivals, departures, 1])[col("msg_offset").cast("int")]
    skewed_df = messages(
        spark, arrival(5), departure(8), arrival(5, vehicle="TR.2")
    ).withColumn(
        "msg_partition", explode(F.slice(sequence(lit(1), lit(20_000)), 1, num_copies))
    )
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE):
        paired_df = pairing.pair_entries(parsing.explode_board_entries(skewed_df))
        assert values(paired_df.groupBy("vehicle", "sides").count()) == [
            (
                "TR.1",
                "both" if departures else "arrival",
                arrivals * max(departures, 1),
            ),
            ("TR.2", "arrival", 1),
        ]
        assert largest_task_share(paired_df) <= 0.51


@pytest.mark.parametrize(
    "name",
    [
        "fetch_boards",
        "current_board",
        "train_positions",
        "vanished_trains",
        "platform_conflicts",
        "route_delays",
        "rekey_topic_by_station",
        "network_components",
        "earliest_arrivals",
    ],
)
def test_plans_match_reference_sql_without_broadcast_joins(
    large_outcomes, awkward_dir, name
):
    assert_same_rows(
        large_outcomes[name].result(), connect_duckdb(awkward_dir).sql(statement(name))
    )


@pytest.mark.parametrize("stations", [100, 400])
def test_compaction_partition_size_stays_bounded_as_history_grows(
    spark, monkeypatch, stations
):
    monkeypatch.setattr(skew, "TASK_BYTES", 15_000)
    intervals_df = unchanged_intervals(make_arrival_history(spark, stations))
    assert max(intervals_df.rdd.glom().map(len).collect()) < 40
    actual = values(intervals_df, "first_seen", "last_seen", "observations")
    assert actual == [(at(0), at(540), 10)] * stations
