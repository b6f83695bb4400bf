"""Compare approximate aggregations and dashboard metrics with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.building import history, observation, values
from tests.comparing import connect_duckdb
from trackside.plans import analytics
from trackside.plans.sql import statement
from trackside.reports.dashboard import monitoring_dashboard


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with too many distinct stations, trains and delays for exact sketches."""
    output_dir = tmp_path_factory.mktemp("crowded")
    spark.range(150_000).selectExpr(
        "timestamp_seconds(id * 7) AS timestamp",
        "string(if(id % 7 = 0, -id, int(pow(pmod(hash(id, 1), 1000) / 1000, 4) * 60))) AS id",
        "string(pmod(hash(id, 2), 40000)) AS vehicle",
        "pmod(hash(id, 3), 100000) AS delayarr",
        "pmod(hash(id, 4), 3000) AS delaydep",
    ).write.parquet(f"{output_dir}/board_history.parquet")
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def history_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_delays_within_rank_tolerance(spark, history_dir):
    exact = connect_duckdb(history_dir).sql(
        "SELECT id, list(delayarr ORDER BY delayarr) FROM board_history"
        " WHERE delayarr IS NOT NULL GROUP BY ROLLUP (id)"
    )
    delays_by_station = dict(exact.fetchall())
    estimated = values(analytics.approx_delay_percentiles(spark, history_dir))
    assert len(estimated) == len(delays_by_station)
    for station, count, *estimates in estimated:
        delays = delays_by_station[station]
        assert count == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low_rank = bisect_left(delays, estimate)
            high_rank = bisect_right(delays, estimate)
            assert low_rank < high_rank
            assert (
                low_rank <= (quantile + 0.005) * count + 1
                and high_rank >= (quantile - 0.005) * count - 1
            )


def test_distinct_train_counts_are_within_five_percent(spark, history_dir):
    exact = connect_duckdb(history_dir).sql("""
        WITH seen AS (SELECT id, timestamp::DATE AS date, vehicle FROM board_history)
        SELECT d.id, d.date, count(*) FILTER (s.date = d.date),
               count(DISTINCT vehicle) FILTER (s.date = d.date), count(DISTINCT vehicle)
        FROM (SELECT DISTINCT id, date FROM seen) d
        JOIN seen s ON s.id = d.id AND s.date BETWEEN d.date - 6 AND d.date
        GROUP BY ALL ORDER BY ALL""")
    estimated = values(analytics.approx_distinct_trains(spark, history_dir))
    for estimate, expected in zip(estimated, exact.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_hotspots_include_heavy_hitters_and_exclude_infrequent_stations(
    spark, history_dir
):
    exact_sql = (
        "SELECT id, count(*) FROM board_history WHERE delaydep >= 300 GROUP BY id"
    )
    late_counts = dict(connect_duckdb(history_dir).sql(exact_sql).fetchall())
    total = sum(late_counts.values())
    hotspots = values(analytics.approx_late_hotspots(spark, history_dir))
    assert {row[0] for row in hotspots} >= {
        station_id for station_id, n in late_counts.items() if n >= 0.01 * total
    }
    for station, estimate, total_late in hotspots:
        assert total_late == total and late_counts[station] >= 0.005 * total
        assert abs(estimate - late_counts[station]) <= 0.005 * total


def test_dashboard_totals_match_stop_events(spark, data_dir):
    dashboard_df = analytics.monitoring_dashboard(spark, data_dir)
    connection = connect_duckdb(data_dir)
    events = connection.sql(statement("final_stop_events")).filter(
        "delay_s IS NOT NULL"
    )

    counts_df = (
        dashboard_df.filter("metric IN ('trains', 'observations')")
        .groupBy("chart")
        .sum("value")
    )
    totals = dict(values(counts_df))
    for chart in (
        "headline",
        "hourly_punctuality",
        "train_types",
        "delay_distribution",
    ):
        assert totals[chart] == totals["station_map"] == len(events)
    assert totals["feed_health"] == len(connection.table("board_history"))

    for chart, column in [("worst_stations", "id"), ("worst_trains", "vehicle")]:
        chart_df = dashboard_df.filter(
            f"chart = '{chart}' AND direction = 'arrival' AND metric = 'lost_s'"
        )
        arrivals = events.filter("direction = 'arrival'")
        ranked_delays = arrivals.aggregate(
            f"{column}, sum(greatest(delay_s, 0))"
        ).order("2 DESC, 1")
        assert values(chart_df, "label", "value") == sorted(
            ranked_delays.limit(20).fetchall()
        )


def test_dashboard_uses_latest_valid_station_coordinates(spark):
    coordinates = [(4.0, 50.0), (5.0, 49.0), (0.0, 0.0), (None, 51.0)]
    rows = [
        observation(n, locationx=x, locationy=y) for n, (x, y) in enumerate(coordinates)
    ]
    positions_df = monitoring_dashboard(history(spark, *rows)).filter(
        "chart = 'station_positions'"
    )
    assert values(positions_df, "metric", "value") == [
        ("locationx", 5),
        ("locationy", 49),
    ]
