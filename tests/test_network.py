"""Compare the graph algorithms with Python reference implementations."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import make_df, values
from tests.comparing import connect_duckdb
from trackside.operators import graphs, skew
from trackside.plans import analytics
from trackside.plans.sql import statement
from trackside.schemas import INT, make_struct


class Event(NamedTuple):
    listed_s: float
    direction: str
    id: str
    vehicle: str
    platform: str | None
    is_late: bool


def events_by_train(data_dir: str) -> list[list[Event]]:
    columns = "epoch(listed_at), direction, id, vehicle, platform, coalesce(delay_s >= 300, false)"
    rows = (
        connect_duckdb(data_dir)
        .sql(statement("final_stop_events"))
        .project(columns)
        .fetchall()
    )
    trains = defaultdict(list)
    for event in sorted(map(Event._make, rows)):
        trains[event.vehicle].append(event)
    return list(trains.values())


def links(spark, edges):
    return make_df(
        spark,
        [{"node": a, "target": b} for a, b in edges],
        make_struct(node=INT, target=INT),
    )


def test_find_roots_resolves_long_chain(spark, capsys):
    chain_df = spark.range(600).selectExpr("id AS node", "nullif(id - 1, -1) AS parent")
    roots_df = graphs.find_roots(chain_df)
    assert values(roots_df) == [(node, 0, node) for node in range(600)]
    # A size estimate that compounds across iterations would stall query planning on deeper graphs.
    roots_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)


def test_connected_components_on_long_shuffled_paths(spark):
    nodes = Random(1).sample(range(401), 401)
    paths = [nodes[:250], nodes[250:400], nodes[400:]]
    components_df = graphs.connected_components(
        spark.range(401).selectExpr("int(id) AS node"),
        links(spark, [edge for path in paths for edge in pairwise(path)]),
    )
    assert dict(values(components_df)) == {
        node: min(path) for path in paths for node in path
    }


def test_label_propagation_prefers_lower_cost_path_over_direct_edge(spark):
    edges_df = links(spark, [*pairwise(range(21)), (0, 20), (20, 0), (30, 0)])
    cost = F.pow(col("target") - col("node"), 2).cast("int")
    source_df = spark.range(1).selectExpr("0 AS node", "0 AS label")
    distances_df = graphs.propagate_min_labels(source_df, edges_df, col("label") + cost)
    assert values(distances_df) == [(node, node) for node in range(21)]


def test_station_importance_matches_exact_pagerank_within_tolerance(spark, data_dir):
    result = values(analytics.station_importance(spark, data_dir))
    stations = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT id FROM board_history ORDER BY id")
        .fetchall()
    )
    index = {station: i for i, (station,) in enumerate(stations)}
    adjacency = np.zeros((len(index), len(index)))
    for train in events_by_train(data_dir):
        for src, dst in pairwise(train):
            is_hop = (src.direction, dst.direction) == ("departure", "arrival")
            if is_hop and src.id != dst.id and dst.listed_s - src.listed_s <= 7200:
                adjacency[index[src.id], index[dst.id]] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(index)
    )
    teleport = np.full(len(index), 0.15 / len(index))
    exact_ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T, teleport
    )

    assert [row[:2] for row in result] == list(zip(index, out_degree.flat, strict=True))
    assert [row[2] for row in result] == pytest.approx(exact_ranks.tolist(), rel=1e-3)
    assert sum(row[2] for row in result) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("slice_rows", [skew.ROWS_PER_TASK, 5], ids=["whole", "sliced"])
def test_root_causes_match_parent_traversal(spark, data_dir, monkeypatch, slice_rows):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", slice_rows)
    trains = events_by_train(data_dir)
    late_events = [event for train in trains for event in train if event.is_late]
    parents = {}
    for event in late_events:
        blockers = [
            candidate
            for candidate in late_events
            if (candidate.direction, event.direction) == ("departure", "arrival")
            and event.platform is not None
            and (candidate.id, candidate.platform) == (event.id, event.platform)
            and 1 <= event.listed_s - candidate.listed_s <= 600
        ]
        parents[event] = min(
            blockers, key=lambda b: (-b.listed_s, b.vehicle), default=None
        )
    for previous, event in (pair for train in trains for pair in pairwise(train)):
        if previous.is_late and event.listed_s - previous.listed_s <= 7200:
            parents[event] = previous

    expected = []
    for event in late_events:
        root, depth = event, 0
        while parents[root]:
            root, depth = parents[root], depth + 1
        expected.append((*event[:4], *root[:4], depth))

    root_causes_df = analytics.delay_root_causes(spark, data_dir).selectExpr(
        *("unix_seconds(listed_at)", "direction", "id", "vehicle"),
        *(
            "unix_seconds(root_listed_at)",
            "root_direction",
            "root_id",
            "root_vehicle",
            "depth",
        ),
    )
    assert values(root_causes_df) == sorted(expected)
