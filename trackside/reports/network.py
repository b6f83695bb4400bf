"""Graph analysis of the observed rail network and of delay propagation through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    unix_micros,
    when,
)

from trackside.functions.times import (
    utc_midnight,
    seconds_between,
    utc_date,
    within_seconds,
)
from trackside.operators import graphs
from trackside.operators.ordering import MIN, OrderedRows
from trackside.operators.skew import SkewAwareLookup
from trackside.operators.stops import (
    EVENT_KEY,
    hops,
    is_late,
    stop_events,
    with_previous_event,
)
from trackside.schemas import ARRIVAL, DEPARTURE
from trackside.scratch import materialize


def _station_nodes(history: DataFrame) -> DataFrame:
    """Return each polled station as a ``node``, with its row ``count``."""
    return materialize(history.groupBy(col("id").alias("node")).count())


def _find_busiest_station(stations: DataFrame) -> DataFrame:
    return stations.orderBy(desc("count"), "node").limit(1).select("node")


def _station_edges(history: DataFrame) -> DataFrame:
    return hops(history).withColumnsRenamed({"from_id": "node", "to_id": "target"})


def network_components(history: DataFrame) -> DataFrame:
    """Assign each station to a connected component, identified by its smallest station id."""
    members = graphs.connected_components(
        _station_nodes(history), _station_edges(history)
    )
    members = materialize(
        members.withColumnsRenamed({"node": "id", "component": "component_id"})
    )
    sizes = members.groupBy("component_id").agg(count("*").alias("component_size"))
    members_with_size = SkewAwareLookup(sizes, ["component_id"]).join_to(members)
    return members_with_size.select("id", "component_id", "component_size")


def travel_times_from_hub(history: DataFrame) -> DataFrame:
    """Find shortest paths from the busiest station by planned running time, with link counts."""
    stations = _station_nodes(history)
    min_cost = F.min(seconds_between("timedep", "timearr")).alias("cost_s")
    edges = _station_edges(history).groupBy("node", "target").agg(min_cost)
    initial_label = struct(
        lit(0).cast("long").alias("running_s"), lit(0).alias("links")
    )
    next_label = struct(
        (col("label.running_s") + col("cost_s")).alias("running_s"),
        (col("label.links") + 1).alias("links"),
    )
    reachable = graphs.propagate_min_labels(
        _find_busiest_station(stations).withColumn("label", initial_label),
        edges,
        next_label,
    )
    return stations.join(reachable, "node", "left").select(
        col("node").alias("id"), "label.*"
    )


def earliest_arrivals(history: DataFrame) -> DataFrame:
    """Find each day's earliest arrivals from the busiest station, using actual train times."""
    edges = materialize(
        _station_edges(history)
        .filter(col("reached_at") > col("left_at"))
        .select("node", "target", "left_at", "reached_at")
        .withColumn("service_date", utc_date("left_at"))
    )
    source_nodes = (
        edges.select("service_date")
        .distinct()
        .withColumns(
            {
                "node": _find_busiest_station(_station_nodes(history)).scalar(),
                "label": utc_midnight("service_date"),
            }
        )
    )
    feasible_arrival = when(col("label") <= col("left_at"), col("reached_at"))
    reachable = graphs.propagate_min_labels(
        source_nodes, edges, feasible_arrival, per=["service_date"]
    )
    return reachable.toDF("service_date", "id", "reached_at")


def station_importance(history: DataFrame) -> DataFrame:
    """Compute each station's PageRank, weighting edges by their number of observed hops."""
    stations = _station_nodes(history)
    edges = materialize(
        _station_edges(history).groupBy("node", "target").agg(count("*").alias("hops"))
    )
    out_degree_lookup = SkewAwareLookup(
        edges.groupBy("node").agg(F.sum("hops").alias("out_hops")), ["node"]
    )
    edge_weight = (col("hops") / col("out_hops")).alias("share")
    scores = graphs.page_rank(
        stations, out_degree_lookup.join_to(edges).select("node", "target", edge_weight)
    )
    return (
        out_degree_lookup.join_to(scores, "left")
        .fillna({"out_hops": 0})
        .select(col("node").alias("id"), "out_hops", "score")
    )


def delay_root_causes(history: DataFrame, lookback_s: int = 600) -> DataFrame:
    """Trace each late event to its root cause event and return its depth in the causal chain.

    A delay is attributed to the train's previous event if that was late. Otherwise, a late arrival
    is attributed to the last late departure from its platform, listed up to ``lookback_s`` earlier.
    """
    events = stop_events(history).select(*EVENT_KEY, "delay_s", "platform")
    previous_event_key = struct(
        "previous.id", "vehicle", "previous.direction", "previous.listed_at"
    )
    late_events = (
        with_previous_event(events)
        .filter(is_late())
        .withColumn(
            "own_previous", when(is_late("previous.delay_s"), previous_event_key)
        )
        .select(*EVENT_KEY, "platform", "own_previous")
    )
    event_node = struct(*EVENT_KEY).alias("node")
    recency_key = struct((-unix_micros("listed_at")).alias("age"), event_node)
    platform_events = OrderedRows(
        late_events, ["id", "platform"], ["listed_at", "direction", "vehicle"]
    )
    is_blocked = (
        (col("direction") == ARRIVAL)
        & col("platform").isNotNull()
        & within_seconds("last_out.node.listed_at", "listed_at", lookback_s)
    )
    parent = coalesce("own_previous", when(is_blocked, col("last_out.node")))
    forest = platform_events.with_earlier(
        MIN, last_out=when(col("direction") == DEPARTURE, recency_key)
    ).select(event_node, parent.alias("parent"))
    root_cols = [col(f"root.{name}").alias(f"root_{name}") for name in EVENT_KEY]
    return graphs.find_roots(forest).select("node.*", *root_cols, "depth")
