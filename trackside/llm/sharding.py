"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Follows Ugander and Backstrom. In each pass, every node finds the shard holding most of its
neighbours. The driver collects only the total bytes of proposed moves by source, target and
priority. These determine each shard's admission threshold, and the nodes that meet it move.

Identical texts form a single node, so they are split only if they would overflow a shard. Isolated
nodes are assigned last to even out any remaining imbalance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    count,
    crc32,
    explode,
    floor,
    get,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from trackside.llm.corpus import text_bytes, text_or_empty
from trackside.llm.ranking import with_exclusive_prefix_sum
from trackside.llm.workspace import Workspace, compute_scalar
from trackside.operators.skew import salt

# The driver collects one row per shard pair and priority, so the shard count must stay small.
MAX_SHARDS = 64
# Nodes above this fraction of a shard are assigned individually. Smaller ones cause little skew.
_HEAVY_NODE_FRACTION = 1 / 128
# Moves with a similar gain per byte are salted into this many buckets, admitted separately.
_LOTS = 16


def long_line_hashes(*, min_chars: int = 60) -> Column:
    """Hash a text's long lines for use as link keys, since near-duplicates tend to share them."""
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: length(line) >= min_chars
    )
    return array_distinct(transform(lines, lambda line: xxhash64(line)))


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    link_keys: Column | None = None,
    passes: int = 5,
    slack: float = 0.002,
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` per row, with contiguous slots from 0.

    A row's size is its UTF-8 byte length plus 1. Documents are linked if they share an element of
    the ``link_keys`` array, which defaults to ``long_line_hashes()``. No move takes a shard more
    than ``slack`` above the mean load, and initial assignments deviate from the target load by
    less than 1/128 of a shard.

    Null texts are treated as empty and identical. Ids may be null or duplicated, and each duplicate
    row gets its own slot. A document larger than a shard gets a dedicated shard. Other columns are
    used only by ``link_keys``.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"shards must lie between 1 and {MAX_SHARDS}; shard each again for more"
        )
    columns = {
        "size": (length(text_bytes()) + 1).cast("long"),
        "text_crc32": crc32(text_bytes()),
        "node": xxhash64(text_bytes()),
        "keys": _hash_keys(long_line_hashes() if link_keys is None else link_keys),
        "row": monotonically_increasing_id(),
    }
    with Workspace(docs.sparkSession) as workspace:
        doc_nodes = workspace.save(
            docs.select("doc_id", *[col.alias(name) for name, col in columns.items()])
        )
        capacity = compute_scalar(doc_nodes, F.sum("size")) / shards * (1 + slack)
        doc_nodes, heavy_labels, loads = _assign_heavy_nodes(
            doc_nodes, shards, capacity
        )
        edges = _build_edges(workspace, doc_nodes)
        light_nodes = doc_nodes.groupBy("node").agg(F.sum("size").alias("size"))
        light_nodes = light_nodes.join(broadcast(heavy_labels), "node", "left_anti")
        linked_nodes = edges.select("node", lit(True).alias("linked")).distinct()
        light_nodes = workspace.save(light_nodes.join(linked_nodes, "node", "left"))

        labels = heavy_labels.union(
            _assign_initial_shards(workspace, light_nodes.filter("linked"), loads)
        )
        labels, loads = _propagate_labels(
            workspace, workspace.save(labels), edges, shards, capacity, passes
        )
        labels = workspace.save(
            labels.union(
                _assign_initial_shards(
                    workspace, light_nodes.filter("linked IS NULL"), loads
                )
            )
        )
        assigned = workspace.save(
            doc_nodes.drop("keys").join(labels.drop("size"), "node")
        )
        ranked = with_exclusive_prefix_sum(
            assigned, "slot", ["shard"], ["node", "doc_id", "row"]
        )
    return ranked.select("doc_id", "size", "text_crc32", "shard", "slot")


def _hash_keys(keys: Column) -> Column:
    return coalesce(transform(array_compact(keys), lambda key: xxhash64(key)), array())


def _assign_heavy_nodes(
    doc_nodes: DataFrame, shards: int, capacity: float
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Assign each heavy node to the least loaded shard. There are fewer than 128 per shard.

    Duplicates that do not fit are split into separate nodes, which remain linked. Returns the
    updated ``doc_nodes``, ``(node, size, shard)`` for the heavy nodes, and the shard loads.
    """
    nodes = doc_nodes.groupBy("node").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    heavy_nodes = nodes.filter(F.col("size") > capacity * _HEAVY_NODE_FRACTION).select(
        "size", "node", "copies"
    )
    loads = [0] * shards
    assignments = []
    split_nodes = []
    for size, node, n_copies in sorted(heavy_nodes.collect(), reverse=True):
        shard = loads.index(min(loads))
        if n_copies > 1 and loads[shard] + size > capacity:
            split_nodes.append(node)
        else:
            loads[shard] += size
            assignments.append((node, size, shard))
    is_split = F.col("node").isin(split_nodes)
    updated_cols = {
        "node": when(is_split, xxhash64("node", "row")).otherwise(F.col("node")),
        "keys": when(is_split, array_append("keys", F.col("node"))).otherwise(
            F.col("keys")
        ),
    }
    labels = doc_nodes.sparkSession.createDataFrame(
        assignments, "node long, size long, shard int"
    )
    return doc_nodes.withColumns(updated_cols), labels, loads


def _build_edges(workspace: Workspace, doc_nodes: DataFrame) -> DataFrame:
    """Build bidirectional ``(node, neighbour)`` edges, using a star per key instead of a clique."""
    node_keys = workspace.save(
        doc_nodes.select("node", explode("keys").alias("key")).distinct()
    )
    hubs = node_keys.groupBy("key").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    edges = node_keys.join(workspace.save(hubs.filter("nodes > 1")), "key").filter(
        "node != hub"
    )
    both_directions = stack(lit(2), "node", "hub", "hub", "node").alias(
        "node", "neighbour"
    )
    return workspace.save(edges.select(both_directions))


def _assign_initial_shards(
    workspace: Workspace, nodes: DataFrame, loads: Sequence[int]
) -> DataFrame:
    """Return ``(node, size, shard)``, splitting hash-ordered nodes so as to balance shard loads."""
    total_size = compute_scalar(nodes, F.sum("size"))
    target_load = min(
        (total_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds = list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1]
    # Rehash the ids, or the low-id nodes that others move toward would all land in the first shard.
    order_by = [xxhash64("node"), "node"]
    node_offsets = with_exclusive_prefix_sum(
        nodes, "before", [], order_by, F.col("size"), workspace.save
    )
    midpoint = F.col("before") + F.col("size") / 2
    crossed_bounds = F.filter(
        lit(bounds).cast("array<double>"), lambda bound: bound <= midpoint
    )
    return node_offsets.select("node", "size", F.size(crossed_bounds).alias("shard"))


def _propagate_labels(
    workspace: Workspace,
    labels: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    passes: int,
) -> tuple[DataFrame, list[int]]:
    """Return the labels and loads after ``passes`` iterations, stopping early if no node moves."""
    shard_sizes = dict(labels.groupBy("shard").sum("size").collect())
    loads = [shard_sizes.get(shard, 0) for shard in range(shards)]
    for _ in range(passes):
        proposals = workspace.save(_propose_moves(labels, edges, shards))
        demand = proposals.filter("urgency IS NOT NULL").groupBy(
            "shard", "target", "urgency"
        )
        demand = demand.sum("size").collect()
        thresholds, loads = compute_admission_thresholds(demand, loads, capacity)
        if not any(row.urgency >= thresholds[row.target] for row in demand):
            break
        is_admitted = F.col("urgency") >= get(lit(thresholds), F.col("target"))
        shard = when(is_admitted, F.col("target")).otherwise(F.col("shard"))
        labels = proposals.select("node", "size", shard.alias("shard"))
    return labels, loads


def _propose_moves(labels: DataFrame, edges: DataFrame, shards: int) -> DataFrame:
    """Add each node's best ``target``, and a priority (``urgency``) if moving reduces the edge cut.

    A node may only move to a shard where it has a neighbour with a lower id. Otherwise, two
    neighbours could swap shards indefinitely.
    """
    neighbour_labels = labels.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    edge_counts = (
        edges.join(neighbour_labels, "neighbour")
        .groupBy("node", "target")
        .agg(count("*").alias("links"), F.min("neighbour").alias("leader"))
    )
    is_current_shard = F.col("target") == F.col("shard")
    is_eligible = ~is_current_shard & (F.col("leader") < F.col("node"))
    best_targets = (
        labels.join(edge_counts, "node", "left")
        .groupBy("node", "size", "shard")
        .agg(
            F.max(when(is_eligible, struct("links", "target"))).alias("best"),
            coalesce(F.sum(when(is_current_shard, F.col("links"))), lit(0)).alias(
                "at_home"
            ),
        )
    )
    gain = F.col("best.links") - F.col("at_home")
    gain_bucket = floor(log2(gain / F.col("size"))) * _LOTS + salt(["node"], _LOTS)
    priority = when(gain > 0, gain_bucket * shards + F.col("shard"))
    return best_targets.select(
        "node", "size", "shard", "best.target", priority.alias("urgency")
    )


def compute_admission_thresholds(
    demand: Sequence[tuple[int, int, int, int]], loads: Sequence[int], capacity: float
) -> tuple[list[int], list[int]]:
    """Return the minimum priority required to move into each shard, and the resulting loads.

    ``demand`` holds (source shard, target shard, priority, bytes) tuples. Outgoing moves free up
    capacity, so all moves are accepted initially. Overloaded shards then reject their
    lowest-priority incoming moves until none exceeds the larger of ``capacity`` and its prior load.
    """
    incoming: list[dict[int, list]] = [defaultdict(list) for _ in loads]
    new_loads = list(loads)
    for source, target, priority, size in demand:
        incoming[target][priority].append((source, size))
        new_loads[source] -= size
        new_loads[target] += size
    thresholds = [min(moves_by_priority, default=0) for moves_by_priority in incoming]
    while overloaded := [
        i for i, load in enumerate(new_loads) if load > max(capacity, loads[i])
    ]:
        target = overloaded[0]
        priority = min(incoming[target])
        thresholds[target] = priority + 1
        for source, size in incoming[target].pop(priority):
            new_loads[source] += size
            new_loads[target] -= size
    return thresholds, new_loads
