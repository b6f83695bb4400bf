"""Graph algorithms implemented as iterative joins, run to convergence with no iteration limit.

Nodes and edges stay distributed. Every pass is materialized in shared storage, which truncates the
lineage and lets the job recover from that point when an executor is lost.

Passes that self-join are written as tables. With checkpoints, Spark's size estimate would be
squared on every pass, until query planning stalls on a number with millions of digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from trackside.operators.skew import FanOutTable
from trackside.scratch import (
    materialize_with_metrics,
    scratch_folder,
    scratch_space,
    write_and_reload,
    write_with_metrics,
)

_STEPS_PER_PASS = 6


def find_roots(forest: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """For rows of ``(node, parent)``, return ``(node, root, depth)``. A root's parent is null.

    Uses pointer jumping, so a chain of n nodes needs log n passes.
    Each pass is written to ``scratch_dir``, if given.
    """
    is_root = col("parent").isNull()
    pointers = forest.select(
        "node",
        coalesce("parent", "node").alias("root"),
        (~is_root).cast("int").alias("depth"),
        is_root.alias("settled"),
    )
    while True:
        pointers, metrics = write_with_metrics(
            pointers, scratch_dir, open=count_if(~col("settled"))
        )
        if not metrics["open"]:
            return pointers.drop("settled")
        # Exclude resolved nodes from the join, so each node of a huge tree looks up its root only
        # once. This is a plain inner join, so Spark's skew join optimization applies.
        updated_pointers = (
            pointers.filter(~col("settled"))
            .alias("own")
            .join(pointers.alias("above"), col("own.root") == col("above.node"))
            .select(
                "own.node",
                "above.root",
                (col("own.depth") + col("above.depth")).alias("depth"),
                "above.settled",
            )
        )
        pointers = pointers.filter("settled").unionByName(updated_pointers)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For ``(node)`` and undirected ``(node, target)`` edges, return ``(node, component)``.

    A component is identified by its smallest node. Each pass attaches nodes to their smallest
    neighbour and contracts the resulting trees to their roots, until no edges remain. The number
    of passes is logarithmic in the graph's size rather than proportional to its diameter.
    """
    spark = nodes.sparkSession
    with scratch_space(spark, "passes") as scratch_dir:
        return write_and_reload(
            _compute_components(nodes, edges, scratch_dir),
            scratch_folder(spark, "components"),
        )


def _compute_components(
    nodes: DataFrame, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    components = nodes.select("node", col("node").alias("component"))
    while True:
        edge_cols = ("node", "target")
        canonical_edges = edges.filter(col("node") != col("target")).select(
            greatest(*edge_cols).alias("node"), least(*edge_cols).alias("target")
        )
        edges, metrics = write_with_metrics(
            canonical_edges.distinct(), scratch_dir, count=count("*")
        )
        if not metrics["count"]:
            return components.select("node", "component")
        parent_candidates = edges.select(
            stack(lit(2), *edge_cols, "target", lit(None)).alias(*edge_cols)
        )
        roots = find_roots(
            parent_candidates.groupBy("node").agg(F.min("target").alias("parent")),
            scratch_dir,
        )
        components = _replace_by_root(components, "component", roots)
        edges = _replace_by_root(
            _replace_by_root(edges, "node", roots), "target", roots
        )


def _replace_by_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = df.join(roots.select(col("node").alias(column), "root"), column, "left")
    return joined_df.withColumn(column, coalesce("root", column)).drop("root")


def propagate_min_labels(
    sources: DataFrame, edges: DataFrame, label_expr: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``label`` for each ``node`` reachable from ``sources``.

    ``edges`` are directed from ``node`` to ``target``. ``label_expr`` computes the target's label
    from ``label`` and the edge's columns, or null if the edge cannot be traversed; it must never
    decrease a label. The ``per`` columns identify independent searches, which all run together.
    """
    key_cols = [*per, "node"]
    # Adding "improved" to the join key expands only the nodes whose label has just improved.
    out_edges = FanOutTable(
        edges.withColumn("improved", lit(True)), [*key_cols, "improved"]
    )
    candidate_label = when(col("target").isNotNull(), label_expr)
    current_and_candidate = stack(
        lit(2), "node", "label", lit(None), "target", lit(None), candidate_label
    )
    min_label = least(F.min("known"), F.min("offered"))
    labels = sources.withColumn("improved", lit(True))
    while True:
        for _ in range(_STEPS_PER_PASS):
            labels = (
                out_edges.join_to(labels, "left")
                .select(*per, current_and_candidate.alias("node", "known", "offered"))
                .filter("known IS NOT NULL OR offered IS NOT NULL")
                .groupBy(*key_cols)
                .agg(
                    min_label.alias("label"),
                    (~min_label.eqNullSafe(F.min("known"))).alias("improved"),
                )
            )
        labels, metrics = materialize_with_metrics(
            labels, improved=count_if("improved")
        )
        if not metrics["improved"]:
            return labels.drop("improved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank as ``(node, score)``, with each score accurate to a relative ``tolerance``.

    ``edges`` are ``(node, target, share)``, and the shares of a node's outgoing edges sum to 1.

    The scores solve ``x = 1 + damping * inflow(x)``, normalized to sum to 1. Normalization
    accounts for dangling nodes, so no iteration needs a global sum. If the maximum residual is at
    most ``e``, every ``x`` has a relative error of at most ``e``.

    When traffic is roughly symmetric, momentum saves more than half of the iterations. It is
    disabled as soon as a pass converges more slowly than plain power iteration is guaranteed to.
    """
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(0.0).alias("share")
    )
    out_edges = FanOutTable(edges.unionByName(self_loops), ["node"])
    score = 1 + damping * F.sum(col("guess") * col("share"))
    estimate, prev_estimate = (
        F.max(when(col("node") == col("target"), col(name)))
        for name in ("guess", "last_guess")
    )
    residual = F.abs(col("score") - col("last_guess"))

    initial_score = lit(1 / (1 - damping))
    state = nodes.select(
        "node", initial_score.alias("guess"), initial_score.alias("last_guess")
    )
    momentum = 2 / (1 + sqrt(1 - damping**2)) - 1
    prev_total_residual = inf
    while True:
        next_estimate = score + momentum * (score - prev_estimate)
        agg_exprs = (
            score.alias("score"),
            next_estimate.alias("guess"),
            estimate.alias("last_guess"),
        )
        for _ in range(_STEPS_PER_PASS):
            state = (
                out_edges.join_to(state)
                .groupBy(col("target").alias("node"))
                .agg(*agg_exprs)
            )
        state, metrics = materialize_with_metrics(
            state, total=F.sum("score"), worst=F.max(residual), overall=F.sum(residual)
        )
        if (metrics["worst"] or 0) <= tolerance / (2 + tolerance):
            return state.select(
                "node", (col("score") / lit(metrics["total"])).alias("score")
            )
        if metrics["overall"] > prev_total_residual * damping**_STEPS_PER_PASS:
            momentum = 0
        prev_total_residual = metrics["overall"]
