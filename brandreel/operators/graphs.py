"""Iterative graph algorithms using joins and aggregations, with state kept in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.operators.partitioning import task_count
from brandreel.operators.skew import fits_broadcast, find_hot_keys, lookup_join
from brandreel.runtime import (
    IterationTableStore,
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

_LINKS_PER_TASK = 1_000_000
_SCORE_AGGREGATES = {
    "total": "sum(score)",
    "stranded": "sum(if(out_weight IS NULL, score, 0))",
}


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank over distinct (source, target, weight) edges.

    Returns node, in_degree and score. Dangling nodes distribute their score uniformly, and the
    scores sum to 1. Iteration stops once every score's relative error is guaranteed to be within
    `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("PageRank needs a damping below 1 and a positive tolerance.")
    edges = materialize(edges.selectExpr("source AS node", "target", "weight"))
    endpoints = edges.selectExpr(
        "stack(2, node, weight, NULL, target, NULL, weight) AS (node, outgoing, incoming)"
    )
    initial_aggs = named_exprs(
        score="1D + coalesce(sum(incoming), 0)",
        in_degree="count(incoming)",
        out_weight="sum(outgoing)",
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(*initial_aggs),
        nodes="count(*)",
        **_SCORE_AGGREGATES,
    )
    node_count = metrics["nodes"]
    hot_keys = [] if fits_broadcast(node_count) else find_hot_keys(edges, "node")
    while node_count:
        base_score = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / node_count
        scored_edges = lookup_join(
            edges, nodes, ["node"], lookup_rows=node_count, hot=hot_keys
        )
        nodes, metrics = materialize_with_metrics(
            _propagate_scores(scored_edges, nodes, base_score, damping),
            least_change="min(score - previous)",
            most_change="max(score - previous)",
            **_SCORE_AGGREGATES,
        )
        # The previous scores are the exact solution for per-node base scores within these bounds.
        # Scores are monotonic in the base score, so the ratio of the bounds limits the error.
        lower_bound = base_score - max(metrics["most_change"], 0)
        upper_bound = base_score - min(metrics["least_change"], 0)
        if upper_bound <= lower_bound * (1 + tolerance):
            break
    return nodes.selectExpr(
        "node", "in_degree", f"score / {metrics['total'] or 1}D AS score"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with the smallest node in its `component`.

    Uses label propagation with pointer jumping. In each iteration, a node and its label node both
    take the smallest label among the node's neighbours, and the node also jumps to its label's
    label. Long chains therefore halve in length instead of shrinking by one edge.
    """
    bidirectional_edges = edges.where("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    )
    adjacency, edge_count = materialize_counted(bidirectional_edges)
    # The input was partitioned for computing the edges. Coalesce to avoid paying that task overhead
    # in every iteration.
    num_partitions = task_count(edges.sparkSession, edge_count, _LINKS_PER_TASK)
    adjacency = adjacency.coalesce(num_partitions)
    table_store = IterationTableStore()
    initial_labels = adjacency.groupBy(F.expr("a AS node")).agg(
        *named_exprs(component="least(a, min(b))")
    )
    labels, node_count, changed_count = _checkpoint_labels(
        initial_labels.selectExpr("*", "node AS previous"), table_store, num_partitions
    )
    while changed_count:
        pairs = adjacency.union(labels)
        labelled_pairs = pairs
        for endpoint in ("a", "b"):
            endpoint_labels = labels.toDF(endpoint, f"label_{endpoint}")
            labelled_pairs = lookup_join(
                labelled_pairs,
                endpoint_labels,
                [endpoint],
                lookup_rows=node_count,
                counted_in=pairs,
            )
        candidate_labels = labelled_pairs.selectExpr(
            "label_b", "stack(2, a, label_a, label_a, NULL) AS (node, previous)"
        )
        updated_labels = candidate_labels.groupBy("node").agg(
            *named_exprs(component="min(label_b)", previous="max(previous)")
        )
        labels, node_count, changed_count = _checkpoint_labels(
            updated_labels, table_store, num_partitions
        )
    return labels


def _propagate_scores(
    scored_edges: DataFrame, nodes: DataFrame, base_score: float, damping: float
) -> DataFrame:
    contributions = scored_edges.selectExpr(
        "target AS node", "score * weight / out_weight AS received"
    )
    return (
        nodes.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *named_exprs(
                previous="max(score)",
                score=f"{base_score}D + {damping}D * coalesce(sum(received), 0)",
                in_degree="max(in_degree)",
                out_weight="max(out_weight)",
            )
        )
    )


def _checkpoint_labels(
    labels: DataFrame, table_store: IterationTableStore, num_partitions: int
) -> tuple[DataFrame, int, int]:
    """Persist the labels and return them with the node count and the number of changed labels."""
    # Unlike a checkpoint, a table also resets the size estimates, which each self-join multiplies.
    metric_exprs = {"nodes": "count(*)", "changed": "count_if(component != previous)"}
    stored_labels, metrics = materialize_with_metrics(
        labels.coalesce(num_partitions), table_store.store, **metric_exprs
    )
    return (
        stored_labels.select("node", "component"),
        metrics["nodes"],
        metrics["changed"],
    )
