"""Shortest paths and centrality for undirected graphs represented as ``(a, b)`` edge lists.

Designed for drug and journal graphs, where node degree is bounded by the number of drugs or
journals regardless of the number of publications.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from rxlattice.scratch import materialize

# Number of iterations to chain in one query plan before truncating its lineage.
_ITERATIONS_PER_PLAN = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    other_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *other_columns
    )


def shortest_hops(edges: DataFrame, start: str | int | None) -> DataFrame:
    """Return ``(node, hops, via)`` for every node in ``edges`` that is reachable from ``start``.

    ``via`` is the smallest neighbour one hop closer to ``start``. This is a breadth-first search
    by message passing: each edge carries a candidate distance (``offer``), and each node takes the
    minimum and propagates it back over the same edges. An iteration therefore needs one shuffle
    and no join. The search stops once an iteration reaches no new nodes.
    """
    min_distance = F.min("offer").over(Window.partitionBy("node"))
    hops = when(col("node") == start, 0).otherwise(min_distance).alias("hops")
    messages = symmetrize_edges(edges).selectExpr(
        "a AS node", "b AS via", "int(NULL) AS offer"
    )
    distances = messages.select("*", hops)
    for depth in itertools.count(1):
        messages = distances.selectExpr(
            "via AS node", "node AS via", "hops + 1 AS offer"
        )
        distances = messages.select("*", hops)
        if depth % _ITERATIONS_PER_PLAN == 0:
            distances = materialize(distances)
            if distances.filter(col("hops") == depth).isEmpty():
                break
    predecessor = when(col("offer") == col("hops"), col("via"))
    return (
        distances.filter("hops IS NOT NULL")
        .groupBy("node", "hops")
        .agg(F.min(predecessor).alias("via"))
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank and return ``(node, score)``, with scores that sum to 1.

    Each edge needs a positive ``weight``. Edges are partitioned once and cached, so each iteration
    shuffles only the scores.
    """
    directed_edges = symmetrize_edges(materialize(edges.select("a", "b", "weight")))
    nodes = materialize(
        directed_edges.groupBy(col("a").alias("node"))
        .agg(F.sum("weight").alias("total"))
        .withColumn("id", monotonically_increasing_id())
    )
    n_nodes = max(nodes.count(), 1)
    transitions = (
        directed_edges.join(nodes.toDF("a", "total", "id"), "a")
        .join(nodes.selectExpr("node AS b", "id AS target"), "b")
        .selectExpr("id", "target", "weight / total AS share")
        .repartition("id")
        .persist()
    )
    incoming_score = F.sum(col("score") * col("share"))
    next_score = (1 - damping) / n_nodes + damping * incoming_score
    scores = nodes.select("id", lit(1 / n_nodes).alias("score"))
    try:
        for iteration in range(1, iterations + 1):
            contributions = transitions.join(scores.hint("shuffle_hash"), "id")
            scores = contributions.groupBy("target").agg(next_score).toDF("id", "score")
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return nodes.join(scores, "id").select("node", "score")
