"""Community detection on a weighted drug graph by greedy modularity maximization.

Two kinds of step alternate until neither improves modularity. In one, every community merges with
the neighbour that gives the highest gain; in the other, every node moves to its best community.
Simultaneous changes can conflict, so a step that falls well short of its expected gain is retried
with half of its changes. Every step is deterministic and independent of partitioning.

The state is a single symmetric edge table, whose size is bounded by the drug dictionary. For each
endpoint, ``a`` and ``b``, an edge stores the ``community`` and its ``volume``: the total weight
of all edges that start in that community.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    getbit,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rxlattice.operators.components import connected_components
from rxlattice.operators.traversal import symmetrize_edges
from rxlattice.scratch import materialize

# How far the modularity gained by a step may fall short of the sum of its changes' gains.
_MAX_SHORTFALL = 0.05

_ENDPOINT_COLUMNS = ("a", "b")


def find_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return ``(node, community)`` from undirected edges ``(a, b, weight)`` with integer weights.

    A community is labelled with its smallest node, and never spans multiple connected components.
    Steps with an expected modularity gain below ``min_gain`` are skipped.
    """
    links = symmetrize_edges(edges.select("a", "b", "weight"))
    current = _CommunityAssignment(
        links.withColumns({f"community_{end}": col(end) for end in _ENDPOINT_COLUMNS})
    )
    while improved := (
        _try_improve_modularity(current, current.merges(), current.merged, min_gain)
        or _try_improve_modularity(current, current.moves(), current.moved, min_gain)
    ):
        current = improved
    members = current.links.select("a", "community_a").distinct()
    min_node = F.min("a").over(Window.partitionBy("community_a"))
    return members.select("a", min_node).toDF("node", "community")


def _try_improve_modularity(
    current: _CommunityAssignment,
    changes: DataFrame,
    apply: Callable[[DataFrame], _CommunityAssignment],
    min_gain: float,
) -> _CommunityAssignment | None:
    # Each retry samples half of the changes by a step-dependent hash, always keeping the best one.
    sample_hash = xxhash64(*_ENDPOINT_COLUMNS, lit(current.step))
    changes = materialize(changes.withColumn("lot", sample_hash))
    expected_gain, best_hash = changes.selectExpr(
        "sum(gain)", "max_by(lot, (gain, lot))"
    ).first()
    if best_hash is None or expected_gain < min_gain:
        return None
    for bit in range(64):
        candidate = apply(changes)
        actual_gain = candidate.modularity - current.modularity
        if actual_gain >= max(expected_gain - _MAX_SHORTFALL, expected_gain / 10):
            return candidate
        changes = changes.filter(getbit("lot", lit(bit)) == (best_hash >> bit) & 1)
        expected_gain = changes.agg(F.sum("gain")).first()[0]
    return None


class _CommunityAssignment:
    """An assignment of nodes to communities, with its modularity and candidate improvements."""

    def __init__(self, links: DataFrame, step: int = 0) -> None:
        self.step = step
        volumes = {
            f"volume_{end}": F.sum("weight").over(
                Window.partitionBy(f"community_{end}")
            )
            * 1.0
            for end in _ENDPOINT_COLUMNS
        }
        self.links = materialize(links.withColumns(volumes))
        total, internal, expected = self.links.selectExpr(
            "sum(weight)",
            "sum(if(community_a = community_b, weight, 0))",
            "sum(weight * volume_a)",
        ).first()
        self.total = float(total or 1)
        self.modularity = (internal - expected / total) / total if total else 0.0

    def merges(self) -> DataFrame:
        """Return each community's best positive-gain merge with a neighbour as ``(a, b, gain)``."""
        community_columns = ["community_a", "community_b"]
        expected = col("volume_a") * col("volume_b") / self.total
        gains = (
            self.links.filter("community_a <> community_b")
            .groupBy(*community_columns, "volume_a", "volume_b")
            .agg((2 * (F.sum("weight") - expected) / self.total).alias("gain"))
            .filter("gain > 0")
        )
        a = least(*community_columns)
        b = greatest(*community_columns)
        # Break ties by a hash of the pair; by name, equal weights would chain everything together.
        best = F.max(struct("gain", xxhash64(b, a), a.alias("a"), b.alias("b"))).alias(
            "best"
        )
        best_merges = gains.groupBy("community_a").agg(best)
        return best_merges.select("best.a", "best.b", "best.gain").distinct()

    def merged(self, merges: DataFrame) -> _CommunityAssignment:
        """Return a new assignment with ``merges`` applied."""
        return self._relabelled("community_{}", connected_components(merges))

    def moves(self) -> DataFrame:
        """Return ``(a, b, gain)``: each node ``a``'s best positive-gain move to community ``b``."""
        by_node = Window.partitionBy("a")
        weight = F.sum("weight")
        is_internal = col("community_a") == col("community_b")
        degree = F.sum(weight).over(by_node)
        internal = F.sum(weight * is_internal.cast("int")).over(by_node)
        expected_delta = (
            degree * (col("volume_b") - col("volume_a") + degree) / self.total
        )
        gains = (
            self.links.groupBy(
                "a", "community_a", "volume_a", "community_b", "volume_b"
            )
            .agg((2 * (weight - internal - expected_delta) / self.total).alias("gain"))
            .filter(~is_internal & (col("gain") > 0))
        )
        best = F.max(struct("gain", col("community_b").alias("b"))).alias("best")
        return gains.groupBy("a").agg(best).select("a", "best.b", "best.gain")

    def moved(self, moves: DataFrame) -> _CommunityAssignment:
        """Return a new assignment with ``moves`` applied."""
        return self._relabelled("{}", moves.select(*_ENDPOINT_COLUMNS))

    def _relabelled(self, key_pattern: str, targets: DataFrame) -> _CommunityAssignment:
        links = self.links
        for end in _ENDPOINT_COLUMNS:
            join_key = key_pattern.format(end)
            community = f"community_{end}"
            links = links.join(targets.toDF(join_key, "target"), join_key, "left")
            links = links.withColumn(community, coalesce("target", community)).drop(
                "target"
            )
        return _CommunityAssignment(links, self.step + 1)
