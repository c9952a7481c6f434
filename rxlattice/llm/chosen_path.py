"""Candidate generation for set similarity joins, using random trees over MinHash signatures.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each node
samples a few signature positions, and sets with matching tokens at those positions form a child.
Small nodes are compared exhaustively and large ones are split again. A pair at the threshold
collides in half of the branches, so with two branches per node one path survives on average.

Branching cannot split a cluster of near-duplicates. As in the paper, sets that are very similar
to their node are removed from the recursion: they are linked to the node's representative
(``leader``), so they are still compared with each other.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rxlattice.llm.arrays import (
    sizes_to_offsets,
    list_array_to_matrix,
    union_components,
)
from rxlattice.llm.frames import sample_join_keys, flat_map_chunks, disable_broadcast
from rxlattice.llm.shingles import SIGNATURE_LENGTH
from rxlattice.operators.joins import lookup_salted
from rxlattice.scratch import Store

_N_BRANCHES = 2
# Assumed depth at which a pair reaches a leaf, used to choose the number of trees.
_PLANNED_DEPTH = 3
# Standard deviations by which signature agreement may fall below its mean at the threshold.
_TOLERANCE = 4.5


def n_trees_for(recall: float) -> int:
    """Return the number of independent trees needed to reach ``recall`` at the threshold."""
    survival_prob = 1.0
    for _ in range(_PLANNED_DEPTH):
        survival_prob = 1 - (1 - survival_prob / 2) ** _N_BRANCHES
    return max(math.ceil(math.log(1 - recall) / math.log(1 - survival_prob)), 1)


def find_candidate_edges(
    sets: DataFrame, threshold: float, recall: float, leaf_rows: int, store: Store
) -> DataFrame:
    """Return edges ``(a, b)`` connecting sets that are likely to be similar.

    ``sets`` is a materialized ``(set, signature)`` DataFrame. Each node emits fewer edges than it
    has sets, rather than one per pair.
    """
    stddev = math.sqrt(threshold * (1 - threshold) * SIGNATURE_LENGTH)
    min_agreement = math.floor(threshold * SIGNATURE_LENGTH - _TOLERANCE * stddev)
    n_positions = max(int(math.log(0.5) / math.log(min(threshold, 0.95))), 1)
    tree_ids = explode(sequence(lit(1), lit(n_trees_for(recall))))
    leader = min_by("set", xxhash64("node", "set")).alias("leader")

    members = sets.withColumn("node", tree_ids)
    leaves = []
    edges = []
    sets = disable_broadcast(sets.select("set", "signature"))
    while True:
        children = store(_split_nodes(members, n_positions))
        node_stats = children.groupBy("node").agg(count("*").alias("size"), leader)
        non_singletons = disable_broadcast(node_stats.filter("size > 1"))
        with_stats = store(
            lookup_salted(
                children, non_singletons, "node", census=sample_join_keys(children)
            )
        )
        leaves.append(with_stats.filter(f"size <= {leaf_rows}"))
        oversized = with_stats.filter(f"size > {leaf_rows}")
        if oversized.isEmpty():
            break
        leader_pairs = lookup_salted(
            oversized, sets.toDF("leader", "leading"), "leader"
        ).join(sets, "set")
        agreement = expr(
            "size(filter(signature, (token, place) -> token = leading[place]))"
        )
        leader_pairs = store(
            leader_pairs.withColumn("close", agreement >= min_agreement).drop("leading")
        )
        edges.append(leader_pairs.filter("close").selectExpr("set AS a", "leader AS b"))
        members = leader_pairs.filter("NOT close")
    leaf_members = reduce(DataFrame.union, leaves).join(sets, "set")
    return reduce(
        DataFrame.union, edges, _compare_exhaustively(leaf_members, min_agreement)
    )


def _split_nodes(members: DataFrame, n_positions: int) -> DataFrame:
    """Return next-level ``(node, set)`` rows. Child IDs hash the path and its sampled tokens."""
    branches = members.withColumn("branch", explode(sequence(lit(1), lit(_N_BRANCHES))))
    positions = (
        pmod(F.hash("node", "branch", lit(i)), SIGNATURE_LENGTH)
        for i in range(n_positions)
    )
    tokens = (col("signature")[position] for position in positions)
    return branches.select(xxhash64("node", "branch", *tokens).alias("node"), "set")


def _compare_exhaustively(members: DataFrame, min_agreement: int) -> DataFrame:
    leaves = (
        members.groupBy("node")
        .agg(collect_list(struct("set", "signature")))
        .drop("node")
    )
    return flat_map_chunks(
        leaves, partial(_find_leaf_edges, min_agreement), "a BIGINT, b BIGINT", 2**24
    )


def _find_leaf_edges(min_agreement: int, leaves: pa.Array) -> dict:
    """Link similar sets in each leaf, comparing by increasing offset and skipping connected pairs."""
    ids, signatures = leaves.flatten().flatten()
    tokens = list_array_to_matrix(signatures, SIGNATURE_LENGTH)
    sizes = leaves.value_lengths().to_numpy()
    set_ids, set_index = np.unique(ids.to_numpy(), return_inverse=True)
    leaf_end = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    roots = np.arange(len(set_ids))
    members = np.arange(len(set_index))
    for offset in range(1, sizes.max()):
        members = members[members + offset < leaf_end[members]]
        candidates = members[
            roots[set_index[members]] != roots[set_index[members + offset]]
        ]
        agreement = (tokens[candidates] == tokens[candidates + offset]).sum(
            axis=1, dtype=np.uint8
        )
        matches = candidates[agreement >= min_agreement]
        roots = union_components(roots, set_index[matches], set_index[matches + offset])
    non_root = roots != np.arange(len(set_ids))
    return {"a": set_ids[non_root], "b": set_ids[roots[non_root]]}
