"""Tests for connected components, shortest paths, PageRank and communities on small graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from rxlattice.analytics.network import co_mention_distance
from rxlattice.operators.communities import find_communities
from rxlattice.operators.components import connected_components
from rxlattice.operators.traversal import pagerank, shortest_hops
from rxlattice.queries import graph
from tests.support import collect_sorted_rows

EDGES_SCHEMA = "a INT, b INT"
WEIGHTED_EDGES_SCHEMA = f"{EDGES_SCHEMA}, weight BIGINT"


def modularity(edges, communities):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes[communities[a]] += weight
        volumes[communities[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_handles_long_chains_and_hubs(frame):
    chain = random.Random(1).sample(range(500), 500)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(600, 900)),
        (2000, 2000),
        (999, 600),
    ]
    expected = {
        **dict.fromkeys(range(1, 500), 0),
        **dict.fromkeys([*range(601, 900), 999], 600),
    }
    assert collect_sorted_rows(
        connected_components(frame(EDGES_SCHEMA, edges))
    ) == sorted(expected.items())


def test_shortest_hops_has_no_depth_limit_and_breaks_ties_by_smallest_predecessor(
    frame,
):
    edges = [(0, 2), (0, 1), (1, 2), (2, 3), (1, 3), *pairwise(range(3, 13)), (50, 51)]
    expected = [(0, 0, None), (1, 1, 0), (2, 1, 0), (3, 2, 1)]
    expected += [(node, node - 1, node - 1) for node in range(4, 13)]
    assert collect_sorted_rows(shortest_hops(frame(EDGES_SCHEMA, edges), 0)) == expected


def test_co_mention_distance_from_isolated_drug(frame):
    mentions = [("A", "pubmed", 1), ("B", "pubmed", 1), ("C", "clinical_trials", 1)]
    mentions_df = frame("atccode STRING, source STRING, line_no BIGINT", mentions)
    expected = [("A", None, None), ("B", None, None), ("C", 0, None)]
    assert collect_sorted_rows(co_mention_distance(mentions_df, start="C")) == expected


def test_pagerank_matches_numpy_power_iteration(frame):
    edges = [(0, 1, 3), (1, 2, 1), (1, 3, 7), (4, 5, 2)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * (scores / weights.sum(axis=1)) @ weights
    actual = collect_sorted_rows(
        pagerank(frame(WEIGHTED_EDGES_SCHEMA, edges), iterations=7)
    )
    assert [score for _, score in actual] == pytest.approx(scores, rel=1e-12)


def test_finds_communities_in_ring_of_cliques_regardless_of_partitioning(frame):
    edges = [
        (a, b, 2) for n in range(0, 30, 5) for a, b in combinations(range(n, n + 5), 2)
    ]
    edges += [(n, (n + 6) % 30, 1) for n in range(0, 30, 5)] + [(100, 101, 9)]
    expected = [(node, node - node % 5) for node in [*range(30), 100, 101]]
    for n_partitions in (1, 5):
        assert (
            collect_sorted_rows(
                find_communities(
                    frame(WEIGHTED_EDGES_SCHEMA, edges).repartition(n_partitions)
                )
            )
            == expected
        )


def test_chain_with_increasing_weights_does_not_collapse_into_one_community(frame):
    edges = [(n, n + 1, 100 + n) for n in range(35)]
    communities = dict(
        collect_sorted_rows(
            find_communities(frame(WEIGHTED_EDGES_SCHEMA, edges), min_gain=0.02)
        )
    )
    baseline_communities = {node: node // 6 for node in range(36)}
    assert (
        modularity(edges, communities) >= modularity(edges, baseline_communities) - 0.1
    )


def test_sample_communities_have_higher_modularity_than_atc_groups(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    edges = collect_sorted_rows(graph.drug_co_mentions(spark, data_dir).drop("lift"))
    communities = dict(collect_sorted_rows(graph.drug_communities(spark, data_dir)))
    assert set(communities) == {code for edge in edges for code in edge[:2]}
    assert all(
        communities[label] == label <= code for code, label in communities.items()
    )
    assert modularity(edges, communities) > modularity(
        edges, {code: code[0] for code in communities}
    )
