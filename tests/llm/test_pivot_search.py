import dataclasses
import math

import numpy as np
import pytest

from rxlattice.llm import pivot_search
from rxlattice.llm.pivot_search import build_index, search
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(points, query_ids, k):
    for query_id in query_ids:
        scores = points @ points[query_id]
        neighbor_ids = sorted(
            set(range(len(points))) - {query_id}, key=lambda n: (-scores[n], n)
        )
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(neighbor_ids[:k], 1)
        )


@pytest.mark.parametrize(("width", "cell_rows"), [(2, 15), (24, 16_384)])
def test_matches_brute_force_with_ties_and_skew(frame, width, cell_rows):
    rng = np.random.default_rng(width)
    points = rng.integers(-6, 7, (1200, width)) * rng.integers(1, 4, (1200, 1)).astype(
        float
    )
    points[::3] = points[0]
    vectors_df = frame(VECTORS_SCHEMA, list(enumerate(points.tolist())))
    index = build_index(vectors_df, sample_rows=100, cell_rows=cell_rows)
    neighbors_df = search(
        index, vectors_df.filter("vec_id % 20 = 0"), 20, block_rows=25
    )
    assert collect_sorted_rows(neighbors_df) == list(
        brute_force_top_k(points, range(0, 1200, 20), 20)
    )


def test_prunes_distant_cells(frame, monkeypatch, without_broadcasts):
    rng = np.random.default_rng(0)
    points = 100 * np.eye(8)[np.arange(800) % 8] + rng.integers(-3, 4, (800, 8))
    vectors_df = frame(VECTORS_SCHEMA, list(enumerate(points.tolist())))
    index = build_index(vectors_df, n_pivots=32)
    visit_counts = []
    original_visit = pivot_search._visit

    def visit_spy(index, visits, k):
        visit_counts.append(visits.count())
        return original_visit(index, visits, k)

    monkeypatch.setattr(pivot_search, "_visit", visit_spy)
    neighbors_df = search(index, vectors_df.filter("vec_id < 40"), 5)
    assert collect_sorted_rows(neighbors_df) == list(
        brute_force_top_k(points, range(40), 5)
    )
    assert sum(visit_counts) < 0.25 * 40 * index.cells.count()


def test_finds_neighbors_when_nearest_pivot_has_no_vectors(frame):
    vectors_df = frame(VECTORS_SCHEMA, [(0, [1.0]), (1, [5.0]), (2, [-5.0])])
    index = build_index(vectors_df)
    index = dataclasses.replace(index, pivots=np.vstack([index.pivots, [1.0, 0.0]]))
    assert collect_sorted_rows(search(index, vectors_df.filter("vec_id = 0"), 2)) == [
        (0, 1, 1, 5.0),
        (0, 2, 2, -5.0),
    ]


def test_handles_ragged_duplicate_and_invalid_vectors(frame):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, []),
        (3, [-1.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    vectors_df = frame(VECTORS_SCHEMA, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS score", "'' AS vector"
    )
    index = build_index(vectors_df)
    neighbors_df = search(index, vectors_df.filter("vec_id = 0 OR vec_id > 3"), 20)
    assert collect_sorted_rows(neighbors_df) == [
        (0, 1, 1, 3.0),
        (0, 2, 1, 3.0),
        (0, 3, 2, 0.0),
        (0, 4, 3, -1.0),
    ]


def test_empty_tables(frame):
    empty_df = frame(VECTORS_SCHEMA, [])
    single_row_df = frame(VECTORS_SCHEMA, [(0, [1.0])])
    assert search(build_index(empty_df), single_row_df, 3).collect() == []
    assert search(build_index(single_row_df), empty_df, 3).collect() == []
