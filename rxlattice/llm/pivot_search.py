"""Exact top-k search by inner product in a pivot-distance index (Jagadish et al., 2005).

One more component gives all vectors the same length, so that the highest inner product is the
smallest distance. Each vector is keyed by its nearest pivot and its distance to it. By the
triangle inequality, a query at distance d from a pivot is at least |d - r| away from every vector
at distance r. So a query expands through the annuli around d and stops where that bound rules
out anything as good as its k-th result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from rxlattice.llm.arrays import (
    enumerate_groups,
    list_array_to_matrix,
    matrix_to_list_array,
)
from rxlattice.llm.frames import add_computed_columns, flat_map_groups, sample
from rxlattice.operators.joins import lookup_join
from rxlattice.operators.ordering import add_row_numbers, top_per_group
from rxlattice.scratch import materialize, working_tables

_CELL_KEY = ["pivot", "cell"]
_HITS_SCHEMA = "query BIGINT, query_id BIGINT, vec_id BIGINT, score DOUBLE"

_ANNULUS_ROWS = 256
_ROWS_PER_PIVOT = 2048
_MAX_PIVOTS = 1024
_KMEANS_ITERATIONS = 5

# Bounds are loosened by this share of the squared lengths, which is far above any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Stored vectors, cut into cells of consecutive distances from one pivot.

    Attributes:
        pivots: one row per pivot, with the added component last.
        squared_length: that of the longest vector, and of every vector once it is lengthened.
        entries: ``(pivot, cell, distance, vec_id, vector)``.
        cells: ``(pivot, cell, nearest, farthest)``, the range of distances in each cell.
    """

    pivots: np.ndarray
    squared_length: float
    entries: DataFrame
    cells: DataFrame


def build_index(
    vectors: DataFrame,
    column: str = "embedding",
    n_pivots: int | None = None,
    sample_rows: int = 16_384,
    cell_rows: int = 16_384,
) -> PivotIndex:
    """Index every row of ``(vec_id, column)``. Pivots are fitted on at most ``sample_rows``.

    Rows without an id or a vector, or with a null or non-finite component, take no part. Shorter
    vectors are filled up with zeros. Other columns are ignored, and the table may be empty.
    """
    usable = _filter_valid_vectors(vectors, column)
    squared = expr("aggregate(vector, 0D, (total, x) -> total + x * x)")
    extent = usable.agg(count("*"), F.max(size("vector")), F.max(squared)).first()
    n_rows, width, squared_length = (value or 0 for value in extent)
    sampled = sample(usable, n_rows, sample_rows, "vec_id", "vector").toArrow()[
        "vector"
    ]
    points = _augment_vectors(
        list_array_to_matrix(sampled.combine_chunks(), width), squared_length
    )
    pivots = _fit_pivots(
        points, n_pivots or min(n_rows // _ROWS_PER_PIVOT + 4, _MAX_PIVOTS)
    )

    def locate(lists: pa.Array) -> dict:
        distances = _distances(
            _augment_vectors(list_array_to_matrix(lists, width), squared_length), pivots
        )
        return {"pivot": distances.argmin(axis=1), "distance": distances.min(axis=1)}

    with working_tables() as store:
        keyed = store(
            add_computed_columns(usable, locate, "pivot INT, distance DOUBLE", "vector")
        )
        ranked = add_row_numbers(keyed, "place", ["distance", "vec_id"], ["pivot"])
        cell = expr(f"(place - 1) div {cell_rows} AS cell")
        entries = materialize(
            ranked.select("pivot", cell, "distance", "vec_id", "vector")
        )
    ranges = F.min("distance").alias("nearest"), F.max("distance").alias("farthest")
    cells = materialize(entries.groupBy(*_CELL_KEY).agg(*ranges))
    return PivotIndex(pivots, float(squared_length), entries, cells)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    column: str = "embedding",
    block_rows: int = 1024,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products.

    Queries follow the rules of :func:`build_index`, and each row is answered on its own. Entries
    with the query's id are left out, repeated entries each take a rank, and ties go to the smaller
    id. Scores are doubles, exact for whole numbers below 2**53. A task holds one cell and about
    ``block_rows`` queries at a time.

    Each query first searches the cell in which it would lie itself. Its k-th score there decides
    which other cells it has to visit.
    """
    pivots = index.pivots

    def locate(lists: pa.Array) -> dict:
        points = list_array_to_matrix(lists, pivots.shape[1])
        return {
            "distances": matrix_to_list_array(_distances(points, pivots)),
            "own": _squared_norms(points),
        }

    indexed_part = F.slice("vector", 1, pivots.shape[1] - 1)
    usable = _filter_valid_vectors(queries, column).withColumn("vector", indexed_part)
    located = add_computed_columns(
        usable, locate, "distances ARRAY<DOUBLE>, own DOUBLE", "vector"
    )
    located = materialize(located.withColumn("query", monotonically_increasing_id()))
    n_blocks = located.count() // block_rows + 1
    located = located.withColumn("block", pmod(xxhash64("query"), n_blocks))

    gap = expr("greatest(nearest - distance, distance - farthest, 0)")
    own_pivot = "int(array_position(distances, array_min(distances))) - 1 AS pivot"
    near = located.selectExpr("*", own_pivot, "array_min(distances) AS distance")
    around = near.join(index.cells, "pivot", "left")
    home = materialize(top_per_group(around, "query", [gap, "cell"], 1))
    first_visits = home.filter("cell IS NOT NULL").withColumn("floor", lit(-np.inf))
    first_hits = materialize(_visit(index, first_visits, k))

    floors = first_hits.groupBy("query").agg(
        expr(f"if(count(*) = {k}, min(score), NULL) floor")
    )
    further = (
        home.join(floors, "query", "left")
        .fillna(-np.inf, "floor")
        .select(*located.columns, "floor", struct(*_CELL_KEY).alias("home"))
        .selectExpr("*", "posexplode(distances) AS (pivot, distance)")
        .join(index.cells, "pivot")
        .filter(struct(*_CELL_KEY) != col("home"))
        .filter(
            _inner_product_upper_bound(col("own") + index.squared_length, gap)
            >= col("floor")
        )
    )
    hits = first_hits.union(_visit(index, further, k))
    best = top_per_group(hits, "query", [desc("score"), "vec_id"], k)
    return best.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, column: str) -> DataFrame:
    cast = vectors.select(
        col("vec_id").cast("bigint"), col(column).cast("array<double>").alias("vector")
    )
    finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return cast.filter(f"vec_id IS NOT NULL AND {finite}")


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _augment_vectors(points: np.ndarray, squared_length: float) -> np.ndarray:
    return np.column_stack(
        [points, np.sqrt(np.maximum(squared_length - _squared_norms(points), 0))]
    )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (
        _squared_norms(points)[:, None] + _squared_norms(pivots) - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squares, 0))


def _inner_product_upper_bound(squared_lengths, gap):
    """The highest inner product of two vectors at least ``gap`` apart; for columns or arrays."""
    return (squared_lengths * (1 + _TOLERANCE) - gap * gap) / 2


def _fit_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """A few steps of k-means. Poor pivots would only make the search slower."""
    pivots = points[:n_pivots].copy() if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _distances(points, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = points[nearest == pivot].mean(axis=0)
    return pivots


def _visit(index: PivotIndex, visits: DataFrame, k: int) -> DataFrame:
    """The best hits, not below its ``floor``, of each query in each cell that it visits."""
    tile = [*_CELL_KEY, "block"]
    entries = lookup_join(index.entries, visits.select(*tile).distinct(), _CELL_KEY)
    visitors = visits.select(*tile, "query", "vec_id", "vector", "distance", "floor")
    scan = partial(_scan_cell, k, index.pivots.shape[1], index.squared_length)
    both = visitors.unionByName(entries, allowMissingColumns=True)
    return flat_map_groups(both.groupBy(*tile), scan, _HITS_SCHEMA)


def _scan_cell(k: int, width: int, squared_length: float, rows: pa.Table) -> pa.Table:
    def arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
        vectors = list_array_to_matrix(table["vector"].combine_chunks(), width)
        return vectors, table["vec_id"].to_numpy(), table["distance"].to_numpy()

    visitors = rows.filter(pc.field("query").is_valid())
    queries, query_ids, from_pivot = arrays(visitors)
    vectors, ids, radii = arrays(
        rows.filter(pc.field("query").is_null()).sort_by("distance")
    )
    floor = visitors["floor"].to_numpy().copy()
    lengths = _squared_norms(queries) + squared_length

    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    inner = radii[starts, None]
    outer = np.maximum.reduceat(radii, starts)[:, None]
    gaps = np.maximum(np.maximum(inner - from_pivot, from_pivot - outer), 0)
    query, hit, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for annulus in np.argsort(gaps.mean(axis=1)):
        active = np.flatnonzero(
            _inner_product_upper_bound(lengths, gaps[annulus]) >= floor
        )
        members = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
        scores = queries[active] @ vectors[members].T
        row, member = np.nonzero(
            (scores >= floor[active, None]) & (query_ids[active, None] != ids[members])
        )
        query, hit = np.append(query, active[row]), np.append(hit, ids[members][member])
        score = np.append(score, scores[row, member])
        _, rank = enumerate_groups(np.bincount(query))
        order = np.lexsort((hit, -score, query))
        floor[query[order[rank == k - 1]]] = score[order[rank == k - 1]]
        query, hit, score = (values[order[rank < k]] for values in (query, hit, score))
    asked = {"query": visitors["query"].take(query), "query_id": query_ids[query]}
    return pa.table({**asked, "vec_id": hit, "score": score})
