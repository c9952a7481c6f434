"""Exact nearest neighbours by Jaccard similarity, for sets drawn from a small domain.

With few distinct items nearly all sets overlap, so a join on items would produce nearly all
pairs. Instead, sets are sorted by size and split into tiles. Each query set is scored against a
tile with one matrix multiplication, and the task emits only its top matches. The query's own
tile is scored first to obtain a similarity threshold. Since Jaccard similarity is bounded by the
ratio of the set sizes, tiles that cannot reach that threshold are pruned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    struct,
    when,
)

from rxlattice.operators.joins import lookup_join
from rxlattice.operators.ordering import add_row_numbers, top_per_group
from rxlattice.scratch import materialize

SETS_PER_TILE = 1024


def nearest_sets(
    sets: DataFrame, k: int, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Return each set's ``k`` nearest neighbours as ``(name, rank, other, n_shared, similarity)``.

    ``sets`` must have a unique string ``name`` and ``items``, a sorted, non-empty array without
    duplicates. Disjoint sets never match, and ties are broken by name in ascending order.
    """
    sets = materialize(sets.select("name", "items"))
    match_order = [desc("similarity"), "other"]
    # Allow for the self-match. Identical sets share one query; only the first k + 1 can be matches.
    n_matches = k + 1
    eligible = materialize(top_per_group(sets, "items", ["name"], n_matches))
    targets = materialize(
        add_row_numbers(eligible, "set_no", [F.size("items"), "name"]).withColumn(
            "tile", expr(f"(set_no - 1) DIV {sets_per_tile}")
        )
    )
    queries = targets.filter("rank = 1").select(
        "set_no", "items", col("tile").alias("home")
    )

    matches = _top_matches_per_tile(
        queries.withColumn("tile", col("home")), targets, n_matches
    )
    if not targets.filter("tile > 0").isEmpty():
        matches = materialize(matches)
        query_tiles = _find_candidate_tiles(queries, targets, matches, n_matches)
        matches = matches.union(
            _top_matches_per_tile(materialize(query_tiles), targets, n_matches)
        )

    top_matches = top_per_group(matches, "set_no", match_order, n_matches).join(
        queries, "set_no"
    )
    neighbours = lookup_join(sets, top_matches, "items").filter("name <> other")
    return top_per_group(neighbours, "name", match_order, k).select(
        "name", "rank", "other", "n_shared", "similarity"
    )


def _find_candidate_tiles(
    queries: DataFrame, targets: DataFrame, matches: DataFrame, n_matches: int
) -> DataFrame:
    """Pair each query with the other tiles whose size-ratio bound meets its similarity threshold."""
    thresholds = matches.groupBy("set_no").agg(
        when(count("*") == n_matches, F.min("similarity"))
        .otherwise(0.0)
        .alias("to_beat")
    )
    size = F.size("items")
    size_bounds = targets.groupBy("tile").agg(
        F.min(size).alias("least"), F.max(size).alias("most")
    )
    all_tiles = size_bounds.select(
        collect_list(struct("tile", "least", "most"))
    ).scalar()
    candidate_tiles = F.filter(
        "tiles",
        lambda tile: (tile["tile"] != col("home"))
        & (least(tile["most"] / size, size / tile["least"]) >= col("to_beat")),
    )
    return (
        queries.join(thresholds, "set_no")
        .withColumn("tiles", all_tiles)
        .select(*queries.columns, explode(candidate_tiles["tile"]).alias("tile"))
    )


def _top_matches_per_tile(
    query_tiles: DataFrame, targets: DataFrame, n_matches: int
) -> DataFrame:
    """Return the top ``n_matches`` matches for each (query, tile) pair."""

    def score_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("name")
        item_lists = pa.concat_arrays(
            [*queries["items"].chunks, *tile["host_items"].chunks]
        )
        encoded_items = item_lists.flatten().dictionary_encode()
        membership = np.zeros(
            (len(item_lists), len(encoded_items.dictionary)), dtype=np.float32
        )
        membership[pc.list_parent_indices(item_lists), encoded_items.indices] = 1
        sizes = item_lists.value_lengths().to_numpy()
        n_queries = len(queries)

        n_shared = (membership[:n_queries] @ membership[n_queries:].T).astype(np.int64)
        similarity = n_shared / (sizes[:n_queries, None] + sizes[n_queries:] - n_shared)
        query_indices = np.arange(n_queries)
        remaining_scores = similarity.copy()
        top_indices = []
        for _ in range(min(n_matches, len(tile))):
            top_indices.append(remaining_scores.argmax(axis=1))
            remaining_scores[query_indices, top_indices[-1]] = -1
        row_indices = np.tile(query_indices, len(top_indices))
        col_indices = np.concatenate(top_indices)
        return pa.table(
            {
                "set_no": queries["set_no"].take(row_indices),
                "other": tile["name"].take(col_indices),
                "n_shared": n_shared[row_indices, col_indices],
                "similarity": similarity[row_indices, col_indices],
            }
        )

    tile_pairs = query_tiles.selectExpr("home AS guests", "tile").distinct()
    candidates = targets.join(tile_pairs, "tile").selectExpr(
        "guests", "tile AS host", "name", "items AS host_items"
    )
    schema = "set_no BIGINT, other STRING, n_shared BIGINT, similarity DOUBLE"
    cogrouped = query_tiles.groupBy("home", "tile").cogroup(
        candidates.groupBy("guests", "host")
    )
    return cogrouped.applyInArrow(score_tile, schema).filter("n_shared > 0")
