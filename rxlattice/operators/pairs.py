"""Count item co-occurrences without exploding large sets into pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from rxlattice.operators.joins import lookup_join, lookup_materialized
from rxlattice.operators.ordering import top_per_group
from rxlattice.scratch import materialize

# Sets up to this size are exploded into pairs; larger ones use matrix multiplication.
MAX_LISTED_ITEMS = 24

# Groups with more rows than this are never collected into a single array.
MAX_GATHERED_ROWS = 256

# Number of sets per matrix and items per multiplication; bounds task memory.
_BLOCK = 512


def count_pairs(sets: DataFrame, max_listed: int = MAX_LISTED_ITEMS) -> DataFrame:
    """Return ``(a, b, n)`` for each co-occurring pair ``a < b``, where ``n`` sums the set weights.

    ``sets`` must have ``items``, a sorted array without duplicates, and ``weight``. It is read more
    than once and should be materialized. Large sets are multiplied as binary matrices, hundreds at
    a time, so a task emits each pair once per block of sets instead of once per set.
    """
    size = F.size("items")
    pairs = (
        sets.filter(size.between(2, max_listed))
        .selectExpr("items", "bigint(weight) AS n", "posexplode(items) AS (place, a)")
        .selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b", "n")
    )
    large_sets = sets.filter(size > max_listed).select("items", "weight")
    if not large_sets.isEmpty():
        pairs = pairs.union(_multiply_in_blocks(large_sets, pairs.schema.toNullable()))
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _multiply_in_blocks(sets: DataFrame, schema: StructType) -> DataFrame:
    def count_block_pairs(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        flat_items = block["items"].flatten()
        items = pc.unique(flat_items).sort()
        membership = np.zeros((len(items), len(block)))
        membership[
            pc.index_in(flat_items, items), pc.list_parent_indices(block["items"])
        ] = 1
        weights = block["weight"].to_numpy()
        for start in range(0, len(items), _BLOCK):
            counts = np.triu(
                (membership[start : start + _BLOCK] * weights) @ membership[start:].T, 1
            )
            a, b = counts.nonzero()
            columns = [
                items.take(start + a),
                items.take(start + b),
                counts[a, b].astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["a", "b", "n"])

    def count_partition_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                yield from count_block_pairs(batch.slice(start, _BLOCK))

    return sets.mapInArrow(count_partition_pairs, schema)


def distinct_sets(
    members: DataFrame, group_cols: list[str], item_col: str
) -> DataFrame:
    """Build the input to :func:`count_pairs` for low-cardinality items such as drug codes.

    Groups with identical items are deduplicated into one set, weighted by the number of groups.
    """
    sets = members.groupBy(group_cols).agg(
        sort_array(collect_set(item_col)).alias("items")
    )
    return materialize(sets.groupBy("items").agg(count("*").alias("weight")))


def count_items(sets: DataFrame) -> DataFrame:
    """Return ``(item, n)``, where ``n`` is the total weight of the sets containing the item."""
    members = sets.select(explode("items").alias("item"), "weight")
    return members.groupBy("item").agg(F.sum("weight").alias("n"))


def with_item_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Add the individual item counts to each pair as ``n_a`` and ``n_b``."""
    with_a_counts = lookup_join(pairs, item_counts.toDF("a", "n_a"), "a")
    return lookup_join(with_a_counts, item_counts.toDF("b", "n_b"), "b")


def frequent_pairs(
    members: DataFrame, min_support: int, max_collected_rows: int = MAX_GATHERED_ROWS
) -> DataFrame:
    """Return ``(a, b, n, lift)`` for item pairs that occur in at least ``min_support`` groups.

    ``members`` must have non-null ``group`` and ``item`` columns and may contain duplicates. Counts
    are exact, with no limit on item cardinality or group size. Items in fewer than ``min_support``
    groups are pruned first, since they cannot be part of a frequent pair.
    """
    members = materialize(members.select("group", "item").distinct())
    n_groups = members.select("group").distinct().count()
    counts = members.groupBy("item").agg(count("*").alias("n"))
    item_counts = materialize(counts.filter(col("n") >= min_support))
    members = materialize(
        lookup_materialized(members, item_counts, "item", "left_semi")
    )

    group_sizes = members.groupBy("group").agg(count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(col("size") > max_collected_rows))
    small_sets = materialize(
        members.join(large_groups, "group", "left_anti")
        .groupBy("group")
        .agg(sort_array(collect_set("item")).alias("items"))
        .select("items", lit(1).alias("weight"))
    )
    # Skip matrix multiplication: unbounded item cardinality would make the matrices huge and sparse.
    pairs = count_pairs(small_sets, max_listed=max_collected_rows)
    if not large_groups.isEmpty():
        large_group_members = materialize(members.join(large_groups, "group"))
        pairs = _add_large_groups(
            pairs, large_group_members, min_support, max_collected_rows
        )

    lift = col("n") * float(n_groups) / (col("n_a").cast("double") * col("n_b"))
    frequent = with_item_counts(pairs.filter(col("n") >= min_support), item_counts)
    return frequent.select("a", "b", "n", lift.alias("lift"))


def _add_large_groups(
    small_group_counts: DataFrame,
    large_group_members: DataFrame,
    min_support: int,
    chunk_size: int,
) -> DataFrame:
    """Add the counts from large groups for every pair that can reach ``min_support``.

    This uses prefix filtering: a frequent pair must share a group outside the ``min_support - 1``
    largest groups of either item. Those largest groups are skipped during candidate generation and
    only checked for candidates from other groups, so a few huge groups cost time linear in their
    row count.
    """
    largest_first = [desc("size"), "group"]
    deferred = materialize(
        top_per_group(large_group_members, "item", largest_first, min_support - 1)
    )
    prefix_members = large_group_members.join(deferred, ["item", "group"], "left_anti")
    candidates = materialize(
        small_group_counts.union(_pairs_by_chunk(prefix_members, chunk_size))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )

    def match_deferred_groups(side: str, other_side: str) -> DataFrame:
        pair_groups = candidates.join(
            deferred.select(col("item").alias(side), "group"), side
        )
        other_members = large_group_members.select(
            col("item").alias(other_side), "group"
        )
        return pair_groups.join(
            other_members, [other_side, "group"], "left_semi"
        ).select("a", "b", "group")

    deferred_matches = (
        match_deferred_groups("a", "b")
        .union(match_deferred_groups("b", "a"))
        .distinct()
    )
    counts = candidates.union(deferred_matches.select("a", "b", lit(1)))
    return counts.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _pairs_by_chunk(members: DataFrame, chunk_size: int) -> DataFrame:
    """Generate item pairs by self-joining each group's chunks, distributing the work across tasks."""
    chunk_id = pmod(xxhash64("item"), ceil(col("size") / chunk_size))
    chunks = members.groupBy("group", chunk_id).agg(collect_list("item").alias("items"))
    left, right = (
        chunks.select("group", col("items").alias(name)) for name in ("left", "right")
    )
    return (
        left.join(right, "group")
        .repartition("left", "right")
        .selectExpr("explode(left) AS a", "right")
        .selectExpr("a", "explode(right) AS b", "1L AS n")
        .filter("a < b")
    )
