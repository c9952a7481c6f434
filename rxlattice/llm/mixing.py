"""Mix sources to target weights by hash-based sampling, without sorting or shuffling documents.

Each source contributes as many full epochs as fit in its target size. The remainder is filled with
documents whose hash is below a threshold. To find the threshold, sizes are aggregated by source
and hash bucket, and only the bucket that exhausts the budget is subdivided further. Samples are
nested: with the same seed, a larger target selects a superset of what a smaller one selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rxlattice.llm.frames import join_group_values, unused_column_name
from rxlattice.llm.words import WORD_PATTERN
from rxlattice.operators.ordering import add_row_numbers
from rxlattice.scratch import Store, materialize, working_tables

_HASH_BITS = 60
_BUCKET_BITS = 10


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = add_row_numbers(sources, "place", [asc_nulls_last("source")])
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[(col("place") - 1) % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``n_copies``.

    A budget of ``share`` times the corpus size is allocated to sources according to the
    ``(source, weight)`` rows in ``weights``. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. Each source meets
    its target to within half a document.

    Null is treated as a regular source, and sources without a positive weight get no copies.
    Null and empty texts have size 0. Rows with the same id and text are sampled together. The
    package's conventions for long texts, other columns and empty DataFrames apply.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    doc_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    with working_tables() as store:
        hashed_docs = store(
            docs.select(_source_key(), doc_hash.alias("draw"), size.alias("size"))
        )
        source_sizes = hashed_docs.groupBy("key").agg(
            F.sum("size").alias("source_size")
        )
        positive_weights = weights.filter("weight > 0").groupBy(_source_key())
        weight = F.sum(col("weight").cast("double")).alias("weight")
        sources = store(
            source_sizes.join(positive_weights.agg(weight), "key", "left").fillna(0)
        )
        targets = sources.withColumn(
            "target", _compute_target_sizes(sources, share, max_epochs)
        ).selectExpr(
            "key",
            "source_size",
            "target",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS budget",
        )
        thresholds = _compute_sampling_thresholds(
            hashed_docs.filter("size > 0"), targets.filter("budget > 0"), store
        )
        sampling_rule = struct(
            "epochs", coalesce("threshold", lit(0)).alias("threshold")
        )
        plans = targets.join(thresholds, "key", "left")
        plans = materialize(
            plans.select(
                "key", "source_size", "target", sampling_rule.alias("n_copies")
            )
        )
    planned_docs = join_group_values(docs, plans, _source_key(), ["doc_id", "text"])
    n_copies = col("n_copies.epochs") + (doc_hash < col("n_copies.threshold")).cast(
        "int"
    )
    return planned_docs.withColumns({"size": size, "n_copies": n_copies.cast("int")})


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of ``docs`` unchanged ``n_copies`` times, as computed by :func:`plan_mix`."""
    row_col = unused_column_name(docs)
    packed_docs = docs.select("doc_id", "text", "source", struct("*").alias(row_col))
    planned_docs = plan_mix(packed_docs, weights, share, max_epochs, seed)
    return planned_docs.select(inline(array_repeat(row_col, col("n_copies"))))


def _source_key() -> Column:
    """Return a null-safe join key derived from ``source``."""
    return expr("coalesce(concat('+', source), '')").alias("key")


def _compute_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Increase the size per unit weight until uncapped sources cover the remaining budget."""
    max_size = col("source_size") * max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = max_size <= size_per_weight * col("weight")
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return least(max_size, size_per_weight * col("weight"))
        size_per_weight = next_size_per_weight


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, budgets: DataFrame, store: Store
) -> DataFrame:
    """Return ``(key, threshold)``, the hash cutoff whose sample size is closest to the budget."""
    ranges = budgets.selectExpr(
        "key", "budget", "0L AS low", f"{2**_HASH_BITS}L AS high"
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
    threshold_dfs = []
    for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
        docs_with_ranges = join_group_values(hashed_docs, ranges, col("key"), ["draw"])
        histogram = (
            docs_with_ranges.filter("draw BETWEEN low AND high")
            .groupBy("key", "budget", shiftright("draw", shift).alias("bucket"))
            .agg(
                *map(
                    expr, ["sum(size) AS size", "min(draw) AS low", "max(draw) AS high"]
                )
            )
        )
        remaining_budgets = histogram.withColumn(
            "budget", col("budget") - cumulative_size + col("size")
        )
        boundary_buckets = store(remaining_budgets.filter("budget BETWEEN 1 AND size"))
        threshold_expr = "low + if(2 * budget >= size, 1, 0) AS threshold"
        threshold_dfs.append(
            boundary_buckets.filter("low = high").selectExpr("key", threshold_expr)
        )
        ranges = boundary_buckets.filter("low < high").select(
            "key", "budget", "low", "high"
        )
        if ranges.isEmpty():
            break
    return reduce(DataFrame.union, threshold_dfs)
