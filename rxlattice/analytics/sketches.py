"""Approximate aggregates using bounded-size sketches that can be stored and merged later."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    year,
)

from rxlattice.analytics.sales import product_types
from rxlattice.functions.money import line_amount
from rxlattice.operators.joins import lookup_join

# HyperLogLog sketches with 2^14 registers use at most 16 KB and have an average error of 0.8%.
_REGISTER_BITS = 14

# Sketches are merged in two stages so that no single task receives one from every scan task.
_MERGE_GROUPS = 64

UNDATED = "undated"
ALL_PERIODS = "all"


def build_drug_reach_sketches(mentions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct publications and journals per code and year."""
    period = coalesce(lpad(year("date").cast("string"), 4, "0"), lit(UNDATED))
    return mentions.groupBy("atccode", period.alias("period")).agg(
        hll_sketch_agg(concat_ws(":", "source", "id"), _REGISTER_BITS).alias(
            "publications"
        ),
        hll_sketch_agg("journal", _REGISTER_BITS).alias("journals"),
    )


def estimate_drug_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct publications and journals per code and year, and over all years.

    ``sketches`` may contain several rows per code and year, such as one from each load.
    """
    periods = sketches.withColumn("period", explode(array("period", lit(ALL_PERIODS))))
    return periods.groupBy("atccode", "period").agg(
        _estimate_distinct_count(col("publications")).alias("n_publications"),
        _estimate_distinct_count(col("journals")).alias("n_journals"),
    )


def build_daily_client_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct clients per day."""
    by_day = lines.dropna(subset=["date", "client_id"]).groupBy("date")
    return by_day.agg(hll_sketch_agg("client_id", _REGISTER_BITS).alias("clients"))


def estimate_active_clients(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct clients per day and over a ``days``-day window ending on that day."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            _estimate_distinct_count(when(is_current_day, col("clients"))).alias(
                "n_clients"
            ),
            _estimate_distinct_count(col("clients")).alias(f"n_clients_{days}_days"),
        )
        .filter("n_clients > 0")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def line_amount_quantiles(
    lines: DataFrame,
    products: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate line amount percentiles per product type, within a relative ``rank_error``."""
    amounts = lines.select(
        "prop_id", line_amount().cast("double").alias("amount")
    ).dropna()
    probabilities = [percent / 100 for percent in percents]
    quantiles = percentile_approx("amount", probabilities, math.ceil(1 / rank_error))
    return (
        lookup_join(amounts, product_types(products), "prop_id")
        .groupBy("product_type")
        .agg(count("*").alias("n_lines"), quantiles.alias("amount"))
        .withColumn("percent", lit(list(percents)))
        .select("product_type", "n_lines", inline(arrays_zip("percent", "amount")))
        .select("product_type", "percent", "n_lines", "amount")
    )


def best_sellers(
    lines: DataFrame, min_share: float = 0.002, max_error: float = 0.0002
) -> DataFrame:
    """Find products on at least ``min_share`` of all lines, in one pass with bounded memory.

    The error in ``n_lines`` is at most ``max_error`` of all lines. There are no false negatives,
    and any false positive has a share within twice that error of ``min_share``.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    n_counters = math.ceil(3.5 / max_error)
    cutoff = min_share - max_error
    sketch = expr(f"approx_top_k_accumulate(prop_id, {n_counters})")
    partial_sketches = (
        lines.filter("prop_id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("n_all"))
    )
    merge_sql = f"approx_top_k_combine(sketch, {n_counters})"
    top_items = expr(f"approx_top_k_estimate({merge_sql}, {math.ceil(2 / cutoff)})")
    return (
        partial_sketches.groupBy(lit(True))
        .agg(top_items.alias("top"), F.sum("n_all").alias("n_all"))
        .select("n_all", inline("top"))
        .filter(col("count") >= cutoff * col("n_all"))
        .select(col("item").alias("prop_id"), col("count").alias("n_lines"))
    )
