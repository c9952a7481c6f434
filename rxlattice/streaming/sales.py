"""Streaming jobs for incoming transaction lines. The state store holds sums as exact decimals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, to_date, year

from rxlattice.analytics.sales import CATEGORIES, category_sums, listing_counts
from rxlattice.functions.money import line_amount
from rxlattice.operators.joins import lookup_from_stream
from rxlattice.streaming.jobs import StreamJob, start_aggregate_upsert


def start_daily_sales(
    lines: DataFrame, output_dir: str, every: str | None = None, grace_days: int = 1
) -> StreamJob:
    """Maintain daily revenue and count the lines received more than ``grace_days`` days late."""
    is_late = datediff(to_date("received_at"), "date") > grace_days
    daily_sales = (
        lines.filter("date IS NOT NULL")
        .groupBy("date")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_late).alias("n_late_lines"),
            F.sum(line_amount()).cast("double").alias("ventes"),
        )
    )
    return start_aggregate_upsert(daily_sales, ["date"], output_dir, every)


def start_client_category_sales(
    lines: DataFrame,
    products: DataFrame,
    output_dir: str,
    every: str | None = None,
    categories: Mapping[str, str] = CATEGORIES,
) -> StreamJob:
    """Maintain category sales per client and year, using a snapshot of the product catalogue."""
    dated_lines = lines.filter("date IS NOT NULL")
    category_sales = (
        lookup_from_stream(dated_lines, listing_counts(products, categories), "prop_id")
        .groupBy("client_id", year("date").alias("year"))
        .agg(*category_sums(categories))
    )
    return start_aggregate_upsert(
        category_sales, ["client_id", "year"], output_dir, every
    )
