"""Reports on client purchasing behaviour.

Transaction lines are aggregated per client and day or month before any window function runs, so
window partitions are bounded by the number of dates even for heavily skewed clients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    some,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from rxlattice.analytics.sales import (
    DECORATION,
    FURNITURE,
    YEAR_2019,
    DateRange,
    listing_counts,
    sales_lines,
)
from rxlattice.functions.columns import coalesce_zero
from rxlattice.functions.dates import month_number
from rxlattice.functions.money import line_amount
from rxlattice.operators.joins import lookup_join
from rxlattice.operators.ordering import window_over_slices, assign_range_slices
from rxlattice.operators.pairs import frequent_pairs


def rank_clients_by_revenue(
    lines: DataFrame, period: DateRange = YEAR_2019
) -> DataFrame:
    """Rank all clients by revenue, with the cumulative share of total revenue at each rank."""
    client_revenue = (
        sales_lines(lines, period)
        .filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(coalesce_zero(F.sum("vente")).alias("ventes"))
        .withColumn("highest_first", -col("ventes"))
    )
    sort_keys = ["highest_first", "client_id"]
    sliced = assign_range_slices(client_revenue, sort_keys)
    total = sliced.select(F.sum("ventes").cast("double")).scalar()
    ranked = window_over_slices(
        sliced, sort_keys, totals={"rank": lit(1), "reached": col("ventes")}
    )
    return ranked.select(
        "client_id",
        col("ventes").cast("double"),
        "rank",
        try_divide(col("reached").cast("double"), total).alias("cumulative_share"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly client retention, with cohorts defined by the month of first purchase."""
    active_months = (
        lines.filter("prod_qty > 0")
        .dropna(subset=["client_id", "date"])
        .select("client_id", trunc("date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = active_months.groupBy("cohort_month", months_since)
    counts = cohorts.agg(count("*").alias("n_clients"))
    cohort_size = F.max("n_clients").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", col("n_clients") / cohort_size)


def get_purchase_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a positive quantity and non-null keys, adding a ``basket`` key."""
    purchases = lines.filter("prod_qty > 0").dropna(
        subset=["date", "client_id", "prop_id"]
    )
    return purchases.withColumn("basket", struct("client_id", "date", "received_at"))


def products_bought_together(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_baskets`` baskets; ``lift`` is 1 if independent."""
    basket_items = get_purchase_lines(lines).selectExpr(
        "basket AS group", "prop_id AS item"
    )
    return frequent_pairs(basket_items, min_baskets).toDF(
        "product_a", "product_b", "n_baskets", "lift"
    )


def decoration_sales_after_furniture(
    lines: DataFrame, products: DataFrame, period: DateRange = YEAR_2019, days: int = 30
) -> DataFrame:
    """Sum a client's decoration sales over the ``days`` days after each furniture purchase date."""
    listings = listing_counts(
        products, {"furniture": FURNITURE, "decoration": DECORATION}
    )
    is_furniture = col("furniture") > 0
    is_decoration = col("decoration") > 0
    extended_period = DateRange(period.first, period.last + dt.timedelta(days=days))
    client_lines = lines.filter(
        extended_period.holds_date() & col("client_id").isNotNull()
    )
    client_days = (
        lookup_join(
            client_lines, listings.filter(is_furniture | is_decoration), "prop_id"
        )
        .groupBy("client_id", "date")
        .agg(
            some(is_furniture & (col("prod_qty") > 0)).alias("bought_furniture"),
            count_if(is_decoration).alias("n_lines"),
            F.sum(when(is_decoration, line_amount())).alias("ventes"),
        )
    )
    follow_up_window = (
        Window.partitionBy("client_id").orderBy(unix_date("date")).rangeBetween(1, days)
    )
    follow_up_sales = client_days.withColumns(
        {
            "n_deco_lines": coalesce_zero(F.sum("n_lines").over(follow_up_window)),
            "ventes_deco": coalesce_zero(F.sum("ventes").over(follow_up_window)).cast(
                "double"
            ),
        }
    )
    return follow_up_sales.filter(col("bought_furniture") & period.holds_date()).select(
        "client_id", "date", "n_deco_lines", "ventes_deco"
    )
