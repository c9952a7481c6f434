"""Revenue reports by day, product and product type.

Every transaction line counts, including duplicates and returns. A product listed twice in the
catalogue counts twice, as it would in a plain join. To avoid join fan-out, the catalogue is first
aggregated to one row per product, and amounts are multiplied by its listing count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    lag,
    lit,
    sequence,
    shiftright,
    trunc,
    when,
)

from rxlattice.functions.columns import coalesce_zero
from rxlattice.functions.money import line_amount
from rxlattice.operators.joins import lookup_join
from rxlattice.operators.ordering import top_per_group


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: dt.date
    last: dt.date

    @classmethod
    def year(cls, year: int) -> DateRange:
        """Return the range covering a calendar year."""
        return cls(dt.date(year, 1, 1), dt.date(year, 12, 31))

    def holds_date(self) -> Column:
        """Return a range predicate on the ``date`` column, which Spark pushes down to the scan."""
        return col("date").between(self.first, self.last)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per ``date`` in the range."""
        days = sequence(lit(self.first), lit(self.last))
        return spark.range(1, numPartitions=1).select(explode(days).alias("date"))


YEAR_2019 = DateRange.year(2019)

FURNITURE = "MEUBLE"
DECORATION = "DECO"

# Maps each column of the category report to the product type it sums.
CATEGORIES = {"ventes_meuble": FURNITURE, "ventes_deco": DECORATION}

_DAYS_IN_52_WEEKS = 364


def sales_lines(lines: DataFrame, period: DateRange = YEAR_2019) -> DataFrame:
    """Return the transaction lines in ``period``, with their exact amount as ``vente``."""
    return lines.filter(period.holds_date()).select(
        "date", "client_id", "prop_id", line_amount().alias("vente")
    )


def revenue_per_day(lines: DataFrame, period: DateRange = YEAR_2019) -> DataFrame:
    """Compute exact ``ventes`` for each day with transactions; null if all amounts are null."""
    return (
        sales_lines(lines, period).groupBy("date").agg(F.sum("vente").alias("ventes"))
    )


def revenue_every_day(lines: DataFrame, period: DateRange) -> DataFrame:
    """Compute exact ``ventes`` for every day in ``period``, filling days without sales with 0."""
    daily = period.calendar(lines.sparkSession).join(
        revenue_per_day(lines, period), "date", "left"
    )
    return daily.withColumn("ventes", coalesce_zero("ventes"))


def daily_sales(lines: DataFrame, period: DateRange = YEAR_2019) -> DataFrame:
    """Build the daily report: revenue for each day with transactions, by ascending date."""
    daily = revenue_per_day(lines, period)
    return daily.withColumn("ventes", col("ventes").cast("double")).orderBy("date")


def daily_calendar(lines: DataFrame, period: DateRange = YEAR_2019) -> DataFrame:
    """Compute revenue for every day, with rolling 7-day and year-to-date sums and a 52-week lag."""
    extended_period = DateRange(period.first - dt.timedelta(days=366), period.last)
    date_window = Window.orderBy("date")
    metrics = {
        "ventes": col("ventes"),
        "ventes_7_days": F.sum("ventes").over(date_window.rowsBetween(-6, 0)),
        "ventes_year_to_date": F.sum("ventes").over(
            date_window.partitionBy(F.year("date"))
        ),
        "ventes_last_year": lag("ventes", _DAYS_IN_52_WEEKS).over(date_window),
    }
    daily = revenue_every_day(lines, extended_period).select(
        "date", *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    return daily.filter(period.holds_date())


def listing_counts(
    products: DataFrame, categories: Mapping[str, str] = CATEGORIES
) -> DataFrame:
    """Count catalogue listings per ``prop_id``, in total (``n_listings``) and per category."""
    category_counts = (
        count_if(col("product_type") == product_type).alias(name)
        for name, product_type in categories.items()
    )
    by_product = products.groupBy(col("product_id").alias("prop_id"))
    return by_product.agg(count("*").alias("n_listings"), *category_counts)


def category_sums(categories: Mapping[str, str] = CATEGORIES) -> list[Column]:
    """Build a revenue aggregate per category, for lines joined to :func:`listing_counts`.

    A listing of another type contributes 0, so a sum is null only if every line has a null
    amount and is listed only under that category.
    """
    sums = []
    for name in categories:
        zero_if_other_type = when(col(name) < col("n_listings"), 0)
        contribution = coalesce(line_amount() * col(name), zero_if_other_type)
        sums.append(F.sum(contribution).cast("double").alias(name))
    return sums


def client_category_sales(
    lines: DataFrame,
    products: DataFrame,
    period: DateRange = YEAR_2019,
    categories: Mapping[str, str] = CATEGORIES,
) -> DataFrame:
    """Build the category report: revenue per client and category, for listed products.

    Clients who bought only other types get zeros. Null ``client_id`` values form one group.
    """
    period_lines = lines.filter(period.holds_date())
    joined = lookup_join(period_lines, listing_counts(products, categories), "prop_id")
    return joined.groupBy("client_id").agg(*category_sums(categories))


def reconcile_reports(
    lines: DataFrame,
    products: DataFrame,
    period: DateRange = YEAR_2019,
    categories: Mapping[str, str] = CATEGORIES,
) -> DataFrame:
    """Reconcile the daily report with the category report by month.

    The daily ``ventes``, minus ``ventes_unlisted``, plus ``ventes_repeated`` for products listed
    more than once, equals the sum of the categories and ``ventes_other``.
    """
    product_revenue = (
        sales_lines(lines, period)
        .groupBy(trunc("date", "month").alias("month"), "prop_id")
        .agg(F.sum("vente").alias("vente"))
    )
    n_listings = col("n_listings")
    multipliers = {
        "ventes": lit(1),
        "ventes_unlisted": n_listings.isNull().cast("int"),
        "ventes_repeated": n_listings - 1,
        **{name: col(name) for name in categories},
        "ventes_other": n_listings - sum(col(name) for name in categories),
    }
    sums = (
        coalesce_zero(F.sum(col("vente") * multiplier)).cast("double").alias(name)
        for name, multiplier in multipliers.items()
    )
    joined = product_revenue.join(
        listing_counts(products, categories), "prop_id", "left"
    )
    return joined.groupBy("month").agg(*sums)


def category_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines, distinct clients and revenue by month and product type, with all subtotals.

    Distinct clients are counted exactly, using 64-bit bitmaps that each cover 64 consecutive ids.
    """
    listings = products.groupBy(
        col("product_id").alias("prop_id"), "product_type"
    ).count()
    dated_lines = lines.filter("date IS NOT NULL").withColumn(
        "month", trunc("date", "month")
    )
    keys = ["month", "product_type"]
    level = lit(["month_type", "month", "type", "total"])[grouping_id().cast("int")]

    sums = (
        dated_lines.groupBy("month", "prop_id")
        .agg(count("*").alias("n"), F.sum(line_amount()).alias("amount"))
        .join(listings, "prop_id")
        .groupBy(keys)
        .agg(expr("sum(n * count) AS n"), expr("sum(amount * count) AS amount"))
        .cube(keys)
        .agg(
            level.alias("level"), F.sum("n").alias("n"), F.sum("amount").alias("amount")
        )
    )
    client_counts = (
        lookup_join(dated_lines, listings, "prop_id")
        .groupBy(*keys, shiftright("client_id", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(client_id & 63))) AS bits"))
        .groupingSets(
            [[*subset, "word"] for subset in (keys, keys[:1], keys[1:], [])],
            "word",
            *keys,
        )
        .agg(level.alias("level"), bit_count(bit_or("bits")).alias("n_clients"))
    )
    return (
        sums.unionByName(client_counts, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(
            F.sum("n").alias("n_lines"),
            coalesce_zero(F.sum("n_clients")).alias("n_clients"),
            coalesce_zero(F.sum("amount")).cast("double").alias("ventes"),
        )
    )


def product_types(products: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(prop_id, product_type)`` pairs in the catalogue."""
    return (
        products.select(col("product_id").alias("prop_id"), "product_type")
        .dropna()
        .distinct()
    )


def top_products(
    lines: DataFrame, products: DataFrame, period: DateRange = YEAR_2019, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue for each product type they are listed under."""
    by_product = sales_lines(lines, period).groupBy("prop_id")
    revenue = by_product.agg(coalesce_zero(F.sum("vente")).alias("ventes"))
    with_types = revenue.join(product_types(products), "prop_id")
    return top_per_group(
        with_types, "product_type", [desc("ventes"), "prop_id"], k
    ).select(
        "product_type",
        "rank",
        col("prop_id").alias("product_id"),
        col("ventes").cast("double"),
    )
