"""Monetary expressions. Amounts are summed as decimals and cast to double only for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def line_amount() -> Column:
    """Return price times quantity for a transaction line, or null if either is null."""
    return col("prod_price") * col("prod_qty")
