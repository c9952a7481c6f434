"""Jobs that load transaction lines and incrementally update the daily revenue report."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    isnull,
    lit,
    some,
    trunc,
    when,
)

from rxlattice import schemas
from rxlattice.analytics.sales import YEAR_2019, DateRange, revenue_per_day
from rxlattice.functions.money import line_amount
from rxlattice.sources import filesystem, outputs
from rxlattice.sources.keyed_table import KeyedTable
from rxlattice.sources.tables import check_schema

logger = logging.getLogger(__name__)

LOADED = "loaded"

_LINE_SCHEMA = schemas.TABLE_SCHEMAS["transaction_lines"]
_STORED_LINE_SCHEMA = (
    f"{_LINE_SCHEMA}, amount DECIMAL(29,2), status STRING, month STRING"
)


def line_status() -> Column:
    """Return a transaction line's first validation failure, or ``loaded`` if it is valid."""
    return (
        when(isnull("date"), "no_date")
        .when(isnull("client_id"), "no_client")
        .when(isnull("prop_id"), "no_product")
        .when(line_amount().isNull(), "no_amount")
        .when(col("prod_price") < 0, "negative_price")
        .otherwise(LOADED)
    )


def load_sales(
    lines: DataFrame, table_path: str, quarantine_path: str, load_name: str = "all"
) -> None:
    """Write valid lines to the sales table and invalid ones to quarantine, partitioned by month.

    Every month present in the input is overwritten in both outputs; other partitions are
    unchanged. Lines with a null date go to an ``undated-<load_name>`` partition, so only a rerun
    of the same load overwrites them.
    """
    check_schema(lines, _LINE_SCHEMA)
    month = coalesce(date_format("date", "yyyy-MM"), lit(f"undated-{load_name}"))
    lines_with_status = lines.withColumns(
        {"amount": line_amount(), "status": line_status(), "month": month}
    )
    is_valid = col("status") == LOADED
    _overwrite_month_partitions(lines_with_status, is_valid, table_path)
    _overwrite_month_partitions(lines_with_status, ~is_valid, quarantine_path)


def _overwrite_month_partitions(df: DataFrame, condition: Column, path: str) -> None:
    spark = df.sparkSession
    existing_entries = set(filesystem.list_names(spark, path))
    writer = df.filter(condition).hint("rebalance", "month").write.partitionBy("month")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    if not existing_entries:
        return
    # Dynamic overwrite skips partitions that receive no rows, so clear those months explicitly.
    empty_months = (
        df.groupBy("month")
        .agg(some(condition).alias("has_rows"))
        .filter("NOT has_rows")
    )
    for partition in existing_entries & {
        f"month={row.month}" for row in empty_months.collect()
    }:
        target = f"{path}/{partition}"
        df.drop("month").limit(0).write.mode(
            outputs.resolve_save_mode(spark, target)
        ).parquet(target)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from the sales or quarantine table, including ``amount`` and ``status``."""
    return spark.read.schema(_STORED_LINE_SCHEMA).parquet(path)


def load_summary(
    spark: SparkSession, table_path: str, quarantine_path: str
) -> DataFrame:
    """Return the count and total revenue of the stored lines by month and status."""
    lines = read_sales(spark, table_path).union(read_sales(spark, quarantine_path))
    return lines.groupBy(trunc("date", "month").alias("month"), "status").agg(
        count("*").alias("n_lines"), F.sum("amount").cast("double").alias("ventes")
    )


def daily_report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily report table. Revenue is a decimal so that incremental sums stay exact."""
    return KeyedTable(spark, path, "date DATE, ventes DECIMAL(38,2)", ["date"])


def merge_load(
    report: KeyedTable, lines: DataFrame, load_name: str, period: DateRange = YEAR_2019
) -> bool:
    """Add a load's revenue to the daily totals, unless ``load_name`` has already been merged."""
    if report.has(load_name):
        logger.warning("The load %s is already part of %s", load_name, report.path)
        return False
    new_revenue = revenue_per_day(lines, period).withColumn("touched", lit(True))
    totals = (
        new_revenue.unionByName(report.read(), allowMissingColumns=True)
        .groupBy("date")
        .agg(F.sum("ventes").alias("ventes"), some("touched").alias("touched"))
    )
    report.upsert(totals.filter("touched"), label=load_name)
    return True


def compute_restatement(
    report: KeyedTable, previous_load: str, next_load: str
) -> DataFrame:
    """Compare daily revenue before and after ``next_load``.

    The ``change`` column marks each day as ``inserted``, ``restated`` or ``untouched``.
    """
    previous_totals = report.read(as_of=previous_load).select(
        "date",
        col("ventes").cast("double").alias("ventes_before"),
        lit(True).alias("existed"),
    )
    changed_dates = report.changed_by(next_load).withColumn("touched", lit(True))
    change_type = (
        when(isnull("existed"), "inserted")
        .when(isnull("touched"), "untouched")
        .otherwise("restated")
    )
    return (
        report.read(as_of=next_load)
        .join(previous_totals, "date", "left")
        .join(changed_dates, "date", "left")
        .select(
            "date",
            "ventes_before",
            col("ventes").cast("double"),
            change_type.alias("change"),
        )
    )
