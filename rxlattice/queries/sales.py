"""Queries on retail transaction lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxlattice.analytics import clients, sales, sketches
from rxlattice.plans import sales_load
from rxlattice.queries.inputs import Inputs, received_before
from rxlattice.scratch import create_scratch_folder
from rxlattice.sources.outputs import write_parquet
from rxlattice.sources.tables import table_path


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2019 transaction lines and amounts that feed both sales reports."""
    lines = sales.sales_lines(Inputs(spark, data_dir).lines())
    return lines.withColumn("vente", col("vente").cast("double"))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue for 2019."""
    return sales.daily_sales(Inputs(spark, data_dir).lines())


def client_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2019 furniture and decoration revenue per client."""
    inputs = Inputs(spark, data_dir)
    return sales.client_category_sales(inputs.lines(), inputs.products())


def sales_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily and category reports, breaking down their differences by month."""
    inputs = Inputs(spark, data_dir)
    return sales.reconcile_reports(inputs.lines(), inputs.products())


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day of 2019 with trailing 7-day, year-to-date and prior-year revenue."""
    return sales.daily_calendar(Inputs(spark, data_dir).lines())


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and distinct clients by month and product type, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return sales.category_rollup(inputs.lines(), inputs.products())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by 2019 revenue for each product type."""
    inputs = Inputs(spark, data_dir)
    return sales.top_products(inputs.lines(), inputs.products())


def client_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by 2019 revenue, with their cumulative share of the total."""
    return clients.rank_clients_by_revenue(Inputs(spark, data_dir).lines())


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly client retention for cohorts defined by first-purchase month."""
    return clients.cohort_retention(Inputs(spark, data_dir).lines())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets."""
    return clients.products_bought_together(Inputs(spark, data_dir).lines())


def furniture_to_deco_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client spend on decoration in the 30 days after a furniture purchase."""
    inputs = Inputs(spark, data_dir)
    return clients.decoration_sales_after_furniture(inputs.lines(), inputs.products())


def load_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load transaction lines by month, and summarize loaded and quarantined rows."""
    folder = create_scratch_folder(spark, "sales")
    output_path = f"{folder}/table"
    quarantine_path = f"{folder}/quarantine"
    raw_lines = spark.read.parquet(table_path(data_dir, "transaction_lines"))
    sales_load.load_sales(raw_lines, output_path, quarantine_path)
    return sales_load.load_summary(spark, output_path, quarantine_path)


def restate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the 2019 report after merging lines received since the end of June."""
    lines = Inputs(spark, data_dir).lines()
    before_cutoff = received_before(dt.date(2019, 7, 1))
    report = sales_load.daily_report_table(
        spark, create_scratch_folder(spark, "report")
    )
    sales_load.merge_load(report, lines.filter(before_cutoff), "by-june")
    sales_load.merge_load(report, lines.filter(~before_cutoff), "later")
    return sales_load.compute_restatement(report, "by-june", "later")


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct client counts from stored daily sketches."""
    daily_sketches = sketches.build_daily_client_sketches(
        Inputs(spark, data_dir).lines()
    )
    stored_sketches = write_parquet(
        daily_sketches, f"{create_scratch_folder(spark, 'clients')}/sketches"
    )
    return sketches.estimate_active_clients(stored_sketches)


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of line amounts for each product type."""
    inputs = Inputs(spark, data_dir)
    return sketches.line_amount_quantiles(inputs.lines(), inputs.products())


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.2% of transaction lines, using bounded memory."""
    return sketches.best_sellers(Inputs(spark, data_dir).lines())
