"""Tests for sales reports and sales load jobs."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from rxlattice.analytics import clients, sales
from rxlattice.plans import sales_load
from rxlattice.schemas import TABLE_SCHEMAS
from tests.support import snapshot_files, collect_sorted_rows

PRODUCTS_SCHEMA = TABLE_SCHEMAS["product_nomenclature"]
JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)


@pytest.fixture
def lines(frame):
    return lambda *records: frame(TABLE_SCHEMAS["transaction_lines"], records)


def make_sales_line(day=JANUARY, client=1, product=1, price="1.00", quantity=1):
    return (
        day,
        client,
        product,
        price and Decimal(price),
        quantity,
        datetime(2020, 1, 1),
    )


def test_daily_report_is_exact_sorted_and_includes_boundary_dates(lines):
    year_end = date(2019, 12, 31)
    sales_df = lines(
        make_sales_line(year_end, price="0.10", quantity=3),
        make_sales_line(date(2020, 1, 1)),
        make_sales_line(FEBRUARY, price=None),
        make_sales_line(product=None, quantity=-2),
        make_sales_line(date(2018, 12, 31)),
        make_sales_line(None),
    )
    report = [tuple(row) for row in sales.daily_sales(sales_df).collect()]
    assert report == [(JANUARY, -2.0), (FEBRUARY, None), (year_end, 0.3)]
    assert collect_sorted_rows(
        sales.daily_sales(sales_df, sales.DateRange.year(2020))
    ) == [(date(2020, 1, 1), 1.0)]


def test_category_report_distinguishes_zero_from_null(frame, lines):
    product_rows = [
        (1, "MEUBLE"),
        (1, "MEUBLE"),
        (2, "JARDIN"),
        (3, "DECO"),
        (3, None),
        (None, "DECO"),
    ]
    sales_df = lines(
        make_sales_line(client=1, product=1, price="2.50"),
        make_sales_line(client=2, product=2),
        make_sales_line(client=3, product=1, price=None),
        make_sales_line(client=4, product=3, price=None),
        make_sales_line(client=5, product=9),
        make_sales_line(client=6, product=None),
        make_sales_line(client=None, product=3),
    )
    products = frame(PRODUCTS_SCHEMA, product_rows)
    expected = [
        (1, 5.0, 0.0),
        (2, 0.0, 0.0),
        (3, None, 0.0),
        (4, 0.0, 0.0),
        (None, 0.0, 1.0),
    ]
    assert (
        collect_sorted_rows(sales.client_category_sales(sales_df, products)) == expected
    )
    garden_sales = sales.client_category_sales(
        sales_df, products, categories={"garden": "JARDIN"}
    )
    assert collect_sorted_rows(garden_sales.filter("garden > 0")) == [(2, 1.0)]


def test_shares_are_null_when_net_revenue_is_zero(lines):
    ranking = clients.rank_clients_by_revenue(
        lines(make_sales_line(client=1, quantity=-1), make_sales_line(client=2))
    )
    assert collect_sorted_rows(ranking) == [(1, -1.0, 2, None), (2, 1.0, 1, None)]


def test_load_rejects_schema_mismatch(lines, tmp_path):
    invalid_df = (
        lines(make_sales_line()).withColumn("prod_price", lit(1.0)).drop("prop_id")
    )
    with pytest.raises(ValueError, match="prop_id .* absent; prod_price .* double"):
        sales_load.load_sales(invalid_df, f"{tmp_path}/table", f"{tmp_path}/quarantine")


def test_reload_overwrites_only_affected_months_in_table_and_quarantine(
    spark, lines, tmp_path
):
    output_paths = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    march = date(2019, 3, 1)
    first_load = lines(
        make_sales_line(),
        make_sales_line(client=None),
        make_sales_line(FEBRUARY),
        make_sales_line(march),
        make_sales_line(None),
    )
    sales_load.load_sales(first_load, *output_paths, load_name="first")
    february_files = snapshot_files(f"{tmp_path}/table/month=2019-02")

    second_load = lines(
        make_sales_line(price="7.00"),
        make_sales_line(march, price="-1.00"),
        make_sales_line(None),
    )
    sales_load.load_sales(second_load, *output_paths, load_name="second")
    assert (
        february_files
        and snapshot_files(f"{tmp_path}/table/month=2019-02") == february_files
    )
    assert collect_sorted_rows(sales_load.load_summary(spark, *output_paths)) == [
        (JANUARY, "loaded", 1, 7.0),
        (FEBRUARY, "loaded", 1, 1.0),
        (march, "negative_price", 1, -1.0),
        (None, "no_date", 2, 2.0),
    ]


def test_merge_load_is_idempotent(spark, lines, tmp_path):
    report = sales_load.daily_report_table(spark, str(tmp_path))
    assert sales_load.merge_load(
        report, lines(make_sales_line(price="0.10"), make_sales_line(FEBRUARY)), "first"
    )
    assert sales_load.merge_load(report, lines(make_sales_line(price="0.20")), "late")
    assert not sales_load.merge_load(
        report, lines(make_sales_line(price="0.20")), "late"
    )
    assert collect_sorted_rows(
        sales_load.compute_restatement(report, "first", "late")
    ) == [
        (JANUARY, 0.1, 0.3, "restated"),
        (FEBRUARY, 1.0, 1.0, "untouched"),
    ]
