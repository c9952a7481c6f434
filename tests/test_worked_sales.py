"""Tests for the additional sales reports, using synthetic transactions and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from rxlattice.analytics import clients, sales
from rxlattice.schemas import TABLE_SCHEMAS
from tests.support import collect_sorted_rows

JAN, FEB = date(2019, 1, 1), date(2019, 2, 1)


def make_sales_line(sale_date, price, product=1, client=1, quantity=1):
    sale_date = sale_date and date.fromisoformat(sale_date)
    price = price and Decimal(price)
    return sale_date, client, product, price, quantity, None


@pytest.fixture
def lines(frame):
    return lambda *records: frame(TABLE_SCHEMAS["transaction_lines"], records)


@pytest.fixture
def products(frame):
    records = [
        (1, "MEUBLE"),
        (2, "DECO"),
        (2, "DECO"),
        (3, "MEUBLE"),
        (3, "DECO"),
        (4, None),
    ]
    return frame(TABLE_SCHEMAS["product_nomenclature"], records)


def test_reconcile_reports(lines, products):
    sales_df = lines(
        *(
            make_sales_line("2019-01-31", 10**n, product)
            for n, product in enumerate([1, 2, 3, 4, 5, None])
        ),
        make_sales_line("2019-02-01", None),
        make_sales_line("2020-01-01", 7),
    )
    assert collect_sorted_rows(sales.reconcile_reports(sales_df, products)) == [
        (JAN, 111_111, 110_000, 110, 101, 120, 1000),
        (FEB, 0, 0, 0, 0, 0, 0),
    ]


def test_daily_calendar(lines):
    days = ["2018-01-02", "2018-12-25", "2018-12-26", "2019-01-01", None]
    sales_df = lines(
        *(make_sales_line(day, 10**n) for n, day in enumerate(days)),
        make_sales_line("2019-01-02", None),
    )
    calendar = collect_sorted_rows(sales.daily_calendar(sales_df))
    assert len(calendar) == 365
    assert [*calendar[:2], calendar[-1]] == [
        (JAN, 1000, 1100, 1000, 1),
        (date(2019, 1, 2), 0, 1000, 1000, 0),
        (date(2019, 12, 31), 0, 0, 1000, 1000),
    ]


def test_category_rollup(lines, products):
    sales_df = lines(
        make_sales_line("2019-01-05", 1, product=2),
        make_sales_line("2019-01-06", 10, product=4),
        make_sales_line("2019-02-01", None, product=4, client=None),
        make_sales_line("2019-02-01", 100, product=5),
        make_sales_line(None, 1000),
    )
    assert collect_sorted_rows(sales.category_rollup(sales_df, products)) == [
        ("month", JAN, None, 3, 1, 12),
        ("month", FEB, None, 1, 0, 0),
        ("month_type", JAN, "DECO", 2, 1, 2),
        ("month_type", JAN, None, 1, 1, 10),
        ("month_type", FEB, None, 1, 0, 0),
        ("total", None, None, 4, 1, 12),
        ("type", None, "DECO", 2, 1, 2),
        ("type", None, None, 2, 1, 10),
    ]


def test_top_products(lines, products):
    sales_df = lines(
        *(make_sales_line("2019-12-31", 5, product) for product in (2, 3, 4)),
        make_sales_line("2019-01-01", None, product=1),
        make_sales_line("2018-12-31", 99, product=1),
    )
    assert collect_sorted_rows(sales.top_products(sales_df, products)) == [
        ("DECO", 1, 2, 5),
        ("DECO", 2, 3, 5),
        ("MEUBLE", 1, 3, 5),
        ("MEUBLE", 2, 1, 0),
    ]
    assert collect_sorted_rows(
        sales.top_products(sales_df, products, k=1), "product_id"
    ) == [(2,), (3,)]


def test_cohort_retention(lines):
    sales_df = lines(
        *(
            make_sales_line(day, 1)
            for day in ("2019-01-31", "2019-02-01", "2019-02-02", "2020-01-01")
        ),
        make_sales_line("2019-01-01", None, client=2),
        make_sales_line("2019-01-01", 1, client=3, quantity=0),
        make_sales_line("2019-02-28", 1, client=3),
        make_sales_line("2019-01-01", 1, client=None),
    )
    assert collect_sorted_rows(clients.cohort_retention(sales_df)) == [
        (JAN, 0, 2, 1.0),
        (JAN, 1, 1, 0.5),
        (JAN, 12, 1, 0.5),
        (FEB, 0, 1, 1.0),
    ]


def test_decoration_sales_after_furniture(lines, products):
    sales_df = lines(
        make_sales_line("2019-12-30", 1),
        make_sales_line("2019-12-31", 10, product=3),
        make_sales_line("2020-01-29", 100, product=2, quantity=-1),
        make_sales_line("2020-01-30", 1000, product=3),
        make_sales_line("2019-06-01", 1, quantity=-1),
        make_sales_line("2019-12-30", 1, client=2),
    )
    assert collect_sorted_rows(
        clients.decoration_sales_after_furniture(sales_df, products)
    ) == [
        (1, date(2019, 12, 30), 2, -90),
        (1, date(2019, 12, 31), 2, 900),
        (2, date(2019, 12, 30), 0, 0),
    ]
