"""Tests comparing sketch-based estimates with exact results."""

import bisect

import pytest

from rxlattice.analytics import sketches
from rxlattice.queries import duckdb_sql, graph, sales
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def assert_close(estimated, exact, n_keys):
    exact = {row[:n_keys]: row[n_keys:] for row in exact}
    assert sorted(row[:n_keys] for row in estimated) == sorted(exact)
    for row in estimated:
        assert row[n_keys:] == pytest.approx(exact[row[:n_keys]], rel=0.05, abs=2)


def test_approx_drug_reach_is_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT atccode, period, count(DISTINCT (source, id)), count(DISTINCT journal)
        FROM ({duckdb_sql("mentions")}),
             unnest([coalesce(year(date)::TEXT, 'undated'), 'all']) p(period)
        GROUP BY ALL
    """
    estimated = collect_sorted_rows(graph.approx_drug_reach(spark, folder))
    assert_close(
        estimated, connect_duckdb(folder).execute(exact_sql).fetchall(), n_keys=2
    )


def test_approx_active_clients_is_within_tolerance(spark, folder):
    exact_sql = """
        WITH lines AS (SELECT date, client_id FROM transaction_lines WHERE client_id IS NOT NULL)
        SELECT day, count(DISTINCT client_id) FILTER (date = day), count(DISTINCT client_id)
        FROM (SELECT DISTINCT date AS day FROM lines) JOIN lines ON date BETWEEN day - 29 AND day
        GROUP BY day
    """
    estimated = collect_sorted_rows(sales.approx_active_clients(spark, folder))
    assert_close(
        estimated, connect_duckdb(folder).execute(exact_sql).fetchall(), n_keys=1
    )


def test_sketches_of_overlapping_batches_are_compact_and_mergeable(spark):
    first_df, second_df = (
        sketches.build_daily_client_sketches(
            ids_df.selectExpr("DATE '2019-01-01' AS date", "id AS client_id")
        )
        for ids_df in (spark.range(200_000), spark.range(100_000, 300_000))
    )
    assert len(first_df.first().clients) < 17_000
    merged_df = sketches.estimate_active_clients(first_df.union(second_df))
    assert merged_df.first().n_clients == pytest.approx(300_000, rel=0.05)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts_by_type_sql = """
        SELECT product_type, list((prod_price * prod_qty)::DOUBLE ORDER BY prod_price * prod_qty)
        FROM transaction_lines
        JOIN (SELECT DISTINCT * FROM product_nomenclature) ON product_id = prop_id
        WHERE product_type IS NOT NULL AND prod_price * prod_qty IS NOT NULL
        GROUP BY ALL
    """
    amounts = dict(connect_duckdb(folder).execute(amounts_by_type_sql).fetchall())
    estimated = collect_sorted_rows(sales.approx_line_amount_quantiles(spark, folder))
    assert len(estimated) == 5 * len(amounts)
    for product_type, percentile, n_lines, amount in estimated:
        min_rank = bisect.bisect_left(amounts[product_type], amount) + 1
        max_rank = bisect.bisect_right(amounts[product_type], amount)
        tolerance = n_lines / 200 + 1
        assert n_lines == len(amounts[product_type]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_lines * percentile / 100 <= max_rank + tolerance
        )


def test_finds_best_sellers_when_products_exceed_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2, 4) THEN -2"
    product_expr += " WHEN id % 1500 IN (5, 7) THEN -3 ELSE id END AS prop_id"
    lines_df = (
        spark.range(600_000)
        .selectExpr(product_expr)
        .union(spark.range(9).selectExpr("NULL"))
    )
    estimated_counts = dict(collect_sorted_rows(sketches.best_sellers(lines_df)))
    assert estimated_counts == pytest.approx({-1: 200_000, -2: 1200}, abs=120)
