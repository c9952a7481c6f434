"""Tests for the CLI report commands. File-processing commands are covered by the pipeline tests."""

import json
from pathlib import Path

import pytest

from rxlattice import cli
from rxlattice.queries import duckdb_sql
from rxlattice.queries.catalog import all_queries
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        cli.main([*args, "--output", f"{tmp_path}/result", "--overwrite"])
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"))

    return run_command


def test_every_query_is_listed_and_documented(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    query_docs = (Path(__file__).parent.parent / "QUERIES.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []


def test_query_prints_to_stdout_without_output_path(spark, data_root, capsys):
    cli.main(["query", "daily_sales", "--data", f"{data_root}/sf0.001"])
    assert "2019-01-" in capsys.readouterr().out


def test_sales_reports_accept_period_and_categories(run, data_root):
    data_dir = f"{data_root}/sf0.001"
    lines_args = ["--lines", f"{data_dir}/transaction_lines.parquet"]
    period_args = ["--period", "2020-01-01", "2020-12-31"]
    product_args = [
        "--products",
        f"{data_dir}/product_nomenclature.parquet",
        "--categories",
        "d=DECO",
    ]
    daily_sql = f"SELECT date, ventes FROM ({duckdb_sql('stream_daily_sales')}) WHERE year(date) = 2020"
    yearly_sql = duckdb_sql("stream_client_category_sales")
    client_sql = f"SELECT client_id, ventes_deco FROM ({yearly_sql}) WHERE year = 2020"
    for args, sql in (["daily-sales"], daily_sql), (
        ["category-sales", *product_args],
        client_sql,
    ):
        expected = connect_duckdb(data_dir).execute(sql).fetchall()
        assert_same_rows(run(*args, *lines_args, *period_args), expected)


def test_graph_commands_query_stored_graph(run, tmp_path):
    article = {"id": 1, "title": "t", "date": None, "journal": "X"}
    (tmp_path / "graph.json").write_text(
        json.dumps(dict.fromkeys("BA", {"pubmed": [article]}))
    )
    graph_args = ["--graph", f"{tmp_path}/graph.json"]
    assert run("related-drugs", *graph_args) == [("A", "B", 1), ("B", "A", 1)]
    assert run("widest-drug", *graph_args) == [("B", 1, "X", 1)]
