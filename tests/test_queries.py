"""Compare built-in queries with their DuckDB SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from rxlattice.queries import duckdb_sql
from rxlattice.queries.catalog import all_queries
from tests.awkward_tables import EdgeCaseTableGenerator, write_tables
from tests.support import assert_same_rows, connect_duckdb

QUERIES = all_queries()
SQL_FOLDER = resources.files("rxlattice.queries") / "sql"
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").is_file()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "sample": f"{data_root}/sf0.001",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(7).tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently as small jobs are mostly idle."""

    def run_query(name, dataset):
        df = QUERIES[name](spark, folders[dataset])
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        return df.columns, df.collect()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6, initializer=spark.builder.getOrCreate)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_sql(results, folders, name, tables):
    expected = connect_duckdb(folders[tables]).execute(duckdb_sql(name))
    columns, actual = results[name, tables].result()
    assert columns == [description[0] for description in expected.description]
    assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_iff_input_is_nonempty(results, name, tables):
    _, actual = results[name, tables].result()
    assert bool(actual) == (tables == "awkward" or name == "daily_sales_forecast")
