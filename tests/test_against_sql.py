"""Check that every built-in query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from statloom.ready_made import discover_queries
from tests import duckdb_sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(dataset: str, query_name: str) -> None:
        data_dir = data_root / dataset
        if dataset == "odd" and not data_dir.exists():
            pytest.skip("the tables with extra nulls and repeats are optional")
        result_df = QUERIES[query_name](spark.newSession(), str(data_dir))
        assert_matches_sql(result_df, duckdb_sql.statement(query_name), data_dir)

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(duckdb_sql.has_statement, QUERIES)))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()
