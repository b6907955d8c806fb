"""Check every query that has reference SQL against DuckDB, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers.results import assert_same_rows, run_duckdb_query

PACKAGES = (
    "kpis",
    "reports",
    "selections",
    "quality",
    "insights",
    "plans",
    "streaming",
)
FOLDER_FIXTURES = ("sample_folder", "odd_folder", "empty_folder")


def _find_queries_with_reference_sql() -> dict:
    query_sql_pairs = {}
    for package in PACKAGES:
        queries, sql = (
            import_module(f"tillworks.{package}.{module}")
            for module in ("queries", "sql")
        )
        for constant, statement in vars(sql).items():
            if (
                constant.isupper()
                and not constant.startswith("_")
                and hasattr(queries, constant.lower())
            ):
                query_sql_pairs[constant.lower()] = (
                    getattr(queries, constant.lower()),
                    statement,
                )
    return query_sql_pairs


QUERIES = _find_queries_with_reference_sql()


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected queries concurrently before their tests, since a single query leaves most cores idle."""

    def run_query(name, folder):
        df = QUERIES[name][0](spark, folder)
        return df.columns, df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDER_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, folder):
    expected_columns, expected_rows = run_duckdb_query(
        request.getfixturevalue(folder), QUERIES[name][1]
    )
    columns, rows = results[name, folder].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
