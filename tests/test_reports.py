"""Tests that validate every report with a SQL equivalent against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hailmill.plans import get_equivalent_sql, reports
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.made_up import write_tables

STATED_IN_SQL = {
    name: report for name, report in reports().items() if get_equivalent_sql(report)
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' reports concurrently, as a single report leaves most cores idle."""

    def run_report(name, data_dir):
        return STATED_IN_SQL[name](spark, data_dir).toArrow()

    test_params = [
        t.callspec.params for t in request.session.items if "results" in t.fixturenames
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in test_params
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_report, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_report_matches_equivalent_sql(results, name, data_dir):
    expected = run_duckdb_query(get_equivalent_sql(STATED_IN_SQL[name]), data_dir)
    assert_same_rows(results[name, data_dir].result(), expected)


@pytest.mark.parametrize("name", sorted(reports().keys() - STATED_IN_SQL.keys()))
def test_reports_without_sql_return_no_rows_for_empty_input(spark, tmp_path, name):
    assert reports()[name](spark, write_tables(tmp_path, {})).collect() == []


@pytest.mark.parametrize(
    "name", ["overall_kpis", "latest_year_dashboard", "ingest_incremental"]
)
def test_jobs_handle_empty_input(spark, tmp_path, name):
    report = STATED_IN_SQL[name]
    data_dir = write_tables(tmp_path, {})
    assert_same_rows(
        report(spark, data_dir), run_duckdb_query(get_equivalent_sql(report), data_dir)
    )


def test_every_report_has_docstring():
    assert all(report.__doc__ for report in reports().values())
