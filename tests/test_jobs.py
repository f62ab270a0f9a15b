"""Tests for every built-in job against its reference SQL in DuckDB, on messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.cross_checks import cross_check_sql, has_cross_check
from skyledger.jobs import discover_jobs
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_in_duckdb,
    write_tables,
)

JOBS = discover_jobs()


def _start_selected_jobs(request, spark, data_dir):
    """Run a test class's selected jobs concurrently, since each mostly waits on small Spark stages."""

    def run_job(name):
        df = JOBS[name](spark, data_dir)
        return df.columns, collect_sorted_rows(df)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def _assert_matches_sql(name, result, data_dir):
    expected_columns, expected_rows = run_in_duckdb(cross_check_sql(name), data_dir)
    assert result[0] == expected_columns
    assert_same_rows(result[1], expected_rows)


@pytest.fixture(scope="class")
def on_messy_tables(request, spark, messy_dir, as_if_large):
    yield from _start_selected_jobs(request, spark, messy_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, empty_dir):
    yield from _start_selected_jobs(request, spark, empty_dir)


class TestMessyTables:
    @pytest.mark.parametrize("name", [name for name in JOBS if has_cross_check(name)])
    def test_job_matches_reference_sql(self, name, on_messy_tables, messy_dir):
        result = on_messy_tables[name].result()
        assert result[1], "the messy tables should give every job something to find"
        _assert_matches_sql(name, result, messy_dir)


class TestEmptyTables:
    @pytest.mark.parametrize("name", JOBS)
    def test_job_handles_empty_input(self, name, on_empty_tables, empty_dir):
        result = on_empty_tables[name].result()
        if has_cross_check(name):
            _assert_matches_sql(name, result, empty_dir)
        else:
            assert not any(value for row in result[1] for value in row)
