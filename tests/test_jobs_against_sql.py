"""Test that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

import brinelab
from brinelab.catalog import JOBS
from tests.helpers import assert_same_rows, get_executed_plan

SQL_FILES = [
    path
    for subpackage in ("plans", "streaming")
    for path in Path(brinelab.__file__).parent.glob(f"{subpackage}/sql/*")
]
STATEMENTS = {path.stem: path.read_text(encoding="utf-8") for path in SQL_FILES}


@pytest.fixture(scope="module")
def outcomes(spark, request, small, awkward):
    """Yield futures for each selected job's rows and plan. Jobs run concurrently, as each leaves most cores idle."""

    def run_job(name, tables):
        result_df = JOBS[name](spark, {"small": small, "awkward": awkward}[tables])
        return result_df.toArrow(), get_executed_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(request, outcomes, name, tables):
    connection = duckdb.connect()
    for path in Path(request.getfixturevalue(tables)).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    expected = connection.sql(STATEMENTS[name]).to_arrow_table()

    actual, plan = outcomes[name, tables].result()

    assert len(expected) > 0
    assert_same_rows(actual, expected)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
