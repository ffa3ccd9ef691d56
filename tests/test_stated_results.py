"""Validate each job against the reference SQL file stored next to its code."""

import re
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.jobs import discover_jobs
from tests.support import as_multiset, get_physical_plan, run_cases, sql

JOBS = discover_jobs()
REFERENCE_SQL_FILES = {
    file.stem: file for file in sorted(Path(tallyhouse.__file__).parent.rglob("*.sql"))
}

SLOW_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="module")
def sources(sample, messy, empty):
    return {"sample": sample, "messy": messy, "empty": empty}


@pytest.fixture(scope="module")
def runs(request, spark, sources):
    def run_job(name, tables):
        result_df = JOBS[name](spark, sources[tables])
        return result_df, result_df.toArrow()

    return run_cases(request, run_job)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL_FILES)
def test_job_matches_reference_sql(runs, sources, name, tables):
    result_df, actual = runs[name, tables].result()
    expected = sql(sources[tables], REFERENCE_SQL_FILES[name].read_text())

    assert len(expected) > 0 or tables == "empty"
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert as_multiset(actual) == as_multiset(expected)
    assert not SLOW_OPERATORS.search(get_physical_plan(result_df))


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in REFERENCE_SQL_FILES]
)
def test_job_without_reference_sql_handles_messy_and_empty_tables(runs, name, tables):
    result_df, actual = runs[name, tables].result()
    assert (len(actual) == 0) == (tables == "empty")
    assert not SLOW_OPERATORS.search(get_physical_plan(result_df))
