"""Compare every job that produces exact results with its SQL or brute-force reference implementation."""

import pytest

from railtide.catalog import all_jobs
from railtide.statements import sql_statements
from tests.brute_force import linear, polls, stations, work_files
from tests.support import (
    LARGE_SCALE_CONF,
    LazyTables,
    assert_same_rows,
    configured,
    collect_rows,
    run_sql,
)

JOBS = all_jobs()
SQL_STATEMENTS = {
    name: statement for name, statement in sql_statements().items() if name in JOBS
}
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (linear, polls, stations, work_files)
    for name, function in vars(module).items()
    if name in JOBS
}


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, spark):
    """Yield each dataset, forcing the edge-case one ("awkward") through the code paths for very large groups."""
    with configured(spark, LARGE_SCALE_CONF if request.param == "awkward" else {}):
        yield request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, tables, empty, name):
    if (name, tables) == ("training_source_fallback", empty):
        with pytest.raises(FileNotFoundError, match="no training data"):
            JOBS[name](spark, tables)
        return
    assert_same_rows(
        collect_rows(JOBS[name](spark, tables)), run_sql(tables, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_brute_force(spark, tables, name):
    assert_same_rows(
        collect_rows(JOBS[name](spark, tables)),
        list(REFERENCE_IMPLEMENTATIONS[name](LazyTables(tables))),
    )
