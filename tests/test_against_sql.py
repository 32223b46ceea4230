"""Validate every job with an exact expected result against its DuckDB reference query."""

import pytest

from civicroster.expected import expected_sql, has_expected_sql
from civicroster.jobs import all_jobs
from tests.compare import assert_matches_sql
from tests.session import (
    LARGE_DATA_CONF,
    get_physical_plan,
    get_sample_feeds_dir,
    settings,
)

JOBS_WITH_EXPECTED_SQL = [name for name in all_jobs() if has_expected_sql(name)]
SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_sql_on_edge_case_feeds_without_broadcasts(
    spark, awkward_dir, name
):
    with settings(spark, LARGE_DATA_CONF):
        result_df = all_jobs()[name](spark, awkward_dir)
        assert assert_matches_sql(result_df, awkward_dir, expected_sql(name)) > 0
        plan = get_physical_plan(result_df)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_sql_on_sample_feeds(spark, name):
    data_dir = get_sample_feeds_dir("sf0.01")
    assert (
        assert_matches_sql(
            all_jobs()[name](spark, data_dir), data_dir, expected_sql(name)
        )
        > 0
    )
