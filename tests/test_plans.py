"""Check that physical plans limit work and mitigate skew when broadcast joins are disabled."""

import re

import pytest

from civicroster.jobs import all_jobs
from tests.session import LARGE_DATA_CONF, settings


def get_plan_operators(spark, data_dir: str, job_name: str) -> str:
    """Return the job's physical plan, one operator per line, with parents before children."""
    with settings(spark, LARGE_DATA_CONF):
        return (
            all_jobs()[job_name](spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


def test_primary_key_check_hashes_only_rows_with_violating_keys(spark, awkward_dir):
    plan = get_plan_operators(spark, awkward_dir, "check_primary_keys")
    operators = re.findall(r"sha2|SortMergeJoin|FileScan", plan)
    assert re.fullmatch(
        r"((sha2 )+SortMergeJoin FileScan FileScan ?){4}", " ".join(operators)
    )


@pytest.mark.parametrize("job", ["sync_backlog"])
def test_fan_out_join_on_place_id_is_salted(spark, awkward_dir, job):
    assert re.search(
        r"hashpartitioning\(place_id#\d+, _salt",
        get_plan_operators(spark, awkward_dir, job),
    )
