"""Test that every job with a SQL definition returns the same result as that query."""

from inspect import signature

import pytest

from leafline.plans import load_job_sql
from leafline.plans.catalogue import JOBS
from tests.support import assert_matches_definition, get_physical_plan

TABLE_INPUT_JOBS = [
    job for job in JOBS if "data_dir" in signature(JOBS[job]).parameters
]
SQL_DEFINED_JOBS = sorted(load_job_sql())
# Exclude services: the streaming tests already feed them the edge-case rows in several batches.
BATCH_JOBS = [job for job in SQL_DEFINED_JOBS if "services" not in JOBS[job].__module__]


@pytest.mark.parametrize("job", SQL_DEFINED_JOBS)
def test_job_matches_sql_on_sample_tables(spark, small_farm, job):
    assert_matches_definition(JOBS[job](spark, small_farm), job, small_farm)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("job", BATCH_JOBS)
def test_job_matches_sql_on_edge_cases_with_hot_keys_split(spark, odd_farm, job):
    result_df = JOBS[job](spark, odd_farm)
    assert_matches_definition(result_df, job, odd_farm)
    assert not any(
        join in get_physical_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )
