"""Solver-output, results and run-report jobs against their reference SQL."""

import pytest

from conftest import tables
from oracle import assert_same

from gnssflow.plans import processing as P
from gnssflow.plans import raw as W
from gnssflow.plans import results as R

CASES = [
    ("split_solution_lines", R.split_solution_lines, R.SPLIT_SOLUTION_LINES_SQL),
    ("parse_positions", R.parse_positions, R.PARSE_POSITIONS_SQL),
    ("load_results", R.load_results, R.LOAD_RESULTS_SQL),
    ("invalid_solution_lines", R.invalid_solution_lines, R.INVALID_SOLUTION_LINES_SQL),
    ("daily_positions", R.daily_positions, R.DAILY_POSITIONS_SQL),
    ("profile_quality", R.profile_quality, R.PROFILE_QUALITY_SQL),
    ("duplicate_positions", R.duplicate_positions, R.DUPLICATE_POSITIONS_SQL),
    ("profile_comparison", R.profile_comparison, R.PROFILE_COMPARISON_SQL),
    ("position_repeatability", R.position_repeatability, R.POSITION_REPEATABILITY_SQL),
    ("failed_jobs", R.failed_jobs, R.FAILED_JOBS_SQL),
    ("solver_stats", R.solver_stats, R.SOLVER_STATS_SQL),
    ("solver_time_by_host", R.solver_time_by_host, R.SOLVER_TIME_BY_HOST_SQL),
    ("slowest_runs", R.slowest_runs, R.SLOWEST_RUNS_SQL),
    ("latest_attempts", R.latest_attempts, R.LATEST_ATTEMPTS_SQL),
    ("stage_counts", R.stage_counts, R.STAGE_COUNTS_SQL),
    ("scan_profiles", P.scan_profiles, P.SCAN_PROFILES_SQL),
    ("localize_profiles", P.localize_profiles, P.LOCALIZE_PROFILES_SQL),
    ("distinct_resources", P.distinct_resources, P.DISTINCT_RESOURCES_SQL),
    ("plan_jobs", P.plan_jobs, P.PLAN_JOBS_SQL),
    ("bind_profiles", P.bind_profiles, P.BIND_PROFILES_SQL),
    ("job_specs", P.job_specs, P.JOB_SPECS_SQL),
    ("attach_inputs", P.attach_inputs, P.ATTACH_INPUTS_SQL),
    ("missing_inputs", P.missing_inputs, P.MISSING_INPUTS_SQL),
    ("jobs_per_observation", P.jobs_per_observation, P.JOBS_PER_OBSERVATION_SQL),
    ("solver_partition_plan", P.solver_partition_plan, P.SOLVER_PARTITION_PLAN_SQL),
    ("resume_processing", P.resume_processing, P.RESUME_PROCESSING_SQL),
    ("list_raw_files", W.list_raw_files, W.LIST_RAW_FILES_SQL),
    ("duplicate_raw_files", W.duplicate_raw_files, W.DUPLICATE_RAW_FILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    folder = tables(scale)
    assert_same(job(spark, folder), sql, folder)
