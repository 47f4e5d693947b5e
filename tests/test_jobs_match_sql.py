"""Tests that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from quayside.cli import find_jobs
from quayside.operators.grouping import MAX_GROUP_ROWS_SETTING
from tests.comparison import assert_matches_sql

JOBS = find_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}
# These jobs are tested separately against brute-force results or held-out data.
JOBS_WITHOUT_SQL = [
    "approx_distinct_profile",
    "approx_hot_keys",
    "approx_number_quantiles",
    "impute_mass",
    "ingest_any_endpoint",
    "map_renamed_columns",
    "review_sample",
]


def test_every_job_has_reference_sql_or_is_exempt():
    assert sorted(JOBS.keys() - SQL_BY_JOB.keys()) == JOBS_WITHOUT_SQL


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""

    def compare(job_name: str, input_dir: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, input_dir), SQL_BY_JOB[job_name], input_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_job_matches_sql
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (job_name, fixture_name): pool.submit(
                compare, job_name, request.getfixturevalue(fixture_name)
            )
            for job_name, fixture_name in selected_cases
        }


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "homeworlds",
        "join_left_lookup",
        "learn_field_bounds",
        "people_history",
        "planet_resident_stats",
        "resubmission_changes",
        "submission_rounds",
        "suspect_rating_files",
    ],
)
def test_job_matches_sql_when_groups_exceed_row_limit(spark, odd_dir, configure, name):
    configure({MAX_GROUP_ROWS_SETTING: 3, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_sql(JOBS[name](spark, odd_dir), SQL_BY_JOB[name], odd_dir)


@pytest.mark.parametrize("name", ["clean_people", "clean_planets_full", "check_report"])
def test_result_does_not_depend_on_ansi_mode(spark, odd_dir, configure, name):
    configure({"spark.sql.ansi.enabled": False})
    assert_matches_sql(JOBS[name](spark, odd_dir), SQL_BY_JOB[name], odd_dir)
