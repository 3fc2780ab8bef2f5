"""End-to-end tests for every job, compared with its reference SQL where available."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from forecourt import plain_sql
from forecourt.jobs import find_jobs
from tests.comparing import assert_same_table, run_reference_sql

JOBS = find_jobs()
CATALOGUE = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")

# Edge-case inputs use shuffle joins, as a cluster would; the other inputs use broadcast joins.
FOLDER_SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected job and input folder. Small jobs benefit from concurrency."""

    def run_job(name: str, data_dir: str, conf: dict):
        session = spark.newSession()
        for setting in conf.items():
            session.conf.set(*setting)
        return JOBS[name](session, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.path == request.path
    ]
    cases = [
        test.callspec.params
        for test in selected_tests
        if "results" in test.fixturenames
    ]
    futures, pool = {}, ThreadPoolExecutor(5)
    for name, folder in dict.fromkeys((case["name"], case["folder"]) for case in cases):
        data_dir = request.getfixturevalue(folder)
        futures[name, folder] = pool.submit(
            run_job, name, data_dir, FOLDER_SETTINGS[folder]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDER_SETTINGS)
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_matches_reference_sql(request, results, name, folder):
    result = results[name, folder].result()
    if folder == "sample_dir":
        assert result.num_rows
    if name in plain_sql.list_statement_names():
        actual = result.drop_columns(plain_sql.get_omitted_columns(name))
        assert_same_table(
            actual, run_reference_sql(name, request.getfixturevalue(folder))
        )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_documented_columns_match_job_output(results, name, folder):
    documented_columns = re.search(
        rf"### {name}\n.*?Columns: ([^#]*)", CATALOGUE, re.DOTALL
    )[1]
    assert (
        re.findall(r"`(\w+)`", documented_columns)
        == results[name, folder].result().column_names
    )
