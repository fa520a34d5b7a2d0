"""Compare each job with its DuckDB reference SQL. Jobs without reference SQL are smoke-tested on the same inputs."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.plans.catalog import discover_jobs
from millrace.streaming.inbox import BATCH_BYTES_SETTING
from tests.support import FORCE_SHUFFLE_CONF, assert_matches_sql

JOBS = discover_jobs()
STREAMING_JOBS = [name for name in JOBS if "stream_" in name]
# Scenario name -> (input directory fixture, Spark session config, jobs to run).
SCENARIOS = {
    "sample": ("sample_dir", {}, JOBS),
    "odd": (
        "odd_dir",
        FORCE_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": "3"},
        JOBS,
    ),
    "empty": ("empty_dir", {"spark.sql.shuffle.partitions": "1"}, JOBS),
    "small_batches": (
        "odd_dir",
        {BATCH_BYTES_SETTING: "1500", "spark.sql.shuffle.partitions": "2"},
        STREAMING_JOBS,
    ),
}
MAX_CONCURRENT_JOBS = 6


def get_reference_sql(job_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"),
        job_name.upper(),
        None,
    )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Yield a future per selected test. Small jobs are mostly idle, so they run concurrently in separate sessions."""

    def check_job(job_name: str, data_dir: str, conf: dict[str, str]) -> None:
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        result_df = JOBS[job_name](session, data_dir)
        if sql := get_reference_sql(job_name):
            assert_matches_sql(result_df, data_dir, sql)
        else:
            result_df.collect()

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            scenario, job_name = (
                item.callspec.params["scenario"],
                item.callspec.params["name"],
            )
            dir_fixture, conf, _ = SCENARIOS[scenario]
            futures[scenario, job_name] = pool.submit(
                check_job, job_name, request.getfixturevalue(dir_fixture), conf
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "scenario, name",
    [
        (scenario, name)
        for scenario, (_, _, job_names) in SCENARIOS.items()
        for name in job_names
    ],
)
def test_job(checks, scenario, name):
    checks[scenario, name].result()
