"""Run test jobs concurrently, since jobs on small tables spend most of their time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession


def submit_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Submit each selected test's `job` and yield futures of the Arrow results, for module-scoped fixtures."""
    tests = (test for test in request.session.items if test.module is request.module)
    jobs = [test.callspec.params["job"] for test in tests if "job" in test.fixturenames]

    def run_job(job: Callable):
        return job(spark.newSession(), data_dir).toArrow()

    # Run streaming jobs serially: they share one Python callback channel and must not open it concurrently.
    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        yield {
            job: (stream_pool if "streaming" in job.__module__ else batch_pool).submit(
                run_job, job
            )
            for job in jobs
        }
        for pool in (batch_pool, stream_pool):
            pool.shutdown(cancel_futures=True)
