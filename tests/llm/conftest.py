from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.support import JOBS

MAX_CONCURRENT_JOBS = 7


@pytest.fixture(scope="package")
def started_jobs(request, spark):
    def run_job(job_fn):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 3)
        return job_fn(session)

    required_jobs = dict.fromkeys(
        name
        for test in request.session.items
        for name in test.fixturenames
        if name in JOBS
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {name: pool.submit(run_job, JOBS[name]) for name in required_jobs}
