import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugelake.session import build_session, configured
from tests.support.handmade import write_site

SAMPLE_SITE = "sf0.01"
MAX_CONCURRENT_QUERIES = 6


def get_site_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"Set TEST_DATA_DIR to the folder that holds {name}", returncode=4)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def pytest_addoption(parser):
    parser.addoption(
        "--site",
        action="append",
        help="a snapshot below TEST_DATA_DIR to test instead of the usual two",
    )


def pytest_generate_tests(metafunc):
    if "site_name" in metafunc.fixturenames:
        default_sites = metafunc.config.getoption("--site") or ["handmade", SAMPLE_SITE]
        metafunc.parametrize(
            "site_name", getattr(metafunc.module, "SITES", default_sites)
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with daylight saving time, to expose unintended time zone conversions."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture(scope="session")
def sample_site():
    return get_site_path(SAMPLE_SITE)


@pytest.fixture(scope="session")
def handmade_site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("handmade"))


@pytest.fixture(scope="session")
def empty_site(handmade_site, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table_path in Path(handmade_site).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), folder / table_path.name
        )
    return str(folder)


@pytest.fixture(scope="session")
def folder_of(handmade_site, empty_site):
    generated_sites = {"handmade": handmade_site, "empty": empty_site}
    return lambda name: generated_sites.get(name) or get_site_path(name)


@pytest.fixture
def site(folder_of, site_name):
    """The path to the site snapshot under test."""
    return folder_of(site_name)


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    """Run the queries for a module's selected tests concurrently, since one small query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    jobs = [
        (test.callspec.params["query"], test.callspec.params["site_name"])
        for test in tests
    ]

    def run_query(query, site_name):
        return query(spark.newSession(), folder_of(site_name)).toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {job: pool.submit(run_query, *job) for job in jobs}


@pytest.fixture
def result(results, query, site_name):
    """The result of the test's ``query`` on its site, as an Arrow table."""
    return results[query, site_name].result()
