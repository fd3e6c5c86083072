import os
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest

from clareira import Workspace, build_session
from clareira.jobs import discover_jobs
from tests import awkward
from tests.helpers import Result, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraClassPath": str(tmp_path_factory.mktemp("classes")),
        # The inputs are tiny, so the C1 JIT compiler and a small young generation are enough.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
        ),
        # Use a zone with daylight saving to verify results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


class DataFolders(dict):
    """Mapping of data folders that resolves the sample data path lazily."""

    def __missing__(self, name):
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data folders by name: ``sample``, ``awkward`` (synthetic edge cases) and ``empty``."""
    return DataFolders(
        awkward=write_datasets(
            tmp_path_factory.mktemp("awkward"), awkward.generate_datasets()
        ),
        empty=write_datasets(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="session", autouse=True)
def job_runs(request):
    """Run the selected (``job``, ``data``) pairs concurrently, as planning dominates small jobs."""
    tests = [test for test in request.session.items if "result" in test.fixturenames]
    job_params = dict.fromkeys(
        itemgetter("job", "data")(test.callspec.params) for test in tests
    )
    if not job_params:
        yield {}
        return
    spark, folders = map(request.getfixturevalue, ["spark", "folders"])

    def run_job(job, data):
        return Result.of(discover_jobs()[job](spark, folders[data]))

    pool = ThreadPoolExecutor(6)
    yield {params: pool.submit(run_job, *params) for params in job_params}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, data):
    return job_runs[job, data].result()


@pytest.fixture
def folder(folders, data):
    return folders[data]
