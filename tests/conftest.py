"""Shared fixtures: a Spark session, a temporary folder per test, and the sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from airshed.session import build_session
from airshed.sources.files import Folder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session tuned for many small queries, in a non-UTC zone to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def home(spark, tmp_path):
    """Return an empty temporary folder."""
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits ``run(name)`` for each selected test in the module.

    It returns the futures by name. On small tables, scheduling overhead dominates query time, so
    several queries can run concurrently.
    """
    selected = (test for test in request.session.items if test.module is request.module)
    names = [
        test.callspec.params["name"] for test in selected if "name" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield lambda run: {name: pool.submit(run, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def stop_once(monkeypatch):
    """Return a context manager that patches ``target.name`` to run ``side_effect``, then fail."""

    class InjectedFailure(Exception):
        pass

    @contextmanager
    def inject_failure(target, name, side_effect=lambda: None):
        def fail(*_, **__):
            side_effect()
            raise InjectedFailure

        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(target, name, fail)
            yield

    return inject_failure
