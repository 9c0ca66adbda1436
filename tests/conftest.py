import os
import sys
from contextlib import contextmanager
from pathlib import Path

import pytest

from halfstar.session import build_session
from halfstar.sources.outputs import Output, VersionLog
from tests.helpers import LARGE_TABLE_CONF
from tests.odd_tables import make_edge_case_rows, make_popular_item_rows, write_tables

# Tuned for thousands of tiny jobs: the optimizing JIT is not worth its cost, and Hadoop spawns chmod for each file.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def popular_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("popular"), make_popular_item_rows())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a context manager that injects a failure just before the named output commits and asserts it is raised."""
    original_commit = VersionLog.commit

    @contextmanager
    def inject_crash(before_writing: str, version: int | None = None):
        def commit_or_crash(self, *parts, **metadata):
            if self.path.endswith(f"/{before_writing}") and version in (
                None,
                self.count() + 1,
            ):
                raise RuntimeError("crashed on purpose")
            original_commit(self, *parts, **metadata)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crashed on purpose"
        ):
            patch.setattr(VersionLog, "commit", commit_or_crash)
            yield

    return inject_crash
