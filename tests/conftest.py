"""Shared pytest fixtures."""

import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from patronage.session import build_session
from patronage.sources.files import Journal
from patronage.sources.lake import Lake
from tests.builders import write_dirty_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.driver.extraJavaOptions": (
            "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=vfork "
            f"-Dderby.stream.error.file={work_dir}/derby.log"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a zone with a large UTC offset and DST to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder with the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def through_power_cuts(monkeypatch) -> Callable:
    """Retry a job to completion, injecting failures before and after each table's first commit."""
    original_add, attempts = Journal.add, Counter()

    def flaky_add(journal: Journal, entry: dict) -> None:
        attempts[journal.path] += 1
        attempt = attempts[journal.path]
        if attempt > 1:
            original_add(journal, entry)
        if attempt <= 2:
            raise OSError("power cut")

    def run_with_restarts(job: Callable):
        with monkeypatch.context() as patch:
            patch.setattr(Journal, "add", flaky_add)
            for restarts in count():
                try:
                    result = job()
                except (OSError, StreamingQueryException) as error:
                    assert "power cut" in str(error)
                else:
                    assert restarts > 4
                    return result

    return run_with_restarts


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
