from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from learntrail.session import build_session
from tests.support.odd_tables import make_edge_case_tables
from tests.support.settings import NON_UTC_TIME_ZONE, NO_BROADCASTS, TINY_BLOCKS
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Start from a temporary directory so that, as on a cluster, the package is not on the workers' Python path.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@contextmanager
def _override_settings(spark, settings):
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture
def tiny_blocks(spark):
    with _override_settings(spark, TINY_BLOCKS):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with _override_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def foreign_time_zone(spark):
    with _override_settings(spark, NON_UTC_TIME_ZONE):
        yield
