"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from hypothesis import HealthCheck, settings

from factorloom.session import build_session
from tests.awkward_market import write_edge_case_market
from tests.support import LARGE_DATA_CONF

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Code generation for hundreds of queries overflows the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
    }
    session = build_session("factorloom-tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_market(data_dir)
    return data_dir


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config options for the duration of the test."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Configure Spark to use the query plans it would choose for large tables."""
    configure(LARGE_DATA_CONF)
