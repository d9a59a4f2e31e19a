import os

import pytest

from footfall.runtime import session_builder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("footfall-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must be in UTC regardless of the session time zone, so test with a fractional-hour offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(sample_tables):
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="module")
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
