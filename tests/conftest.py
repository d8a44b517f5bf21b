import os

import pytest

from loadbay.operators import skew
from loadbay.runtime import scratch_database, ship_package
from loadbay.session import get_session
from tests.support.awkward import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "tests",
        {
            # Allow two attempts per task so tests can inject a task failure.
            "spark.master": "local[4,2]",
            # Test inputs are too small for full JIT optimisation to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            # Use UTC+05:45 to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    ship_package(session, "tests")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force large-data code paths on small inputs: no broadcast joins, skew handling, multiple partitions."""
    monkeypatch.setattr(skew, "ROWS_PER_PART", 5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def without_json_setting(spark):
    """Unset the duplicate JSON keys config and assert that it is still unset after the test."""
    name = "spark.sql.variant.allowDuplicateKeys"
    original_value = spark.conf.get(name)
    spark.conf.unset(name)
    yield
    leaked_value = spark.conf.get(name, None)
    spark.conf.set(name, original_value)
    assert leaked_value is None


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the sample data and handwritten edge cases, the latter with cluster-like settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def table(spark):
    """The name of a table that does not exist yet."""
    return f"{scratch_database(spark)}.target"
