import os

import pytest
from pyspark.sql import SparkSession

from shelfpick.session import BROADCAST_BYTES, RATINGS_PER_TASK, SEARCH_CELL_SIZE
from shelfpick.sources.scratch import scratch_scope
from tests.awkward_data import write_edge_case_data
from tests.support import settings


@pytest.fixture(scope="session")
def session():
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Tests run many tiny jobs, for which the C2 JIT compiler costs more than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session
        for query in session.streams.active:
            query.stop()


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths by disabling broadcasts and setting very low per-task limits."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        BROADCAST_BYTES.key: 0,
        SEARCH_CELL_SIZE.key: 8,
        RATINGS_PER_TASK.key: 25,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def at_both_scales(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    return f"{tables_dir}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir(tables_dir):
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(session, tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def each_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def at(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
