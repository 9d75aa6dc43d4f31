import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

POINT_SCHEMA = "pid BIGINT, x DOUBLE, y DOUBLE"


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from nearfield.session import RECOMMENDED_CONF

    builder = SparkSession.builder.master("local[*]").appName("nearfield-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def points(spark):
    """Build a ``pid, x, y`` DataFrame from tuples."""

    def make(rows):
        return spark.createDataFrame([(int(p), float(x) if x is not None else None,
                                       float(y) if y is not None else None) for p, x, y in rows], POINT_SCHEMA)

    return make


@pytest.fixture
def fresh_dir():
    """A new, empty scratch folder for each test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
