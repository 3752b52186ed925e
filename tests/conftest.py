import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.helpers import data_dir, duck


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shoplens-test-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("shoplens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture(scope="session")
def root01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def con01(root01):
    return duck(root01)


@pytest.fixture(scope="session")
def root_odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def con_odd(root_odd):
    return duck(root_odd)
