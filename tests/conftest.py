import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from devicelake.session import RECOMMENDED_CONF


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    b = SparkSession.builder.master("local[8]").appName("devicelake-tests")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", "8").config("spark.driver.memory", "8g")
    b = b.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="devicelake-tests-"))
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
