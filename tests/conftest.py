import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(sf: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="tw-warehouse-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("tablewright-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", warehouse))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
