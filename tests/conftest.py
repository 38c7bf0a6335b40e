import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="capwarden-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("capwarden-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("capwarden.test.scratch", scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("capwarden.test.scratch"))
