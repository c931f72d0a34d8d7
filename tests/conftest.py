import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("inkflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="inkflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    def folder(scale: str) -> str:
        return os.path.join(TABLES_ROOT, scale)
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="inkflow-test-")
