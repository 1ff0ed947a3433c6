import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("auditlens")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("auditlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.auditlens.work.dir", str(work / "work"))
        .getOrCreate()
    )
    s.sparkContext.setCheckpointDir(str(work / "checkpoints"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
