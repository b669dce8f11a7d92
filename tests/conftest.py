import pytest
from pyspark.sql import SparkSession
from support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    lake = tmp_path_factory.mktemp("lake")
    ckpt = tmp_path_factory.mktemp("checkpoints")
    wh = tmp_path_factory.mktemp("warehouse")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("monthpanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.monthpanel.lakeDir", str(lake))
        .config("spark.checkpoint.dir", str(ckpt))
        .config("spark.sql.warehouse.dir", str(wh))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")
