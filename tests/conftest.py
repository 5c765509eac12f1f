import os
import tempfile

import pytest

from clinicflow.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    """The folder that TEST_DATA_DIR names; without it the tests that need data fail."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[8]", "clinicflow-tests", shuffle_partitions=8,
                          conf={"spark.driver.memory": "8g",
                                "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="clinicflow-wh-", dir="/tmp")})
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="clinicflow-ckpt-", dir="/tmp"))
    yield spark


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
