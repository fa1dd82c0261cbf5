import os
import tempfile

import pytest

from keyflux.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "keyflux-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="keyflux-test-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
