import tempfile

import pytest

from forumlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-test-"))
    yield session
