import tempfile

import pytest

from factorflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="factorflow-tests",
        **{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="factorflow-tests-"))
    yield session
