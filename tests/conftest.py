import os
import shutil
import tempfile

import pytest

from marketlake.session import LAKE_ROOT_CONF, build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlake-tests-")
    session = build_session(
        "marketlake-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            LAKE_ROOT_CONF: os.path.join(scratch, "lake"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture()
def scratch_dir():
    path = tempfile.mkdtemp(prefix="marketlake-case-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
