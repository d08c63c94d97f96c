import os
import tempfile

import pytest

from shoplens.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(work_dir):
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": f"{work_dir}/checkpoints",
            "spark.sql.warehouse.dir": f"{work_dir}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
