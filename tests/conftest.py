import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    from indicus.session import build_session

    ckpt = tempfile.mkdtemp(prefix="indicus-test-ckpt-")
    session = build_session(
        "local[4]",
        "indicus-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(ROOT),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
