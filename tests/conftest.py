import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return str(Path(DATA) / name)


@pytest.fixture(scope="session")
def spark():
    from souk.session import AS_OF_CONF, WORKDIR_CONF, local_session

    s = local_session(8, "souk-tests", memory="6g")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="souk-ckpt-", dir="/tmp"))
    s.conf.set(WORKDIR_CONF, tempfile.mkdtemp(prefix="souk-work-", dir="/tmp"))
    s.conf.set(AS_OF_CONF, "2026-07-01 00:00:00")
    yield s


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
