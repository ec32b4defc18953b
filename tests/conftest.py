import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return f"{base.rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    from spamflow.session import build_session

    session = build_session(master="local[8]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")
