"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os

import pytest

from lapsekit.session import checkpoint_dir, local_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="lapsekit-tests")
    checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
