import os
import tempfile

import pytest

from sightline.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dirs() -> list[str]:
    """Small data folders every query is checked on: the smallest scale and the odd copy."""
    root = data_root()
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="sightline-test-ckpt-")
    session = build_session("local[4]", 8, "sightline-tests", {"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()
