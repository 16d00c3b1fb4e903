import os
import tempfile
from pathlib import Path

import pytest

from eventlens.session import local_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="eventlens-test-"))
    yield s
    s.stop()
