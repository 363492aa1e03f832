import os

import pytest


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a small sample corpus."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
