import os

import pytest


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a dataset with enough labels for training and enough pages per host to detect templates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
