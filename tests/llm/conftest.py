import os
import random
from pathlib import Path

import pytest


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
