"""Where the test data sets lie."""

import os
from pathlib import Path


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
