import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(recordings):
    """Return the path to a corpus of 1,000 documents."""
    return str(recordings / "sf0.01")


@pytest.fixture(scope="session")
def tokenizers_folder():
    return Path(os.environ["TOKENIZER_DIR"])
