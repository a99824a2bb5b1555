"""Sample corpus fixtures for model evaluation."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the directory of a corpus that is large enough for training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir() -> str:
    """Return the directory of a corpus with enough minority-class labels for training and evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
