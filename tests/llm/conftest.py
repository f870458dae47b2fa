"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """The folder containing the public tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(sample_data):
    """A folder with 1,000 sample documents, their labels and a benchmark."""
    return sample_data / "sf0.01"
