"""Fixtures for the test corpus and the default tokenizer, loaded by both this library and ``tokenizers``."""

import os

import pytest
from tokenizers import Tokenizer

from footfall.llm.tables import TOKENIZER_FILE, load_default_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_default_tokenizer(spark)


@pytest.fixture(scope="session")
def public_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
