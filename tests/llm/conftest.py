"""Fixtures for the library's vocabulary and the reference tokenizer used to verify results."""

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizer import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)
