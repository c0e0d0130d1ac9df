"""Fixtures for the corpus tests."""

import pytest

from tillhouse.llm.vocabulary import read_pieces


@pytest.fixture(scope="session")
def pieces() -> list[bytes]:
    return read_pieces()
