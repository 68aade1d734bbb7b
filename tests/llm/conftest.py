"""Shared synthetic text fixtures."""

import random

import pytest

from tests.llm.texts import generate_text


@pytest.fixture
def passages():
    """Return unrelated texts of 120 words each."""
    rng = random.Random(11)
    return [generate_text(rng, 120) for _ in range(12)]
