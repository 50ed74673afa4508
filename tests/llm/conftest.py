"""Helpers shared by the tests of text operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    """``n`` invented words."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(2 + rng.randrange(vocabulary) % 7)) for _ in range(n)]


@pytest.fixture
def documents(spark):
    """Makes a documents table of (doc_id, text) rows over three partitions."""

    def make(rows):
        full = [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make
