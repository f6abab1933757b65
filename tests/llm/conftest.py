"""Made-up corpora for the tests of corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, bucket int, tokens string"


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Copies, edited copies, shared passages, and texts that are null, empty or very short or long."""
    rng = random.Random(5)
    long, passage = _sentence(rng, 60), _sentence(rng, 30)
    texts: list[str | None] = [None, "", "   \n", "one", "One", "é ß", "123 !!", long, long, long.upper()]
    for k in range(30):
        words = long.split()
        for _ in range(k // 6):
            words[rng.randrange(len(words))] = "x" * rng.randint(1, 3)
        texts.append(" ".join(words))
    texts += [f"{_sentence(rng, 20)} {passage} {_sentence(rng, rng.randint(0, 15))}" for _ in range(12)]
    texts += ["ab" * 200, "ab" * 150, _sentence(rng, 5000), "a\nb\tc d e f g"]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with extra columns named like those that operators use."""
    rows = [(i, text, None, None, None, 7, "x") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)
