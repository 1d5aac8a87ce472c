import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture
def sentence():
    """Made-up sentences of random words, the same in every run."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2000)]

    def make(words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=words)).capitalize() + "."

    return make


@pytest.fixture
def documents(spark):
    def make(texts: dict[int, str | None]):
        return spark.createDataFrame([(i, t, "en", "made-up") for i, t in texts.items()], DOCUMENTS)

    return make
