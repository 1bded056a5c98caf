"""Small made-up documents, with the odd rows that every operator must take."""

import random

import pytest

WORDS = {
    "en": "the cat sat on a mat while seven small dogs ran over green hills and sang loud songs".split(),
    "de": "der große hund läuft über grüne wiesen und singt dabei laut ein schönes altes lied".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "er", "s"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Ids and texts: nulls, empty and very long texts, repeated rows, ties, and near copies."""
    base, shared = prose(1, 120), prose(2, 30)
    texts = [
        (1, base), (2, base), (3, base.replace("cat", "Cat", 1) + " end"), (4, None), (5, ""), (6, " \t\n"), (7, "one"),
        (7, "one"), (8, shared + " " + prose(3, 50)), (9, prose(4, 50) + "\n" + shared), (10, prose(5, 20_000)),
        (11, "ünï çödé 12 ½ 😀 don't I'll  x\x1cy"), (None, shared), (12, "One"), (-3, shared + " tail"), (13, "a " * 60),
    ]
    return texts


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The texts with a clash of names: columns that operators use for their own results."""
    rows = [(i, t, "x", 0.5, 1, 2) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, score double, node int, label int").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
