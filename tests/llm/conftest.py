from __future__ import annotations

import random

import pytest

WORDS = [f"w{i}" for i in range(400)] + ["the", "The", "of", "é", "Ünder", "x.y", "42"]


def made_up_texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Made-up documents: some share passages, some are near or exact copies, some are odd."""
    rng = random.Random(seed)

    def words(n: int) -> list[str]:
        return [rng.choice(WORDS) for _ in range(n)]

    shared = [words(60), words(45), words(36)]
    texts: list[str | None] = []
    for i in range(count):
        text = words(rng.choice([3, 30, 120, 200]))
        if i % 3 == 0:
            at = rng.randrange(len(text))
            text[at:at] = rng.choice(shared)
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    base = words(150)
    for i in range(12):  # near copies, each with a few other words
        copy = list(base)
        for _ in range(i):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    loop = words(7)
    return texts + [" ".join(base)] * 3 + [None, "", " \t\n", "one", "one two", "...", "漢字 かな", " ".join(loop * 40)]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Made-up documents with columns whose names operators might use themselves."""
    rows = [(i, t, "x", 7, "row") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, made string, text_key long, `row` string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
