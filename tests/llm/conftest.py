"""Small documents made up for these tests, with odd rows among them."""

import random

import pytest

WORDS = "the of and river stone light over under between garden window paper little green train morning letter".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "s", "er", "ing"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """doc_id, text, source: plain, repeated, short, empty, null and very long texts."""
    rows = [(i, prose(i, 20 + 7 * i), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, prose(5, 55), "s0") for i in range(5)]  # copies
    rows += [(7, prose(7, 69), "s1"), (7, prose(7, 69), "s1")]  # a repeated row
    rows += [(200, "", "s2"), (201, None, None), (None, prose(3, 80), "s1"), (202, " \t\n ", None), (203, "Word", "s0")]
    rows += [(204, "Éa  x\n\n y  z don't <|endoftext|> 12 ½", "é"), (205, prose(9, 30_000), "s2"), (206, "aa " * 300, "s2")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """With extra columns that are named like results."""
    rows = [(*r, 1.5, "x", 9) for r in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, shard string, n_tokens int").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
