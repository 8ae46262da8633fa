"""Small made-up corpora for the corpus operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, line string, node long"


def made_up_rows():
    """Copies, near-copies, shared passages, odd characters, nulls and empty texts, made up for the tests."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(150), prose(90)
    near = base.split()
    near[70] = "changed"
    texts = [base, base.upper(), " ".join(near), prose(30) + " " + passage, passage + "\n" + prose(25), None, "", "one",
             "One ", "x" * 3000, "de " * 200, "é ß 一 😀 " + prose(40), prose(5000), base, "\t\n "]
    texts += [f"{prose(12)}\nall rights reserved here\n{prose(9)}" for _ in range(12)]
    return [(3 * k + 1, text, None if k == 4 else f"site{k}", "clash", None) for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts():
    return {row[0]: row[1] or "" for row in made_up_rows()}
