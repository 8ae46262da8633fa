"""Ranked search against a plain count of every term in every text."""

import math
import random
import re
from collections import Counter

import pytest

from roomledger.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_search(docs, items, top):
    counts = {doc: Counter(terms(text)) for doc, text in docs}
    n_docs, length = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            usual = 50 + 50 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * usual)) for t in set(terms(text)) if c[t])
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [100_000, 5])
def test_search_equals_a_plain_count(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    rng = random.Random(2)
    words = ["The", "the", "a", "é", "É", "x1", "rare", "don't", "über-all", "一二", "\x85b", "no gap", "Z_z", "q"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(200)]
    docs = list(enumerate([*texts, None, "", " .,", texts[0], texts[0], "thea there", "a" * 3000]))
    items = [(7, "The rare one"), (8, "É é, x1 x1!"), (9, None), (10, "absent"), (11, "no gap 一二"), (12, "Über don b")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 20)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    item = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.search(none, item).count() == 0 and ranked_search.search(none, none).count() == 0
