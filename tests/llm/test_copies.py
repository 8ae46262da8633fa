"""Near-copies, passages, strings, lines and vectors against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from roomledger.llm.boilerplate_lines import remove_boilerplate
from roomledger.llm.components import components
from roomledger.llm.near_copies import near_copies
from roomledger.llm.repeated_passages import _open_windows, remove_repeated_passages
from roomledger.llm import suffix_duplicates
from roomledger.llm.suffix_duplicates import remove_duplicate_strings
from roomledger.llm.vector_copies import vector_copies

WORD = r"[^\x20\x09-\x0D]+"


def groups(ids, linked):
    root = {k: k for k in ids}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: top(k) for k in ids}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(90, 80), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {k: 0 for k in range(51)} | {80: 80, 90: 80}


def test_near_copies(corpus, texts):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda x: x[0].lower(), text))
        return {tuple(words[k:k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    sets = {k: shingles(text) for k, text in texts.items()}
    expected = groups(texts, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = near_copies(corpus, words=4, similarity=0.8).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(sets[k]), top, k == top) for k, top in expected.items()}


def test_repeated_passages(corpus, texts):
    words = {k: re.findall(WORD, text) for k, text in texts.items()}
    owner = {}
    for k in sorted(words):
        for at in range(len(words[k]) - 12):
            owner.setdefault(tuple(words[k][at:at + 13]), k)
    for row in remove_repeated_passages(corpus, window=13).collect():
        mine, gone = words[row.doc_id], set()
        for at in range(len(mine) - 12):
            if owner[tuple(mine[at:at + 13])] < row.doc_id:
                gone |= set(range(at, at + 13))
        assert (row.n_words, row.n_removed) == (len(mine), len(gone))
        assert row.text == " ".join(word for at, word in enumerate(mine) if at not in gone)


def test_neighbouring_copies_with_one_anchor(spark):
    short, phrase = " ".join(f"w{k}" for k in range(13)), "again and again " * 40
    rows = list(enumerate([short, short, phrase, phrase, "other words " + short, short + " end"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    removed = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs, window=13).collect()}
    assert removed == {0: 0, 1: 13, 2: 0, 3: 120, 4: 13, 5: 13}
    for first in (0, 2):
        pair = docs.where(f"doc_id IN ({first}, {first + 1})")
        assert [r.n_removed for r in remove_repeated_passages(pair).orderBy("doc_id").collect()] == [
            0, removed[first + 1]]


def test_windows_around_a_frequent_phrase_spread_over_shards():
    class MostFrequent:
        def may_repeat(self, anchors):
            values, counts = np.unique(anchors, return_counts=True)
            return anchors == values[counts.argmax()]
    texts = [" ".join([f"a{k}x{n}" for n in range(9)] + ["the same six words each time"] + [f"b{k}x{n}" for n in range(9)])
             for k in range(200)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "text": texts})
    shards = [x for part in _open_windows(13, MostFrequent(), 8, 1)(iter([batch])) for x in part["shard"].to_pylist()]
    assert sorted(shards) == list(range(8))


def test_duplicate_strings(corpus, texts):
    raw = {k: text.encode() for k, text in texts.items()}
    times = Counter(text[at:at + 400] for text in raw.values() for at in range(len(text) - 399))
    for row in remove_duplicate_strings(corpus, length=400).collect():
        mine = raw[row.doc_id]
        gone = np.zeros(len(mine), dtype=bool)
        for at in range(len(mine) - 399):
            if times[mine[at:at + 400]] > 1:
                gone[at:at + 400] = True
        spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        kept = bytes(byte for byte, out in zip(mine, gone) if not out)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(mine), int(gone.sum()), spans, kept)


def test_duplicate_strings_of_frequent_anchors(corpus, texts, monkeypatch):
    monkeypatch.setattr(suffix_duplicates, "FREQUENT", 2)
    test_duplicate_strings(corpus, texts)


def test_duplicate_strings_but_the_first(corpus, texts, monkeypatch):
    raw, owner = {k: text.encode() for k, text in texts.items()}, {}
    for k in sorted(raw):
        for at in range(len(raw[k]) - 399):
            owner.setdefault(raw[k][at:at + 400], k)
    for frequent in (suffix_duplicates.FREQUENT, 2):
        monkeypatch.setattr(suffix_duplicates, "FREQUENT", frequent)
        for row in remove_duplicate_strings(corpus, length=400, keep_first=True).collect():
            mine, gone = raw[row.doc_id], set()
            for at in range(len(mine) - 399):
                if owner[mine[at:at + 400]] < row.doc_id:
                    gone.update(range(at, at + 400))
            assert bytes(row.kept) == bytes(byte for at, byte in enumerate(mine) if at not in gone)


def test_passage_amid_different_text_does_not_gather_in_one_task(spark, monkeypatch):
    rng = np.random.default_rng(4)
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    passage = letters(500)
    texts = {k: letters(450) + passage + letters(450) for k in range(300)}
    settle = suffix_duplicates._settle

    def bounded(*args):
        run = settle(*args)

        def checked(table):
            assert table.nbytes < 80_000
            return run(table)
        return checked
    monkeypatch.setattr(suffix_duplicates, "_settle", bounded)
    monkeypatch.setattr(suffix_duplicates, "FREQUENT", 150, raising=False)
    test_duplicate_strings(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4), texts)


def test_boilerplate_stays_in_its_first_document(corpus, texts):
    rows = remove_boilerplate(corpus, min_sites=8).collect()
    holding = [r.doc_id for r in rows if "all rights reserved here" in (r.text or "")]
    assert holding == [min(k for k, text in texts.items() if "all rights" in text)]
    assert len(rows) == len(texts) and rows[0].line == "clash"
    assert all(r.text == texts[r.doc_id] for r in rows if r.text and "all rights" not in texts[r.doc_id])


def test_vector_copies(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    near = [list(map(float, centres[k % 30] + rng.normal(scale=0.05 * (k % 4), size=24))) for k in range(300)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [1.0, 2.0]]
    rows = [(2 * k, x) for k, x in enumerate(near + odd)]
    found = {r.vec_id: r for r in vector_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = np.array(near) / np.linalg.norm(near, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[2 * k].n_links for k in range(300)])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert [found[2 * k].n_links for k in range(300, 307)] == [0, 0, 0, 0, 0, 1, 1]


def test_empty_tables(corpus, spark):
    none = corpus.limit(0)
    for job in (near_copies, remove_repeated_passages, remove_duplicate_strings, remove_boilerplate):
        assert job(none).count() == 0
    assert vector_copies(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_rows_are_hashed_alike_in_any_partitioning(corpus):
    digest = lambda df: sorted(hashlib.sha256(repr(r).encode()).hexdigest() for r in df.collect())
    assert digest(remove_repeated_passages(corpus)) == digest(remove_repeated_passages(corpus.repartition(7)))
