"""Subwords, packing, licences, fingerprints and the quality network."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomledger.llm import license_scan, packing, quality_model, queries, spot_signatures
from roomledger.llm.license_scan import scan_licenses
from roomledger.llm.subwords import encode_and_decode


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_subwords_equal_the_library(spark, texts):
    # Made-up strings that mix white space, special tokens, accents and contractions.
    odd = ["<|endoftext|>a <|startoftext|>", "it's we'll 'S", "a b c", "ΑΣ Σ", "é İ", "12 ½ Ⅷ", "\x1c\x85", "\n\n a"]
    rows = list(enumerate([*texts.values(), *odd]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(path(name))
        for row in encode_and_decode(docs, path(name)).collect():
            ids = library.encode(rows[row.doc_id][1], add_special_tokens=False).ids
            assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(corpus, texts):
    library, docs, windows = Tokenizer.from_file(path("byte_bpe_50k.json")), defaultdict(dict), defaultdict(dict)
    for row in packing.pack(corpus, path("byte_bpe_50k.json"), capacity=256).collect():
        docs[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4").tolist()
        windows[row.sequence_id][row.offset] = row.length
    for doc, parts in docs.items():
        tokens = [x for start in sorted(parts) for x in parts[start]]
        assert tokens == library.encode(texts[doc], add_special_tokens=False).ids + [0]
    for parts in windows.values():
        ends = np.cumsum([parts[x] for x in sorted(parts)])
        assert sorted(parts) == [0, *ends[:-1]] and ends[-1] <= 256
    assert set(docs) == set(texts)


def test_differencing_is_near_equal():
    sizes = np.random.default_rng(1).integers(1, 250, 300).tolist()
    loads = [sum(sizes[k] for k in some) for some in packing.difference(sizes, 30)]
    assert sum(loads) == sum(sizes) and max(loads) - min(loads) <= 5


def test_licences(spark):
    rows = [(1, "Under the Apache License, Version 2.0. apache license"), (2, "MIT-License x CC\nBY"), (3, None),
            (4, "licensed under the GNU General Public License, version 3"), (5, "an apache with a license")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (2, 2, 7)
    assert found[1].labels == "apache,apache-2.0" and found[2].base_labels == "cc-by,mit"
    assert (found[3].n_words, found[3].labels, found[5].n_base) == (0, "", 0)
    assert found[4].labels == "gpl,gpl-3.0" and 0.9 < found[4].score <= 1


def test_licence_places_equal_a_plain_search(spark):
    # Made-up texts of licence words in any order, notices with other words between, and odd rows.
    rng = np.random.default_rng(4)
    vocabulary = "gnu general public license apache cc by mit version 2 0 3 the of GNU License é".split()
    made = [" ".join(rng.choice(vocabulary, int(rng.integers(1, 60)))) for _ in range(80)]
    made += [text.replace(" ", ", ") for _, text, _ in license_scan.NOTICES] + [None, "", "license", "...", made[0]]
    rows = list(enumerate(made))
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([*rows, (None, "mit license")],
                                                                      "doc_id long, text string")).collect()}
    assert len(found) == len(made)

    def places(words, phrase):
        return [k for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
    for doc, text in rows:
        words = re.findall(license_scan.WORD, (text or "").translate(str.maketrans(license_scan.UPPER, license_scan.LOWER)))
        base = [(at, label) for label, _, key in license_scan.NAMES for at in places(words, key.split())]
        labels = {label for label, _, key in license_scan.NAMES + license_scan.NOTICES if places(words, key.split())}
        starts, row = [at for at, _ in base], found[doc]
        assert (row.n_words, row.n_base) == (len(words), len(base))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in base}))
        assert row.labels == ",".join(sorted(labels)) and (0 < row.score <= 1) == bool(labels)
    for k, (label, _, _) in enumerate(license_scan.NOTICES, 80):
        assert label in found[k].labels.split(",") and found[k].score > 0.999
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_and_next_documents(corpus, texts):
    signed = spot_signatures.with_next(spot_signatures.fingerprints(
        spot_signatures.lined_up(corpus.select("doc_id", "text")))).collect()
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    assert len(signed) == len(texts) and all(r.next.doc_id == after[r.doc_id] for r in signed)
    prints = defaultdict(set)
    for row in signed:
        prints[row.text or ""].add(row.fingerprint)
    assert all(len(some) == 1 for some in prints.values())


def written(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    return {r.doc_id: r for r in queries.fingerprints_after_edit(spark, str(tmp_path)).collect()}


def test_texts_with_few_spots_are_compared_by_words(spark, tmp_path):
    more = "the red fox saw a blue bird and the green frog met an old wolf"
    fewer = "the red fox saw a blue bird and the green frog met old wolf"
    found = written(spark, tmp_path, [(2, more), (1, fewer)])
    a, b = set(more.split()), set(fewer.split())
    assert found[2].near_next == found[1].near_next == len(a & b) / len(a | b)
    edited = set((more[:len(more) - len(more) // 2] + fewer[:len(more) // 2]).split())
    assert found[2].near_edited == len(a & edited) / len(a | edited)


def test_fingerprints_after_edit_follow_from_fingerprints(spark, tmp_path, texts, monkeypatch):
    monkeypatch.setattr(spot_signatures, "DOCS_IN_RANGE", 3)
    # One id far from the others, made up to show that ranges follow the documents.
    texts = {2**60 if k == 1 else k: text for k, text in texts.items()}
    found, order = written(spark, tmp_path, list(texts.items())), sorted(texts, reverse=True)
    prints = {}

    def parts(fingerprint):
        _, *both = fingerprint.split(":")
        return [{int(some[k:k + 16], 16) for k in range(0, len(some), 16)} for some in both]

    def alike(one, other):
        (a, a_words), (b, b_words) = parts(one), parts(other)
        if min(len(a), len(b)) >= spot_signatures.LEAST_SPOTS:
            return len(a & b) / len(a | b)
        signed = sorted(a_words | b_words, key=lambda x: x - (x >> 63 << 64))[:spot_signatures.WORDS]
        return len({*signed} & a_words & b_words) / len(signed)

    for doc, after in zip(order, order[1:] + order[:1]):
        text, row = texts[doc] or "", found[doc]
        half = len(text) // 2
        edited = text[:len(text) - half] + (texts[after] or "")[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert abs(row.near_edited - alike(row.fingerprint, row.edited_fingerprint)) < 1e-12
        assert abs(row.near_next - alike(row.fingerprint, found[after].fingerprint)) < 1e-12
    assert len(found) == len(texts)


def test_no_documents_have_no_fingerprints(spark, tmp_path):
    assert written(spark, tmp_path, []) == {}


def test_similar_signature_sets(spark):
    rng = np.random.default_rng(8)
    sets = [sorted(set(rng.integers(0, 10**6, size).tolist())) for size in rng.integers(1, 40, 60)]
    for some in sets[:40]:  # made-up relatives: some signatures dropped, others added, and one that all share
        sets.append(sorted({*some[int(rng.integers(0, 4)):], *rng.integers(0, 10**6, int(rng.integers(0, 4))).tolist()}))
    sets = [sorted({*some, 7}) for some in sets] + [[1, 2, 3, 4], [1, 2, 3, 4, 5], [1, 2, 3, 4], []]
    rows = list(enumerate(sets)) + [(None, [7])]
    found, pairs = spot_signatures.similar_sets(spark.createDataFrame(rows, "doc_id long, signatures array<long>"), 0.8)
    ids = {tuple(r.signatures): r.set_id for r in found.collect()}
    assert ids == {tuple(some): min(k for k, x in enumerate(sets) if x == some) for some in sets}
    expected = {(a, b) for x, a in ids.items() for y, b in ids.items()
                if a < b and 10 * len({*x} & {*y}) >= 8 * len({*x} | {*y}) > 0}
    assert len(expected) > 10 and sorted((r.a, r.b) for r in pairs.collect()) == sorted(expected)


def test_quality_network_on_held_out_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{x}.parquet") for x in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.train(docs, labels.where(~held_out))
    rows = quality_model.score(docs, model).join(labels.where(held_out), "doc_id").collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in rows)
    assert len(rows) > 50 and right >= 0.95 * len(rows)


def test_quality_is_that_of_the_text_alone(spark, corpus, texts):
    docs = [(text or "").encode() for text in texts.values()]
    model = quality_model.fit(docs[:12], np.arange(12) % 2, rounds=2)
    phrase = "Read the full terms here."  # repeated rows, made up for the test
    odd = [*texts.values(), phrase, phrase, phrase, "x" * 127, "yyyyyy", "x" * 128, "yyyyyy", None]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    for parts in (1, 5):
        for row in quality_model.score(rows.repartition(parts), model).collect():
            data = np.frombuffer((odd[row.doc_id] or "").encode(), np.uint8)
            alone = 1 / (1 + np.exp(-model.logits(*quality_model.symbols(data, np.array([0, len(data)])))[0]))
            assert abs(row.score - alone) < 1e-5
    assert quality_model.score(rows.limit(0), model).count() == 0
