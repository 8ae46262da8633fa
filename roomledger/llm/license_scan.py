"""Finding licence texts and notices by their rarest words.

Every template has an anchor: of the words in its key phrase, the one that the fewest
documents hold (highest inverse document frequency).  Where a text holds an anchor, the
index says which templates may begin how far before it.  At such a place the key phrase
has to stand in full, and the template's other words count where they stand at their
places.  Each text is judged in its own row, so nothing is shuffled but word counts.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label, template, and the phrase in it that must be present.
NAMES = [
    ("gpl", "gnu general public license", "gnu general public license"),
    ("apache", "apache license", "apache license"),
    ("cc-by", "cc by", "cc by"),
    ("mit", "mit license", "mit license"),
]
# Wordings of the licences and of the notices that they ask for.
NOTICES = [
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either "
     "version 3 of the license", "general public license as published by the free software foundation either version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either "
     "version 2 of the license", "gnu general public license as published by the free software foundation either version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc0-1.0", "cc0 1 0 universal", "cc0 1 0"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("epl-2.0", "under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("isc-text", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
     "hereby granted", "permission to use copy modify and or distribute this software"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software released into the public domain"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters and digits of ASCII and everything beyond it make up words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
INDEX = ("array<struct<label: string, is_name: boolean, words: array<string>, weights: array<double>, total: double, "
         "key: array<string>, key_at: int, anchor: string, anchor_at: int>>")

FOUND = "array<struct<label: string, is_name: boolean, start: long, share: double>>"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def rarities(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of those words of ``vocabulary`` that any document holds."""
    # The empty word stands for the document itself.
    held = F.array_append(F.array_intersect(words_of(F.col("text")), F.lit(vocabulary)), "")
    counts = {row.word: row["count"] for row in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    total = counts.pop("", 0)
    return {word: log((2 * total + 2) / (2 * n + 1)) for word, n in counts.items()}


def index(names: list[tuple], notices: list[tuple], rarity: dict[str, float]) -> list[dict]:
    """The templates that can occur, each with its anchor.  Words that no document holds weigh most."""
    out, most = [], max(rarity.values(), default=0.0)
    for number, (label, text, phrase) in enumerate(names + notices):
        words, key = text.split(), phrase.split()
        if not all(word in rarity for word in key):
            continue
        key_at = next(k for k in range(len(words)) if words[k:k + len(key)] == key)
        anchor = max(range(len(key)), key=lambda k: rarity[key[k]])
        weights = [rarity.get(word, most) for word in words]
        out.append({"label": label, "is_name": number < len(names), "words": words, "weights": weights,
                    "total": sum(weights), "key": key, "key_at": key_at, "anchor": key[anchor],
                    "anchor_at": key_at + anchor})
    return out


def found_in(words: Column, templates: Column, anchors: Column) -> Column:
    """(label, is_name, start, share of the template found) wherever a template's key phrase stands in ``words``."""
    def judged(hit: Column, template: Column) -> Column:
        start = hit["at"] - template["anchor_at"]
        key = F.transform(template["key"], lambda word, k: F.get(words, start + template["key_at"] + k).eqNullSafe(word))
        there = F.transform(template["words"], lambda word, k: F.when(
            F.get(words, start + k) == word, F.get(template["weights"], k)).otherwise(0.0))
        share = F.aggregate(there, F.lit(0.0), lambda a, b: a + b) / template["total"]
        return F.when(F.forall(key, lambda same: same), F.struct(
            template["label"].alias("label"), template["is_name"].alias("is_name"), start.cast("long").alias("start"),
            F.least(share, F.lit(1.0)).alias("share")))

    places = F.transform(words, lambda word, k: F.when(F.array_contains(anchors, word), F.struct(
        word.alias("word"), k.alias("at"))))
    return F.flatten(F.transform(F.array_compact(places), lambda hit: F.array_compact(F.transform(
        F.filter(templates, lambda template: template["anchor"] == hit["word"]), lambda template: judged(hit, template)))))


def scan_licenses(docs: DataFrame, names: list[tuple] | None = None, notices: list[tuple] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...) with the licences found in the whole text.

    ``names`` are phrases that count wherever their words follow one another, ``notices`` are
    longer templates that need their key phrase; both are lists of (label, template, key phrase)
    in lower case.  Columns: doc_id, n_words, n_base (places of names), first_word and last_word
    (their smallest and largest start, or null), base_labels, labels (both kinds; distinct, sorted,
    comma-joined) and score (the largest share of a template found, weighted by rarity).
    A-Z count as a-z.  Null and empty texts have no words.  Rows without doc_id are left out,
    repeated rows are repeated, and an empty table gives no rows.
    """
    names, notices = NAMES if names is None else names, NOTICES if notices is None else notices
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    vocabulary = sorted({word for _, text, _ in names + notices for word in text.split()})
    known = index(names, notices, rarities(texts, vocabulary))
    templates, anchors = F.from_json(F.lit(json.dumps(known)), INDEX), sorted({t["anchor"] for t in known})
    anchors = F.lit(anchors).cast("array<string>")
    scanned = texts.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", anchors), found_in(F.col("words"), templates, anchors)).alias("found"))
    both = scanned.select("doc_id", "n_words", F.coalesce("found", F.from_json(F.lit("[]"), FOUND)).alias("found"))

    def labels(found: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return both.select("*", F.filter("found", lambda x: x["is_name"]).alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.start")).alias("first_word"), F.array_max(F.col("base.start")).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.col("found.share")), F.lit(0.0)).alias("score"))
