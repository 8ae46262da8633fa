"""Document fingerprints from spot signatures.

Common words mark the spots: each run of them, with the chain of content words that
follows it, is a signature.  Navigation, lists and markup hold few common words, so
fingerprints follow the prose.  Two fingerprints are compared by the Jaccard similarity
of their signatures, unless their lengths alone already bound it below a least value.
A fingerprint also holds the smallest hashes of the text's words.  They are a fair sample of
its distinct words, and stand in for the signatures where one of two texts has few spots.
A search for all similar sets first partitions them by length, so that only sets of the
same or the next partition can be similar, and then by their rarest signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.staging import stage

# Common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be by for from has he in is it of on or that the this to was were which with
als an auf aus bei das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von zu
au avec ce dans de des du elle en est et il la le les ne pas pour que qui se sur un une
al con de del el en es la las lo los no para por que se su un una y
""".split()
# Texts with fewer different signatures are compared by words.
LEAST_SPOTS = 4
# Smallest word hashes in a fingerprint; two texts with as many different words in all are compared exactly.
WORDS = 64
# Documents that are lined up together, and the square root of the most such ranges, which bounds a broadcast.
DOCS_IN_RANGE, RANGES = 250, 128


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def plain_words(text: Column) -> Column:
    """The lower-case words of a text, with a space before and after each."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def hashed(parts: Column) -> Column:
    return F.sort_array(F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part))))


def word_sample(text: Column, plain: Column) -> Column:
    """The smallest hashes of the words of a text, sorted; a text without words is its own."""
    words = F.array_remove(F.array_distinct(F.split(plain, " ")), "")
    return F.slice(once(words, lambda words: hashed(F.when(F.size(words) > 0, words).otherwise(F.array(text)))), 1, WORDS)


def described(text: Column) -> Column:
    """(signatures, words): the sorted distinct signatures of a text, and its smallest word hashes."""
    common = "|".join(sorted(set(COMMON_WORDS)))

    def describe(plain: Column) -> Column:
        marked = F.regexp_replace(plain, f"(?: (?:{common})(?= ))++", " #")
        spots = F.regexp_extract_all(marked, F.lit(r"#(?= ([^ ]+ (?:# )?[^ ]+) )"), F.lit(1))
        return F.struct(hashed(spots).alias("signatures"), word_sample(text, plain).alias("words"))
    return once(plain_words(text), describe)


def fingerprint(signed: Column) -> Column:
    """A described text as text: the number of signatures, then signatures and words as 64 bits each in hexadecimal."""
    def digits(hashes: Column) -> Column:
        return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    return F.concat_ws(":", F.size(signed["signatures"]).cast("string"), digits(signed["signatures"]),
                       digits(signed["words"]))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths bound it below ``least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(shorter < least * longer, F.lit(0.0)).otherwise(common / (shorter + longer - common))


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints (signatures, words): by words if either has few signatures."""
    def by_words(union: Column) -> Column:
        return F.size(F.array_intersect(F.array_intersect(union, a["words"]), b["words"])) / F.size(union)
    few = F.least(F.size(a["signatures"]), F.size(b["signatures"])) < LEAST_SPOTS
    sample = F.slice(F.sort_array(F.array_union(a["words"], b["words"])), 1, WORDS)
    return F.when(few, once(sample, by_words)).otherwise(likeness(a["signatures"], b["signatures"]))


def doc_ranges(docs: DataFrame) -> Column:
    """The number of a document's range; ranges of doc_id hold about as many documents each."""
    steps = min(RANGES * RANGES, docs.count() // DOCS_IN_RANGE + 2)
    bounds = docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile(
        "id", [k / steps for k in range(1, steps)], 0.5 / steps)
    bounds = sorted({int(x) for x in bounds})
    # Bounds in groups, so that a document is held against the first of each group and those of one.
    groups = [bounds[k:k + RANGES] for k in range(0, len(bounds), RANGES)] or [[0]]

    def numbers(some: list[int]) -> str:
        return f"array({','.join(f'{x}BD' for x in some)})"
    group = f"greatest(size(filter({numbers([some[0] for some in groups])}, x -> x <= doc_id)), 1)"
    within = f"size(filter(element_at(array({','.join(map(numbers, groups))}), {group}), x -> x <= doc_id))"
    return F.expr(f"{group} * {RANGES + 1} + {within}")


def lined_up(docs: DataFrame) -> DataFrame:
    """``docs`` partitioned by ranges of doc_id, with what :func:`with_next` needs: ``range`` and ``visits``.

    The first document of each range, by descending doc_id, also visits the range before it.
    """
    ranged = docs.withColumn("range", doc_ranges(docs))
    firsts = ranged.groupBy("range").agg(F.max("doc_id").alias("first_id"))  # at most as many rows as ranges
    before = F.lag("range").over(Window.orderBy(F.desc("range")))
    last = F.min("range").over(Window.partitionBy())
    sent = F.broadcast(firsts.select("first_id", F.coalesce(before, last).alias("sent_to")))
    return ranged.join(sent, ranged.doc_id == sent.first_id, "left").select(*docs.columns, F.inline(F.expr("""
        filter(array(named_struct('visits', false, 'range', range), named_struct('visits', true, 'range', sent_to)),
               place -> place.range IS NOT NULL)"""))).repartition("range")


def with_next(lined: DataFrame) -> DataFrame:
    """Documents lined up by :func:`lined_up`, with ``next``: the row of the next one by descending doc_id.

    The first document follows the last.  Columns added since they were lined up aren't shuffled.
    """
    columns = [c for c in lined.columns if c not in ("range", "visits")]
    order = Window.partitionBy("range").orderBy("visits", F.desc("doc_id"))
    return lined.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT visits").select(*columns, "next")


def fingerprints(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with ``signatures``, ``words`` and ``fingerprint`` of the text in ``column``.

    A null text is empty, repeated rows have equal fingerprints, and no rows give none.
    """
    signed = docs.select("*", described(F.coalesce(column, F.lit(""))).alias("described"))
    return signed.select(*docs.columns, "described.*", fingerprint(F.col("described")).alias("fingerprint"))


def length_partition(size: Column, least: float) -> Column:
    """Partition of a set by its length; sets two partitions apart are less alike than ``least``."""
    return F.floor(F.log(size) / -math.log(least) + 1e-9)


def similar_sets(signed: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All pairs of signature sets with a likeness of ``least`` (above 0, below 1) or more.

    ``signed`` holds doc_id and signatures, as from :func:`fingerprints`.  Returns the sets
    (set_id, signatures, copies), where set_id is the smallest doc_id of the ``copies``
    documents with equal signatures, and the pairs (a, b, likeness) of different sets, a < b.
    Documents without doc_id take no part; no rows give none.

    Two sets that are alike share one of their first signatures if all are sorted alike.
    Sorted by how many sets hold them, these are the rarest, so common phrases pair nothing.
    """
    sets = stage(signed.where("doc_id IS NOT NULL").groupBy("signatures").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")).select("set_id", "signatures", "copies"), "sets")
    held = sets.select("set_id", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    ranked = held.join(held.groupBy("signature").agg(F.count("*").alias("holders")), "signature").withColumn(
        "place", F.row_number().over(Window.partitionBy("set_id").orderBy("holders", "signature")))
    # The small term keeps a product such as 0.8 * 5 from being rounded up past its whole value.
    rare = ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).select(
        "set_id", "size", "signature", length_partition(F.col("size"), least).alias("partition"))
    shorter = rare.select(F.col("set_id").alias("x"), F.col("size").alias("x_size"), "signature",
                          F.col("partition").alias("home"),
                          F.explode(F.array("partition", F.col("partition") + 1)).alias("partition"))
    near = shorter.join(rare, ["signature", "partition"]).where(
        (F.col("x_size") >= F.col("size") * least - 1e-9) & (F.col("size") >= F.col("x_size") * least - 1e-9)
        & ((F.col("home") < F.col("partition")) | (F.col("x") < F.col("set_id"))))
    pairs = near.select(F.least("x", "set_id").alias("a"), F.greatest("x", "set_id").alias("b")).distinct()
    first = sets.select(F.col("set_id").alias("a"), F.col("signatures").alias("of_a"))
    second = sets.select(F.col("set_id").alias("b"), F.col("signatures").alias("of_b"))
    compared = pairs.join(first, "a").join(second, "b").select(
        "a", "b", likeness(F.col("of_a"), F.col("of_b"), least).alias("likeness"))
    return sets, compared.where(F.col("likeness") >= least)
