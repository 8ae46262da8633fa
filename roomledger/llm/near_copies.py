"""Near-copies of documents: MinHash banding, Bayesian pruning, exact verification.

1. Every text becomes its set of word shingles and a MinHash signature cut into
   bands.  Documents with equal sets form a class, represented by its smallest id.
2. Classes that share a band with another are gathered into candidate groups.
3. Inside a group, signatures are compared a batch of hashes at a time.  A pair is
   dropped once the posterior probability of reaching the wanted similarity
   (uniform prior, binomial matches) falls below ``MISS_PROBABILITY``.
4. Survivors that aren't connected yet are compared on their full shingle sets.

Groups with many shingles are compared in pairs of blocks by separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm import text_hashing as th
from roomledger.llm.blocks import block_pairs
from roomledger.llm.components import components
from roomledger.sources.staging import stage

# 40 bands of 6 hashes: a pair of similarity 0.8 shares no band with probability 5e-6.
BANDS, BAND_HASHES = 40, 6
SIGNATURE = BANDS * BAND_HASHES
# Hashes compared before each pruning decision.
BATCH = 24
MISS_PROBABILITY = 1e-6
# Shingles that one task compares with as many others; 8 bytes each.
BLOCK_SHINGLES = 1_500_000
# Texts shingled together; keeps the signature's work arrays in the processor's cache.
TEXT_SLICE = 300_000

_seeds = np.random.default_rng(20240229)
FACTORS = _seeds.integers(0, 2**32, SIGNATURE, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
OFFSETS = _seeds.integers(0, 2**32, SIGNATURE, dtype=np.uint64).astype(np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of each text, one after another; each text's first).

    A text of fewer words is one shingle of all its words; without words the set is empty.
    The upper 48 bits of a hash tell shingles apart.
    """
    found = th.words(data, offsets, th.LOWER_ASCII)
    counts, texts = found.counts, np.arange(len(offsets) - 1)
    at = th.starts_within_texts(found, length)
    owner = [np.repeat(texts, counts)[at]]
    hashes = [th.sequences(found.hashes, length)[at]]
    for short in range(1, length):
        few = np.flatnonzero(counts == short)
        if len(few):
            owner.append(few)
            hashes.append(th.sequences(found.hashes, short)[found.text_first[few]])
    owner, hashes = np.concatenate(owner), np.concatenate(hashes)
    keys = (owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys << np.uint64(16), np.searchsorted(keys >> np.uint64(48), np.arange(len(offsets)))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each non-empty set."""
    filled = first[:-1][np.diff(first) > 0]
    values = (th.mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(filled), SIGNATURE), dtype=np.uint32)
    for k in range(SIGNATURE if len(filled) else 0):
        out[:, k] = np.minimum.reduceat(values * FACTORS[k] + OFFSETS[k], filled)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), BANDS)).copy()
    parts = signature.reshape(-1, BANDS, BAND_HASHES)
    for k in range(BAND_HASHES):
        keys = th.mix(keys * th.BASE + parts[:, :, k])
    return keys.view(np.int64)


def _sketch(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in th.slices(batch["text"], TEXT_SLICE):
                shingles, first = shingle_sets(data, offsets, length)
                sizes = np.diff(first)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(th.mix(shingles + np.uint64(1)))])
                keys = band_keys(signatures(shingles, first))
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(sizes)), pa.array(sizes, pa.int64()),
                    pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel(), pa.int64())),
                ], names=["doc_id", "n_shingles", "set_hash", "bands"])
    return run


def least_matches(similarity: float) -> list[int]:
    """For each number of compared batches, the fewest equal hashes that keep a pair."""
    out = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        below, k = 0.0, 0
        while True:
            below += comb(n + 1, k) * similarity**k * (1 - similarity) ** (n + 1 - k)
            if below >= MISS_PROBABILITY:
                break
            k += 1
        out.append(k)
    return out


def surviving_pairs(signature: np.ndarray, side: np.ndarray, similarity: float) -> Iterator[np.ndarray]:
    """Blocks of (a, b) row pairs, a < b, that the sequential test doesn't drop.

    ``side`` is 0 throughout, or 0 and 1 where only pairs across the two are wanted.
    """
    least, n, across = least_matches(similarity), len(signature), bool(side.any())
    turned = np.ascontiguousarray(signature.T)
    step = max(1, 2_000_000 // max(1, n))
    for low in range(0, n, step):
        high = min(n, low + step)
        equal = np.zeros((high - low, n - low), dtype=np.uint8)
        for k in range(BATCH):
            equal += turned[k, low:high, None] == turned[k, None, low:]
        a, b = np.nonzero(equal >= least[0])
        matches, a, b = equal[a, b].astype(np.int64), a + low, b + low
        keep = (a < b) & ((side[a] != side[b]) | (not across))
        a, b, matches = a[keep], b[keep], matches[keep]
        for k, enough in enumerate(least[1:], 1):
            part = slice(k * BATCH, (k + 1) * BATCH)
            for at in range(0, len(a), 500_000):
                some = slice(at, at + 500_000)
                matches[some] += (signature[a[some], part] == signature[b[some], part]).sum(axis=1)
            keep = matches >= enough
            a, b, matches = a[keep], b[keep], matches[keep]
        yield np.stack([a, b], axis=1)[np.argsort(-matches, kind="stable")]


def _verify(length: int, similarity: float) -> Callable:
    percent = round(similarity * 100)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
        sets: list[np.ndarray] = []
        signed = []
        for _, data, offsets in th.slices(table["text"].chunk(0), TEXT_SLICE):
            shingles, first = shingle_sets(data, offsets, length)
            sets += [shingles[x:y] for x, y in zip(first[:-1], first[1:])]
            signed.append(signatures(shingles, first))
        root, links = list(range(len(ids))), []

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for pairs in surviving_pairs(np.concatenate(signed), side, similarity):
            for a, b in pairs.tolist():
                if (x := top(a)) == (y := top(b)):
                    continue
                small, large = sorted((sets[a], sets[b]), key=len)
                if 100 * len(small) < percent * len(large):
                    continue
                at = np.searchsorted(large, small)
                common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                if 100 * common >= percent * (len(small) + len(large) - common):
                    root[max(x, y)] = min(x, y)
                    links.append((a, b))
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"u": pa.array(ids[a], pa.int64()), "v": pa.array(ids[b], pa.int64())})
    return run


def near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text, ...).

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles, with A-Z in lower case, is at least ``similarity`` (in whole percent).
    ``component_id`` is the smallest doc_id reachable over links; ``kept`` marks it.
    Null and empty texts have no shingles and no links.  Rows without doc_id are left
    out, repeated rows are repeated, an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = stage(texts.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, set_hash long, bands array<long>"), "shingles")
    classes = stage(sketches.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")), "classes")

    banded = classes.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"))
    candidates = (banded.join(shared.where("low < high").select("band", "low"), "band")
                  .where("first_id > low").select("first_id", "low").distinct())
    grouped = components(candidates)

    members = grouped.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).alias("blocks"))
    # Written first, so that Spark knows its size: where it's small, no text is moved but those to compare.
    placed = stage(members.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component",
        F.explode(block_pairs("node", "blocks")).alias("task")), "tasks")
    links = (texts.join(placed, "doc_id").select("doc_id", "text", "component", "task.*")
             .dropDuplicates(["doc_id", "low", "high"])
             .groupBy("component", "low", "high").applyInArrow(_verify(words, similarity), "u long, v long"))
    joined = components(links).withColumnRenamed("node", "first_id")

    named = classes.join(joined, "first_id", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_hash")
            .join(named, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))
