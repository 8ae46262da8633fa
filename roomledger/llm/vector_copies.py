"""Near-copies among embeddings, found through a pivot-permutation index.

Every vector is described by its nearest reference points ("pivots"), in order.  An
inverted list per pivot holds the vectors that name it.  Vectors of a list that share
enough pivots are candidates, and their cosine is then computed in double precision.
A pair that meets in several lists counts in that of its smallest shared pivot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.blocks import block_pairs
from roomledger.llm.components import components, forest
from roomledger.sources.staging import stage

# Pivots named by each vector, and how many of them a candidate pair has to share.
NAMED, SHARED = 10, 2
# The number of pivots is this many times the square root of the number of vectors.
PIVOTS = 4
# Vectors that one task compares with as many others.
BLOCK = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def by_size(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each number of components."""
    sizes = column.value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        some = column.take(pa.array(rows))
        yield rows, some.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)


def spread_out(points: np.ndarray, similarity: float) -> np.ndarray:
    """The points without those that an earlier one is as near to as ``similarity``.

    Else a large group of copies would fill its members' lists with one another at random.
    """
    keep = np.ones(len(points), dtype=bool)
    for low in range(0, len(points), 1000):
        near = points[low:low + 1000] @ points[:low + 1000].T >= similarity
        keep[low:low + 1000] = ~np.tril(near, low - 1).any(axis=1)
    return points[keep]


def _name_pivots(pivots: dict[int, np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named: list = [None] * len(batch)
            for rows, vectors in by_size(batch["embedding"]):
                points = pivots.get(vectors.shape[1])
                for low in range(0, len(rows), 1000):
                    some = rows[low:low + 1000]
                    if points is None:  # no pivot has as many components: one list for all
                        nearest = np.zeros((len(some), 1), dtype=np.int64)
                    else:
                        near = unit(vectors[low:low + 1000]) @ points.T
                        count = min(NAMED, len(points))
                        nearest = np.argpartition(-near, count - 1, axis=1)[:, :count]
                        nearest = np.take_along_axis(
                            nearest, np.argsort(-np.take_along_axis(near, nearest, axis=1), axis=1), axis=1)
                    for k, pivot in zip(some, nearest.tolist()):
                        named[k] = pivot
            yield pa.RecordBatch.from_arrays(
                [batch["first_id"], batch["copies"], batch["embedding"], pa.array(named, pa.list_(pa.int32()))],
                names=["first_id", "copies", "embedding", "pivots"])
    return run


def _compare(similarity: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, side = (table[x].to_numpy() for x in ("first_id", "copies", "side"))
        vectors = unit(next(by_size(table["embedding"].chunk(0)))[1])
        pivots = np.sort(next(by_size(table["pivots"].chunk(0)))[1].astype(np.int64), axis=1)
        here, need = table["pivot"][0].as_py(), min(SHARED, pivots.shape[1])  # fewer pivots than that: all
        marks = np.bitwise_or.reduce(np.uint64(1) << (pivots.astype(np.uint64) % np.uint64(64)), axis=1)
        links, pairs = np.zeros(len(ids), dtype=np.int64), []
        step = max(1, 4_000_000 // len(ids))
        for low in range(0, len(ids), step):
            a, b = np.nonzero(marks[low:low + step, None] & marks[None, low:])  # no mark in common: no pivot either
            a, b = a + low, b + low
            keep = (a < b) & ((side[a] != side[b]) | (not side.any()))
            a, b = a[keep], b[keep]
            for at in range(0, len(a), 200_000):
                x, y = a[at:at + 200_000], b[at:at + 200_000]
                same = pivots[x][:, :, None] == pivots[y][:, None, :]
                shared = same.any(axis=2)
                first = pivots[x][np.arange(len(x)), shared.argmax(axis=1)]
                keep = (shared.sum(axis=1) >= need) & (first == here)
                x, y = x[keep], y[keep]
                near = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= similarity
                x, y = x[near], y[near]
                links += (np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))).astype(np.int64)
                pairs.append(forest(x, y))
        u, v = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
        u, v = forest(u, v)
        some = np.flatnonzero(links)
        return pa.table({
            "u": pa.array(np.concatenate([ids[some], ids[u]]), pa.int64()),
            "v": pa.array(np.concatenate([ids[some], ids[v]]), pa.int64()),
            "links": pa.array(np.concatenate([links[some], np.zeros(len(u), np.int64)]), pa.int64())})
    return run


def vector_copies(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, ...).

    Pairs are linked if their cosine is at least ``similarity``.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest vec_id reachable over links, and
    ``kept`` marks it.  Null, empty and zero vectors, those with null or non-finite components,
    and vectors of different length have no links.  Rows without vec_id are left out.

    The index is fitted to a sample: the vectors with the smallest hashes of vec_id, ``PIVOTS``
    times the square root of their number, without near-copies.  All vectors are indexed.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL")
    usable = rows.where("""size(embedding) > 0 AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))""")
    classes = stage(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
                    "vectors")
    count = PIVOTS * (isqrt(classes.count()) + 1)
    sample: dict[int, list] = {}
    for row in classes.orderBy(F.xxhash64("first_id"), "first_id").select("embedding").limit(count).collect():
        sample.setdefault(len(row[0]), []).append(row[0])
    pivots = {size: spread_out(unit(np.array(some)), similarity) for size, some in sample.items()}

    named = stage(classes.mapInArrow(_name_pivots(pivots),
                                     "first_id long, copies long, embedding array<double>, pivots array<int>"), "pivots")
    size = F.size("embedding").alias("size")
    blocks = (named.select(size, F.explode("pivots").alias("pivot")).groupBy("size", "pivot")
              .agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks")))
    listed = (named.select("*", size, F.explode("pivots").alias("pivot")).join(blocks, ["size", "pivot"])
              .withColumn("task", F.explode(block_pairs("first_id", "blocks")))
              .select("first_id", "copies", "embedding", "pivots", "size", "pivot", "task.*"))
    found = stage(listed.groupBy("size", "pivot", "low", "high").applyInArrow(
        _compare(similarity), "u long, v long, links long"), "vector-links")

    joined = components(found.where("u <> v").select("u", "v"))
    linked = found.groupBy(F.col("u").alias("first_id")).agg(F.sum("links").alias("links"))
    named_classes = (classes.join(linked, "first_id", "left")
                     .join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
                     .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(named_classes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id = component_id")))
