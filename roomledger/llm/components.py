"""Connected components of a link table, without gathering links anywhere.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") turn any set of links into stars around
each component's smallest node.  Every step is a grouped minimum, which Spark
combines before its shuffle, and an equi-join, whose hot keys Spark splits.
Each task first replaces the links it holds by a spanning forest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.sources.staging import stage


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its component) for the nodes of links a-b that aren't smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        for side in (x, y):
            np.minimum.at(root, before[side], low)
        while (jump := root[root]).tobytes() != root.tobytes():
            root = jump
        if np.array_equal(root, before):
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        u, v = forest(batch["u"].to_numpy(), batch["v"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    joined = links.join(low, "u")
    return (joined.select("u", F.col("low").alias("v"))
            .union(joined.where("v > low").select("v", "low")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node with a link.

    ``links`` holds two bigint columns; direction, repeats, self-links and nulls
    don't matter.  No links give no rows.
    """
    u, v = links.columns
    tidy = (links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
            .where(F.col("u") > F.col("v")))
    now = stage(tidy.mapInArrow(_local_forests, "u long, v long").distinct(), "links")
    seen = _state(now)
    while seen[0]:
        now = stage(_small_star(_large_star(now)), "links")
        state = _state(now)
        if state == seen:
            break
        seen = state
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())
