"""A count-min sketch that tells which hashes may occur more than once.

Every task counts its own hashes, up to two, in ``DEPTH`` rows of cells and ships
only the cells it touched.  Merging adds the counts of a segment of cells; what
is left is one bit per cell, set where the count reached two.  Estimates never
fall below true counts, so a hash that is repeated is always reported.

The number of cells follows the size of the texts, up to ``MOST_CELLS``, where the merged
bits take 32 MiB; that bounds the broadcast.  With many more hashes than cells more
single hashes are reported too: later exact steps get more to do, none is lost.

On request the same pass finds the most frequent hashes, from a sample of all occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.worker_memory import frugal

DEPTH = 2
SEGMENT = 2**16
MOST_CELLS = 2**27
CELLS_PER_HASH = 8
# Stands for a segment in rows that carry the bytes of text a task has read.
SIZES = -1
# Rows with sampled hashes stand below that, in so many groups.
SAMPLE_GROUPS = 64
# How often a hash that counts as frequent is sampled, on average; half of that is enough.
SAMPLED = 128
# Hashes that a task gathers before it ships their counts.
FLUSH = 3_000_000


def text_size(df: DataFrame) -> int:
    """Bytes in the column ``text``."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def cells_for(hashes: int) -> int:
    """Cells for about so many hashes: a power of two."""
    return min(MOST_CELLS, max(SEGMENT, 1 << (CELLS_PER_HASH * hashes).bit_length()))


def cells_of(hashes: np.ndarray, row: int, cells: int) -> np.ndarray:
    half = hashes >> np.uint64(32) if row else hashes & np.uint64(0xFFFFFFFF)
    return (half & np.uint64(cells - 1)).astype(np.int64)


def _counts(hasher: Callable, cells: int, frequent: int) -> Callable:
    def sample(hashes: np.ndarray) -> pa.RecordBatch:
        if frequent > SAMPLED:
            hashes = hashes[np.random.default_rng(len(hashes)).random(len(hashes)) < SAMPLED / frequent]
        group = (hashes % np.uint64(SAMPLE_GROUPS)).astype(np.int64)
        filled = np.unique(group)
        return pa.RecordBatch.from_arrays([
            pa.array(SIZES - 1 - filled, pa.int32()),
            pa.array([hashes[group == k].tobytes() for k in filled], pa.binary()),
            pa.array(np.zeros(len(filled)), pa.int64()),
        ], names=["segment", "cells", "hashes"])

    def ship(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate(gathered)
        if frequent:
            yield sample(hashes)
        for row in range(DEPTH):
            at = np.sort(cells_of(hashes, row, cells).astype(np.uint32))
            at = at[np.r_[True, True, at[2:] != at[:-2]][:len(at)]]  # counts stop at two
            segments = np.arange(cells // SEGMENT + 1)
            first = np.searchsorted(at, segments * SEGMENT)
            filled = np.flatnonzero(np.diff(first))
            low = (at & np.uint32(SEGMENT - 1)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([
                pa.array(filled + row * (cells // SEGMENT), pa.int32()),
                pa.array([low[first[k]:first[k + 1]].tobytes() for k in filled], pa.binary()),
                pa.array(np.diff(first)[filled] if row == 0 else np.zeros(len(filled)), pa.int64()),
            ], names=["segment", "cells", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size, text_bytes = [], 0, 0
        for batch in batches:
            text_bytes += batch["text"].nbytes
            for hashes in hasher(batch):
                gathered.append(hashes)
                size += len(hashes)
                if size >= FLUSH:
                    yield from ship(gathered)
                    gathered, size = [], 0
        if size:
            yield from ship(gathered)
        yield pa.RecordBatch.from_arrays([
            pa.array([SIZES], pa.int32()), pa.array([b""], pa.binary()), pa.array([text_bytes], pa.int64()),
        ], names=["segment", "cells", "hashes"])
    return run


def _merge(frequent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        cells, total = b"".join(table["cells"].to_pylist()), sum(table["hashes"].to_pylist())
        if table["segment"][0].as_py() < SIZES:
            hashes, counts = np.unique(np.frombuffer(cells, dtype=np.uint64), return_counts=True)
            often = 2 * counts >= min(frequent, SAMPLED)
            bits, total = hashes[often], int(counts[often].sum()) * max(1, frequent // SAMPLED)
        else:
            at = np.frombuffer(cells, dtype=np.uint16)
            bits = np.packbits(np.bincount(at, minlength=SEGMENT) > 1, bitorder="little")
        return pa.table({"segment": table["segment"].slice(0, 1), "bits": pa.array([bits.tobytes()], pa.binary()),
                         "hashes": pa.array([total], pa.int64())})
    return run


class Repeats:
    """The merged sketch, broadcast to all tasks.

    ``hasher`` yields the hashes of a batch, which has a column ``text``.  ``total`` is the
    number of hashes, ``text_bytes`` the size of the texts.  ``frequent`` holds the hashes that
    occur about as often as the argument of that name says, or more; 0 looks for none.
    ``n_frequent`` estimates how often they occur in all.
    """

    def __init__(self, df: DataFrame, hasher: Callable, cells: int, frequent: int = 0):
        merged = (df.mapInArrow(frugal(_counts(hasher, cells, frequent)), "segment int, cells binary, hashes long")
                  .groupBy("segment").applyInArrow(_merge(frequent), "segment int, bits binary, hashes long"))
        bits, self.total, self.cells = np.zeros((DEPTH * cells // SEGMENT, SEGMENT // 8), np.uint8), 0, cells
        self.text_bytes, self.n_frequent, often = 0, 0, [np.zeros(0, np.uint64)]
        for segment, part, hashes in merged.toLocalIterator():
            if segment == SIZES:
                self.text_bytes = hashes
                continue
            if segment < SIZES:
                often.append(np.frombuffer(part, dtype=np.uint64))
                self.n_frequent += hashes
                continue
            bits[segment] = np.frombuffer(part, dtype=np.uint8)
            self.total += hashes
        self.frequent = np.concatenate(often)
        self.shared = df.sparkSession.sparkContext.broadcast(bits.reshape(DEPTH, -1))

    def __getstate__(self) -> dict:
        return {"shared": self.shared, "cells": self.cells}

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), dtype=bool)
        for row, bits in enumerate(self.shared.value):
            at = cells_of(hashes, row, self.cells)
            out &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
        return out
