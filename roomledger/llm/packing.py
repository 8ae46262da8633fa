"""Packing of token sequences into windows of equal capacity.

Whole windows are cut off each document.  What remains is cut into pieces, and the
Karmarkar-Karp method spreads the pieces of many documents over a set of windows: two
partial partitions with the largest imbalances are merged with their differences
opposed, until one near-equal partition is left.  If a window exceeds the capacity,
one more window is tried.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roomledger.llm.subwords import subwords
from roomledger.llm.worker_memory import frugal

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
# Windows that are filled together, and the tokens they may lack in all.
GROUP, SLACK = 64, 512
END = 0


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Piece numbers of each window, by multiway largest differencing."""
    heap = [(-size, k, [(size, [k])] + [(0, [])] * (windows - 1)) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # a runs from full to empty, b the other way round
        joined = sorted(((x + y, some + more if more else some) for (x, some), (y, more) in zip(a, reversed(b))),
                        key=lambda part: -part[0])
        least = joined[-1][0]
        joined = [(size - least, some) for size, some in joined]
        heapq.heappush(heap, (-joined[0][0], made, joined))
        made += 1
    return [some for _, some in heap[0][2]] if heap else []


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``, as few as the method finds."""
    windows = -(-sum(sizes) // capacity)
    while True:
        out = difference(sizes, windows)
        if all(sum(sizes[k] for k in some) <= capacity for some in out):
            return [some for some in out if some]
        windows += 1


def _pack(path: str, capacity: int) -> Callable:
    piece = max(1, capacity // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, sequence = subwords(path), TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        rest: list[tuple] = []

        def spread() -> None:
            nonlocal sequence
            for some in fill([x[2] for x in rest], capacity):
                offset = 0
                for k in sorted(some):
                    rows.append((*rest[k], sequence, offset))
                    offset += rest[k][2]
                sequence += 1
            rest.clear()

        def ready() -> pa.RecordBatch:
            kinds = [pa.binary() if k == 3 else pa.int64() for k in range(7)]
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            batch = pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
            rows.clear()
            return batch

        held = 0  # tokens in rest
        for batch in batches:
            docs = batch["doc_id"].to_pylist()
            for row, ids, first in codec.encode(batch["text"]):
                for doc, a, b in zip(docs[row:], first[:-1].tolist(), first[1:].tolist()):
                    tokens = np.append(ids[a:b], END).astype("<u4").tobytes()
                    n = b - a + 1
                    whole = n - n % capacity
                    for start in range(0, whole, capacity):
                        rows.append((doc, start, capacity, tokens[4 * start:4 * (start + capacity)], n, sequence, 0))
                        sequence += 1
                    parts = -(-(n - whole) // piece)
                    cuts = [whole + (n - whole) * k // parts for k in range(parts + 1)] if parts else []
                    rest += [(doc, x, y - x, tokens[4 * x:4 * y], n) for x, y in zip(cuts, cuts[1:])]
                    held += n - whole
                    missing = -held % capacity
                    if held >= GROUP * capacity and SLACK // 4 <= missing <= SLACK:
                        spread()
                        held = 0
                    if len(rows) >= 2000:
                        yield ready()
        if rest:
            spread()
        if rows:
            yield ready()
    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """One row per piece of a document: where it comes from, its token ids, and where it goes.

    A document's tokens are its text's ids by the file ``tokenizer`` and the id 0; a null or
    empty text is the 0 alone.  ``start`` counts the document's tokens before the piece,
    ``offset`` those before it in window ``sequence_id``.  ``ids`` are little-endian unsigned
    32-bit numbers.  No window holds more than ``capacity`` tokens, and each task leaves less
    than a window's worth of room beyond what balancing needs.  Rows without doc_id are left
    out, repeated rows are packed again, an empty table gives no pieces.
    """
    return (docs.select("doc_id", "text").where("doc_id IS NOT NULL")
            .mapInArrow(frugal(_pack(tokenizer, capacity)), SCHEMA))
