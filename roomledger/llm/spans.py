"""Spans of documents on their way from the tasks that find them to the texts they belong to.

Spans travel packed: one row holds many spans of many documents as binary columns.
Documents and their spans meet in bins by the hash of doc_id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.text_hashing import mix
from roomledger.llm.worker_memory import frugal

SPAN_SCHEMA = "bin long, docs binary, firsts binary, ends binary"
COLUMNS = ("docs", "firsts", "ends")
# Bytes of text that meet their spans in one bin.
BIN_BYTES = 4_000_000


def merge_runs(group: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Union of the half-open spans of each group, sorted; spans that touch become one."""
    if not len(group):
        return group, first, end
    order = np.lexsort((first, group))
    group, first, end = group[order], first[order], end[order]
    new = np.r_[True, group[1:] != group[:-1]]
    lift = np.cumsum(new) * (end.max() + 1)  # keeps the running maximum inside its group
    reach = np.maximum.accumulate(end + lift) - lift
    new[1:] |= first[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return group[at], first[at], np.maximum.reduceat(end, at)


def packed(docs: np.ndarray, firsts: np.ndarray, ends: np.ndarray, bins: int) -> Iterator[tuple]:
    """(bin, docs, firsts, ends) of merged spans, as bytes."""
    docs, firsts, ends = merge_runs(docs, firsts, ends)
    where = (mix(docs.view(np.uint64)) % np.uint64(bins)).astype(np.int64)
    order = np.argsort(where, kind="stable")
    cuts = np.flatnonzero(np.diff(where[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(where[part[0]]), *(x[part].astype(np.int64).tobytes() for x in (docs, firsts, ends))


def unpacked(table: pa.Table, names: tuple[str, ...] = COLUMNS) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[x].to_pylist()), dtype=np.int64) for x in names]


def _place(bins: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy().astype(np.int64)
            where = (mix(ids.view(np.uint64)) % np.uint64(bins)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(where), batch["doc_id"], batch["text"]],
                                             names=["bin", "doc_id", "text"])
    return run


def span_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table([pa.array(x, k) for x, k in zip(columns, [pa.int64(), *[pa.binary()] * 3])],
                    names=["bin", *COLUMNS])


def with_spans(texts: DataFrame, spans: DataFrame, bins: int, cut: Callable, schema: str) -> DataFrame:
    """``cut(doc_ids, texts, docs, firsts, ends)`` for every bin of ``texts`` (doc_id, text).

    The spans given are merged, sorted, and all those of the bin.
    """
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.combine_chunks()
        text = left["text"].chunk(0) if len(left) else pa.array([], pa.string())
        return cut(left["doc_id"].to_numpy(), text, *merge_runs(*unpacked(right)))

    placed = texts.mapInArrow(frugal(_place(bins)), "bin long, doc_id long, text string")
    return placed.groupBy(F.col("bin")).cogroup(spans.groupBy(F.col("bin"))).applyInArrow(run, schema)
