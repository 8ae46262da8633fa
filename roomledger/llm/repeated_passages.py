"""Removal of word passages that an earlier document has already.

A window of ``window`` words has an anchor: the run of ``ANCHOR`` words in it with
the smallest hash.  Equal windows have equal anchors, so a window can only be
repeated if its anchor is.

1. Tasks sketch the anchors' counts (:mod:`repeat_sketch`); merged, the sketch
   overestimates how often each window occurs.
2. A second pass takes the windows estimated repeated.  Each task settles
   repeats among its own documents and ships one owner per window, the smallest
   doc_id, to the shard of the window's hash, where the exact smallest doc_id is found.
   So a frequent anchor amid different text spreads over all shards.
3. Words covered by windows of a smaller document are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm import text_hashing as th
from roomledger.llm.repeat_sketch import Repeats, cells_for, text_size
from roomledger.llm.spans import (BIN_BYTES, COLUMNS, SPAN_SCHEMA, merge_runs, packed, span_table, unpacked,
                                   with_spans)

ANCHOR = 6
# About as many bytes of text have one anchor.
SPACING = 24
# Anchors of all texts for each shard; the windows of a shard fit a task's memory.
ANCHORS_PER_SHARD = 100_000
FLUSH_WINDOWS = 1_000_000


def windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[th.Words, np.ndarray, np.ndarray, np.ndarray]:
    """(words, word numbers where windows start, and where their anchors do, hashes of the anchors)."""
    found = th.words(data, offsets)
    at = th.starts_within_texts(found, window)
    size = min(ANCHOR, window)
    runs = th.sequences(found.hashes, size)
    places = th.leftmost_smallest(runs, window - size + 1)[at] if len(at) else at
    return found, at, places, runs[places]


def _anchors(window: int) -> Callable:
    def run(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in th.slices(batch["text"]):
            _, _, places, anchors = windows(data, offsets, window)
            # Windows around one anchor count once; an equal anchor elsewhere is a repeat.
            yield anchors[np.r_[True, places[1:] != places[:-1]]] if len(anchors) else anchors
    return run


def smallest_owner(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every entry the smallest doc with the same hash."""
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(hashes[order].view(np.int64)) != 0])
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.r_[first, len(docs)]))
    return out


def _open_windows(window: int, repeats: Repeats, shards: int, bins: int) -> Callable:
    """Rows of a shard: windows in search of a smaller owner. Rows of a bin (below 0): settled spans."""
    def ship(parts: list[tuple]) -> Iterator[tuple]:
        hashes, docs, starts = map(np.concatenate, zip(*parts))
        if not len(hashes):
            return
        beaten = docs > smallest_owner(hashes, docs)
        for where, *spans in packed(docs[beaten], starts[beaten], starts[beaten] + window, bins):
            yield -1 - where, b"", *spans
        hashes, docs, starts = (x[~beaten] for x in (hashes, docs, starts))
        shard = (hashes % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            yield int(shard[part[0]]), hashes[part].tobytes(), docs[part].tobytes(), starts[part].tobytes(), b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "hashes", *COLUMNS]
        kinds = [pa.int64(), *[pa.binary()] * 4]

        def rows(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
            if made := list(ship(parts)):
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*made), kinds)], names=names)

        parts, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy().astype(np.int64)
            for row, data, offsets in th.slices(batch["text"]):
                found, at, _, anchors = windows(data, offsets, window)
                keep = repeats.may_repeat(anchors)
                at = at[keep]
                text = np.repeat(np.arange(len(offsets) - 1), found.counts)[at]
                parts.append((th.sequences(found.hashes, window)[at], ids[row + text], at - found.text_first[text]))
                size += len(at)
                if size >= FLUSH_WINDOWS:
                    yield from rows(parts)
                    parts, size = [], 0
        if size:
            yield from rows(parts)
    return run


def _settle(window: int, bins: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        if shard < 0:
            docs, first, end = merge_runs(*unpacked(table))
            made = [(-1 - shard, docs.tobytes(), first.tobytes(), end.tobytes())] if len(docs) else []
        else:
            hashes, docs, starts = unpacked(table, ("hashes", "docs", "firsts"))
            beaten = docs > smallest_owner(hashes, docs)
            made = list(packed(docs[beaten], starts[beaten], starts[beaten] + window, bins))
        return span_table(made)
    return run


def _cut(ids: np.ndarray, texts: pa.Array, docs: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Table:
    out = []
    begin, stop = np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right")
    for row, data, offsets in th.slices(texts):
        found, n = th.words(data, offsets), len(offsets) - 1
        change = np.zeros(len(found.hashes) + 1, dtype=np.int64)
        mine = np.concatenate([np.arange(x, y) for x, y in zip(begin[row:row + n], stop[row:row + n])]).astype(np.int64)
        base = np.repeat(found.text_first[:-1], (stop - begin)[row:row + n])
        np.add.at(change, first[mine] + base, 1)
        np.add.at(change, end[mine] + base, -1)
        kept = np.cumsum(change[:-1]) == 0
        counts = np.concatenate([[0], np.cumsum(kept)])[found.text_first]
        start, size = found.start[kept], (found.end - found.start)[kept] + 1
        joined = th.gather(np.append(data, np.uint8(0x20)), start, size)
        ends = np.cumsum(size)
        joined[ends - 1] = 0x20
        bounds = np.concatenate([[0], ends])[counts]
        texts_kept = [joined[a:b - 1].tobytes() if b > a else b"" for a, b in zip(bounds[:-1], bounds[1:])]
        out.append(pa.table({
            "doc_id": pa.array(ids[row:row + n], pa.int64()), "n_words": pa.array(found.counts, pa.int64()),
            "n_removed": pa.array(found.counts - np.diff(counts), pa.int64()),
            "text": pa.array(texts_kept, pa.binary()).cast(pa.string())}))
    empty = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    return pa.concat_tables(out) if out else empty.empty_table()


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text, ...).

    A word goes if it lies in ``window`` consecutive words that also stand in a document
    with a smaller doc_id, as the texts were given.  ``text`` holds the words kept, joined
    by one space.  Null and empty texts have no words.  Rows without doc_id are left out;
    repeated rows count as one document and are each returned; no rows give none.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    repeats = Repeats(texts, _anchors(window), cells_for(text_size(texts) // SPACING))
    shards, bins = 1 + repeats.total // ANCHORS_PER_SHARD, 1 + repeats.text_bytes // BIN_BYTES
    spans = (texts.mapInArrow(_open_windows(window, repeats, shards, bins),
                              "shard long, hashes binary, docs binary, firsts binary, ends binary")
             .groupBy(F.col("shard")).applyInArrow(_settle(window, bins), SPAN_SCHEMA))
    return with_spans(texts, spans, bins, _cut, "doc_id long, n_words long, n_removed long, text string")
