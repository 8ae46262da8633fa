"""Removal of long byte strings that occur anywhere else, by sorted suffixes.

A string of ``length`` bytes has an anchor, the ``GRAM`` bytes in it with the smallest
hash, and equal strings have equal anchors.  So only the surroundings of anchors that
may be repeated (:mod:`repeat_sketch`) are shipped, to the shard of their anchor.

In a shard the suffixes that begin at anchors are merge-sorted.  Two suffixes are
compared by their common extension: prefix polynomial hashes tell whether the first
n bytes agree, and a binary search finds the largest such n.  Extensions of neighbours
are verified on the bytes.  In suffix order, the suffixes that share n bytes lie side by
side, which leaves only the few bytes before the anchor to compare.

A passage that very many documents hold amid different text would send them all to one
shard.  So the strings of frequent anchors are told apart by their own hashes instead: a
second sketch leaves those that may be repeated, each task settles repeats among its own
texts, and one holder of each string goes to the shard of the string's hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm import text_hashing as th
from roomledger.llm.repeat_sketch import Repeats, cells_for, text_size
from roomledger.llm.repeated_passages import smallest_owner
from roomledger.llm.spans import (BIN_BYTES, COLUMNS, SPAN_SCHEMA, merge_runs, packed, span_table, unpacked,
                                   with_spans)
from roomledger.llm.worker_memory import frugal, frugal_group

GRAM = 32
# About as many bytes of text have one anchor.
SPACING = 180
# Anchors of all texts for each shard.  Surroundings take about 600 bytes, and comparing them up to
# 50 times as much for a while.
ANCHORS_PER_SHARD = 8_000
FLUSH_BYTES = 8_000_000
# Surroundings from which an anchor counts as frequent; fewer fit a task's memory.
FREQUENT = 2048
STRINGS_PER_SHARD = 500_000
FLUSH_STRINGS = 500_000
FIELDS = ("docs", "firsts", "ends", "anchors")


def surroundings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor's hash, anchor, first and last start of the strings that chose it), in byte places."""
    sizes = np.diff(offsets)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    start = np.flatnonzero(left >= length)
    if not len(start):
        return np.zeros(0, np.uint64), start, start, start
    places = np.arange(len(data) - GRAM + 1)
    grams = th.span_hashes(th.prefix_hashes(data), places, places + GRAM)
    anchor = th.leftmost_smallest(grams, length - GRAM + 1)[start]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(start)] - 1
    return grams[anchor[first]], anchor[first], start[first], start[last]


def _anchors(length: int) -> Callable:
    def run(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in th.slices(batch["text"]):
            yield surroundings(data, offsets, length)[0]
    return run


def _strings(length: int, frequent: np.ndarray) -> Callable:
    def run(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in th.slices(batch["text"]):
            grams, _, low, high = surroundings(data, offsets, length)
            often = np.isin(grams, frequent)
            if often.any():
                yield strings_between(data, low[often], high[often], length)[0]
    return run


def strings_between(data: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of the strings of ``length`` bytes that start from ``low`` to ``high``."""
    sizes = high - low + 1
    start = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return th.span_hashes(th.prefix_hashes(data), start, start + length), start


def settled(keys: np.ndarray, docs: np.ndarray, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """(whether an entry is known to go, the entries that stand for their key in other tasks).

    Repeated keys go.  With ``keep_first`` only those go that a smaller doc has as well.
    """
    if keep_first:
        goes = docs > smallest_owner(keys, docs) if len(keys) else np.zeros(0, dtype=bool)
        return goes, np.flatnonzero(~goes)
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]][:len(keys)]
    repeated = np.ones(len(keys), dtype=bool)
    repeated[order] = ~(new & np.r_[new[1:], True][:len(keys)])
    return repeated, np.sort(order[new])


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The largest n up to ``most`` for which the n bytes at a and at b have equal hashes."""
    _, down = th._power_tables(len(prefix))
    out = np.zeros(len(a), dtype=np.int64)
    step = 1 << int(most.max()).bit_length() if len(most) else 0
    at_a, at_b, down_a, down_b = prefix[a], prefix[b], down[a], down[b]
    while step := step >> 1:
        tried = out + step
        fits = tried <= most
        reach = np.where(fits, tried, 0)
        same = (prefix[a + reach] - at_a) * down_a == (prefix[b + reach] - at_b) * down_b
        out = np.where(fits & same, tried, out)
    return out


def suffix_order(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order of the suffixes data[start:end], by merging sorted runs of doubling size."""
    n, run = len(start), 1
    order = np.arange(n)
    padded = np.append(data, np.uint8(0))

    def smaller(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        a, b = start[x], start[y]
        size_a, size_b = end[x] - a, end[y] - b
        common = common_extension(prefix, a, b, np.minimum(size_a, size_b))
        ended = (common == size_a) | (common == size_b)
        return np.where(ended, size_a < size_b, padded[a + common] < padded[b + common])

    while run < n:
        place = np.arange(n)
        base = place - place % (2 * run)
        left = np.flatnonzero((place - base < run) & (base + run < n))
        right = base[left] + run
        low, high = right.copy(), np.minimum(right + run, n)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before = smaller(order[middle], order[left[open_]])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.full(n, -1)
        merged[left + (low - right)] = order[left]
        rest = np.ones(n, dtype=bool)
        rest[left] = False
        merged[merged < 0] = order[rest]
        order, run = merged, 2 * run
    return order


def verified(data: np.ndarray, a: np.ndarray, b: np.ndarray, common: np.ndarray) -> np.ndarray:
    """``common`` cut down to the bytes that really agree."""
    differ = th.gather(data, a, common) != th.gather(data, b, common)
    if not differ.any():
        return common
    ends, out = np.cumsum(common), common.copy()
    wrong = np.flatnonzero(differ)
    pair = np.searchsorted(ends, wrong, side="right")
    np.minimum.at(out, pair, wrong - (ends - common)[pair])
    return out


def repeated_strings(data: np.ndarray, first: np.ndarray, end: np.ndarray, anchor: np.ndarray, docs: np.ndarray,
                     length: int, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """(surroundings, start) of every string of ``length`` bytes that two surroundings share.

    With ``keep_first`` those of the smallest doc are left out.
    """
    prefix = th.prefix_hashes(data)
    order = suffix_order(data, prefix, anchor, end)
    first, end, anchor = first[order], end[order], anchor[order]
    common = common_extension(prefix, anchor[:-1], anchor[1:], np.minimum((end - anchor)[:-1], (end - anchor)[1:]))
    common = verified(data, anchor[:-1], anchor[1:], common)
    most, least = anchor - first, np.maximum(anchor - (end - length), 0)  # bytes before the anchor
    found_in, found_at = [], []
    for before in range(length - GRAM + 1):
        group = np.concatenate([[0], np.cumsum(common < length - before)])
        some = np.flatnonzero((least <= before) & (before <= most))
        some = some[np.bincount(group[some], minlength=len(order))[group[some]] > 1]
        if not len(some):
            continue
        key = th.mix(th.span_hashes(prefix, anchor[some] - before, anchor[some])
                     + group[some].astype(np.uint64) * th.BASE)
        twin = some[settled(key, docs[order[some]], keep_first)[0]]
        found_in.append(order[twin])
        found_at.append(anchor[twin] - before)
    if not found_in:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_in), np.concatenate(found_at)


def _ship(length: int, repeats: Repeats, frequent: np.ndarray, strings: Repeats | None, shards: int,
          string_shards: int, bins: int, keep_first: bool) -> Callable:
    """Rows of a shard: surroundings to compare, or from ``shards`` on strings of frequent anchors.

    Rows of a bin (below 0): settled spans.  Equal surroundings or strings in one task settle
    each other, and one of them goes to the shard.
    """
    def string_rows(parts: list[tuple]) -> Iterator[tuple]:
        hashes, docs, starts = map(np.concatenate, zip(*parts))
        repeated, kept = settled(hashes, docs, keep_first)
        for where, *spans in packed(docs[repeated], starts[repeated], starts[repeated] + length, bins):
            yield -1 - where, *spans, b"", b""
        shard = (hashes[kept] % np.uint64(string_shards)).astype(np.int64)
        by = np.argsort(shard, kind="stable")
        for part in np.split(by, np.flatnonzero(np.diff(shard[by])) + 1):
            at = kept[part]
            yield (shards + int(shard[part[0]]), docs[at].tobytes(), starts[at].tobytes(), b"", hashes[at].tobytes(), b"")

    def rows(parts: list[tuple]) -> Iterator[tuple]:
        grams, keys, docs, firsts, ends, anchors, starts = map(np.concatenate, zip(*[p[:-1] for p in parts]))
        data = np.concatenate([p[-1] for p in parts])
        repeated, kept = settled(keys, docs, keep_first)
        for where, *spans in packed(docs[repeated], firsts[repeated], ends[repeated], bins):
            yield -1 - where, *spans, b"", b""
        shard = (grams[kept] % np.uint64(shards)).astype(np.int64)
        by = np.argsort(shard, kind="stable")
        for part in np.split(by, np.flatnonzero(np.diff(shard[by])) + 1):
            at = kept[part]
            yield (int(shard[part[0]]), *(x[at].astype(np.int64).tobytes() for x in (docs, firsts, ends, anchors)),
                   th.gather(data, starts[at], (ends - firsts)[at]).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, string_parts, n_strings = [], 0, [], 0

        def flush(made: Iterator[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*made), kinds)], names=["shard", *FIELDS, "bytes"])

        for batch in batches:
            ids = batch["doc_id"].to_numpy().astype(np.int64)
            for row, data, offsets in th.slices(batch["text"]):
                grams, anchor, low, high = surroundings(data, offsets, length)
                keep = repeats.may_repeat(grams)
                often = keep & np.isin(grams, frequent)
                if often.any():
                    hashes, at = strings_between(data, low[often], high[often], length)
                    some = strings.may_repeat(hashes)
                    hashes, at = hashes[some], at[some]
                    text = np.searchsorted(offsets, at, side="right") - 1
                    string_parts.append((hashes, ids[row + text], at - offsets[text]))
                    n_strings += len(at)
                    if n_strings >= FLUSH_STRINGS:
                        yield flush(string_rows(string_parts))
                        string_parts, n_strings = [], 0
                    keep &= ~often
                grams, anchor, low, end = grams[keep], anchor[keep], low[keep], high[keep] + length
                if not len(grams):
                    continue
                text = np.searchsorted(offsets, low, side="right") - 1
                keys = th.mix(th.span_hashes(th.prefix_hashes(data), low, end) + (anchor - low).astype(np.uint64))
                sizes = end - low
                parts.append((grams, keys, ids[row + text], low - offsets[text], end - offsets[text], anchor - low,
                              size + np.cumsum(sizes) - sizes, th.gather(data, low, sizes)))
                size += int(sizes.sum())
                if size >= FLUSH_BYTES:
                    yield flush(rows(parts))
                    parts, size = [], 0
        if parts:
            yield flush(rows(parts))
        if n_strings:
            yield flush(string_rows(string_parts))
    return run


def _settle(length: int, shards: int, bins: int, keep_first: bool) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        if shard < 0:
            spans = merge_runs(*unpacked(table))
            return span_table([(-1 - shard, *(x.tobytes() for x in spans))])
        if shard >= shards:
            docs, starts, hashes = unpacked(table, ("docs", "firsts", "anchors"))
            repeated, _ = settled(hashes, docs, keep_first)
            return span_table(list(packed(docs[repeated], starts[repeated], starts[repeated] + length, bins)))
        docs, firsts, ends, anchors = unpacked(table, FIELDS)
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), dtype=np.uint8)
        stop = np.cumsum(ends - firsts)
        start = stop - (ends - firsts)
        owner, at = repeated_strings(data, start, stop, start + anchors, docs, length, keep_first)
        at = at - start[owner] + firsts[owner]
        return span_table(list(packed(docs[owner], at, at + length, bins)))
    return run


def _cut(ids: np.ndarray, texts: pa.Array, docs: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Table:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    begin, stop = np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right")
    kept, removed = texts.to_pylist(), np.zeros(len(ids), dtype=np.int64)
    sizes = np.array([len(x) for x in kept], dtype=np.int64)
    for k in np.flatnonzero(stop > begin):
        spans = slice(begin[k], stop[k])
        edges = [0, *np.stack([first[spans], end[spans]], axis=1).ravel().tolist(), int(sizes[k])]
        kept[k] = b"".join(kept[k][a:b] for a, b in zip(edges[::2], edges[1::2]))
        removed[k] = sizes[k] - len(kept[k])
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()),
                     "n_removed": pa.array(removed), "n_spans": pa.array(stop - begin, pa.int64()),
                     "kept": pa.array(kept, pa.binary())})


def remove_duplicate_strings(docs: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text, ...).

    A byte of the UTF-8 text goes if it lies in ``length`` bytes that also begin anywhere
    else, in the same document or another, as the texts were given; all copies go.  With
    ``keep_first`` it goes only if a document with a smaller doc_id has those bytes, too.
    ``kept`` holds the remaining bytes, ``n_spans`` counts the gaps closed.  Null and empty
    texts have no bytes.  Rows without doc_id are left out; doc_id is unique; no rows give none.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    repeats = Repeats(texts, _anchors(length), cells_for(text_size(texts) // SPACING), FREQUENT)
    frequent = repeats.frequent
    cells = cells_for(repeats.n_frequent * (length - GRAM))
    strings = Repeats(texts, _strings(length, frequent), cells) if len(frequent) else None
    shards, bins = 1 + repeats.total // ANCHORS_PER_SHARD, 1 + repeats.text_bytes // BIN_BYTES
    string_shards = 1 + strings.total // STRINGS_PER_SHARD if strings else 1
    spans = (texts.mapInArrow(frugal(_ship(length, repeats, frequent, strings, shards, string_shards, bins,
                                           keep_first)),
                              "shard long, docs binary, firsts binary, ends binary, anchors binary, bytes binary")
             .groupBy(F.col("shard")).applyInArrow(frugal_group(_settle(length, shards, bins, keep_first)), SPAN_SCHEMA))
    return with_spans(texts, spans, bins, _cut,
                      "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
