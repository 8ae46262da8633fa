"""Stretches of words that repeat one phrase over and over, and texts without the repeats.

A run is a stretch whose words equal the words one period further on, with at least four
periods and six words, that no neighbouring word continues.  Every run of period q covers
two places i and i + q of a grid of step 2q, so looking at the grids of all periods takes
n log n comparisons.  Where the words at a grid place agree, longest common extensions of
i and i + q to both sides give the run.

The extensions come from a difference cover: only the suffixes that start at the places of
a cover modulo 13 are sorted.  Any two places reach two sampled ones within 12 steps, and
the common prefix of sampled suffixes is a range minimum over the sorted neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.text_hashing import BASE, gather, mix, slices, word_spans

# Every difference modulo SPAN is the difference of two members of COVER.
SPAN, COVER = 13, np.array([0, 1, 3, 9])
LEAST_WORDS, LEAST_PERIODS = 6, 4
# Grid places examined at a time.
CHUNK = 500_000
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class Extensions:
    """How many codes two different places i < j have in common from there on.

    The last code must be unlike all others, so that every comparison ends.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        sizes = [len(range(first, len(codes), SPAN)) + 1 for first in COVER.tolist()]  # one end mark each
        bases = np.cumsum([0, *sizes])
        self.base = np.zeros(SPAN, dtype=np.int64)
        self.base[COVER] = bases[:-1]
        members = set(COVER.tolist())
        self.meet = np.array([next(d for d in COVER.tolist() if (d + gap) % SPAN in members) for gap in range(SPAN)])

        levels = [self._blocks(bases)]
        while levels[-1].max() + 1 < bases[-1]:
            last, step = levels[-1], 1 << (len(levels) - 1)
            key = (last + 1) * (bases[-1] + 1)
            key[:-step] += last[step:] + 1
            levels.append(np.unique(key, return_inverse=True)[1])
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        low, high, common = order[:-1], order[1:], np.zeros(len(order) - 1, dtype=np.int64)
        for power in range(len(levels) - 1, -1, -1):
            common += (levels[power][low + common] == levels[power][high + common]).astype(np.int64) << power
        rows = [common]
        while 2 << (len(rows) - 1) <= len(common):
            half = 1 << (len(rows) - 1)
            row = rows[-1].copy()
            row[:-half] = np.minimum(rows[-1][:-half], rows[-1][half:])
            rows.append(row)
        self.least = np.stack(rows)

    def _blocks(self, bases: np.ndarray) -> np.ndarray:
        """A number for the SPAN codes from each sampled place on, the same for equal ones only."""
        padded = np.r_[self.codes, np.full(SPAN, -1)]
        places = np.concatenate([np.arange(first, len(self.codes), SPAN) for first in COVER.tolist()])
        marks = bases[1:] - 1
        texts = np.setdiff1d(np.arange(bases[-1]), marks, assume_unique=True)
        factor = BASE
        while True:
            hashes = np.zeros(len(places), dtype=np.uint64)
            for step in range(SPAN):
                hashes = hashes * factor + padded[places + step].astype(np.uint64)
            order = np.argsort(hashes, kind="stable")
            same = hashes[order[1:]] == hashes[order[:-1]]
            one, other = places[order[1:]][same], places[order[:-1]][same]
            if all((padded[one + step] == padded[other + step]).all() for step in range(SPAN)):
                break
            factor = mix(factor) | np.uint64(1)  # different codes with one hash: hash anew
        out = np.empty(bases[-1], dtype=np.int64)
        out[texts[order]] = np.cumsum(np.r_[0, ~same])[:len(order)]
        out[marks] = len(places) + np.arange(len(marks))
        return np.unique(out, return_inverse=True)[1]

    def _few(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Codes in common, compared one by one up to ``most``."""
        same = np.zeros(len(i), dtype=np.int64)
        live = np.flatnonzero(most > 0)
        while len(live):
            at = same[live]
            live = live[self.codes[i[live] + at] == self.codes[j[live] + at]]
            same[live] += 1
            live = live[same[live] < most[live]]
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        ahead = (self.meet[(j - i) % SPAN] - i) % SPAN
        same = self._few(i, j, ahead)
        go = np.flatnonzero(same == ahead)
        one, other = i[go] + ahead[go], j[go] + ahead[go]
        one, other = (self.rank[self.base[x % SPAN] + x // SPAN] for x in (one, other))
        low, high = np.minimum(one, other), np.maximum(one, other)
        row = np.frexp(high - low)[1] - 1
        same[go] += SPAN * np.minimum(self.least[row, low], self.least[row, high - (1 << row)])
        same[go] += self._few(i[go] + same[go], j[go] + same[go], np.full(len(go), SPAN))
        return same


def grid_places(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) where a run may be, for periods that fit four times into ``longest`` words."""
    places, periods, held = [], [], 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        step = 2 * period
        here = codes[:-step:step] == codes[period:-period:step]
        here &= codes[period - 1:-period - 1:step] == codes[step - 1:-1:step]
        found = np.flatnonzero(here) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held > CHUNK:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, smallest period) of all runs, sorted by start, then period.

    The texts in ``codes`` have ``longest`` codes at most.  A code unlike all others stands
    before the first, between any two and after the last.
    """
    runs, forward, backward = np.empty((0, 3), dtype=np.int64), None, None
    for place, period in grid_places(codes, longest):
        if forward is None:
            forward, backward = Extensions(codes), Extensions(codes[::-1].copy())
        end = place + period + forward(place, place + period)
        start = place - backward(len(codes) - place - period, len(codes) - place)
        fits = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs = np.concatenate([runs, np.stack([start, end, period], axis=1)[fits]])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        # A stretch of period q has the periods 2q, 3q, ... as well.
        runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, ...]:
    """(number of words, runs, text without repeats) of consecutive texts."""
    start, end = word_spans(data, offsets)
    size = end - start
    first = np.searchsorted(start, offsets)
    counts = np.diff(first)
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [
        None, pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int64)), pa.py_buffer(gather(data, start, size))])
    text_of = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(size)) + text_of + 1  # one mark before each text
    codes = -2 - np.arange(len(size) + len(counts) + 1)
    codes[place] = spelled.dictionary_encode().indices.to_numpy()

    runs = find_runs(codes, int(counts.max(initial=0)))
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(covered)[place] == 0)

    text_first = first[:-1] + np.arange(len(counts)) + 1
    owner = np.searchsorted(text_first, runs[:, 0], side="right") - 1
    parts = [runs[:, 0] - text_first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(x) for x in parts], names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32), rows)

    last = np.r_[text_of[kept][1:] != text_of[kept][:-1], True][:len(kept)]
    width = size[kept] + ~last  # a blank follows every word but the last
    out = gather(np.r_[data, np.uint8(32)], start[kept], width)
    ends = np.cumsum(width)
    out[ends[~last] - 1] = 32
    bounds = np.r_[0, ends][np.searchsorted(text_of[kept], np.arange(len(counts) + 1))]
    text = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
    return pa.array(counts), lists, text.cast(pa.string())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch["text"]):
            columns = _collapsed(data, offsets)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(offsets) - 1), *columns],
                                             names=["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row of ``docs`` (doc_id, text, ...).

    ``runs`` lists each run's first word, length and smallest period, by start, then period.
    ``text`` has the words, joined by single blanks, without those after the first period of
    a run.  Null, empty and blank texts have no words, no runs and an empty text.  Repeated
    rows are treated alike, other columns are not read, and no rows give none.
    """
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(_collapse, SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs``: its number of runs, the longest one, and digests of all runs and of the rest.

    Of equally long runs the first counts, then the one with the smallest period; without a
    run its columns are null.  ``exponent_milli`` is how often the phrase occurs, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
