"""The best documents for each of a set of questions, found by reading the texts, without an index.

All terms of the questions form one Aho-Corasick automaton, which every task gets.  Each
term is guarded by a blank on both sides and all separators of a text become blanks, so the
automaton finds whole terms only.  A first pass counts documents for the terms' weights; a
second pass scores every document for the items its terms lead to and keeps each task's best.

Questions go to the tasks in blocks of bounded size, so their number has no limit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.text_hashing import LOWER_ASCII, slices

# Letters, digits and everything outside ASCII stay, with A-Z in lower case; the rest separates terms.
CLEAN = LOWER_ASCII.copy()
CLEAN[[x for x in range(128) if not chr(x).isalnum()]] = 0x20
# Terms, repeats in different items included, that one automaton holds (about 200 bytes each).
BLOCK_TERMS = 100_000
# Cells of a table of documents by items that a task fills at a time.
CELLS = 2_000_000
# Groups in which each item's results are first ranked.
GROUPS = 64


@dataclass
class Questions:
    """A block of items: their terms, and for each term the items that hold it."""

    item_ids: np.ndarray
    terms: list[str]
    first: np.ndarray  # where each term's items begin in ``items``, one entry more than terms
    items: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            out.add_word(f" {term} ", k)
        out.make_automaton()
        return out


def terms_of(text: str) -> set[str]:
    """The distinct terms of a text; their UTF-8 bytes stand as Latin-1 letters."""
    clean = CLEAN[np.frombuffer(text.encode(), dtype=np.uint8)].tobytes()
    return {term.decode("latin-1") for term in clean.split()}


def question_blocks(items: DataFrame) -> Iterator[Questions]:
    """The items (item_id, text), read one after another, in blocks that fit into a task."""
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy("item_id").agg(F.collect_set("text"))
    ids, pairs = [], []
    for item_id, texts in rows.toLocalIterator():
        found = sorted(set().union(*map(terms_of, texts)))
        if pairs and len(pairs) + len(found) > BLOCK_TERMS:
            yield _block(ids, pairs)
            ids, pairs = [], []
        pairs += [(term, len(ids)) for term in found]
        ids.append(item_id)
    if pairs:
        yield _block(ids, pairs)


def _block(ids: list[int], pairs: list[tuple[str, int]]) -> Questions:
    pairs = sorted(pairs)
    terms = sorted({term for term, _ in pairs})
    place = {term: k for k, term in enumerate(terms)}
    first = np.searchsorted([place[term] for term, _ in pairs], np.arange(len(terms) + 1))
    return Questions(np.array(ids, dtype=np.int64), terms, first, np.array([item for _, item in pairs]))


def _count(automaton: ahocorasick.Automaton, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, terms of each text, rows (text, term, occurrences)) of consecutive texts."""
    for row, data, offsets in slices(texts):
        clean = CLEAN[data]
        inside = np.r_[False, clean != 0x20]
        starts = inside[1:] & ~inside[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        starts[edges] = inside[1:][edges]
        sizes = np.diff(np.r_[0, np.cumsum(starts)][offsets])
        letters, found = clean.tobytes().decode("latin-1"), []
        for k in np.flatnonzero(sizes):
            text = f" {letters[offsets[k]:offsets[k + 1]]} "
            found += [(k, *hit) for hit in Counter(map(itemgetter(1), automaton.iter(text))).items()]
        yield row, sizes, np.array(found, dtype=np.int64).reshape(-1, 3)


def _statistics(shared) -> Callable:
    """Per task the number of documents (-1), of terms (-2), and of documents with each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions = shared.value
        automaton, holders = questions.automaton(), np.zeros(len(questions.terms), dtype=np.int64)
        documents = length = 0
        for batch in batches:
            for _, sizes, found in _count(automaton, batch["text"]):
                documents, length = documents + np.count_nonzero(sizes), length + sizes.sum()
                holders += np.bincount(found[:, 1], minlength=len(holders))
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, -2, held]),
                                          pa.array(np.r_[documents, length, holders[held]].astype(np.int64))],
                                         names=["term", "n"])
    return run


def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """The rows among each item's ``top`` best, by item: greatest score, then smallest doc_id."""
    order = np.lexsort((doc, -score, item))
    ranked = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < top]


def _ranking(shared, weights: np.ndarray, documents: int, length: int, top: int) -> Callable:
    def scores(questions: Questions, sizes: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(first text, table of texts by items) of the texts counted."""
        text, term, times = found.T
        usual = 50 + 50 * sizes * documents // max(length, 1)
        points = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * usual[text]))
        n_items = len(questions.item_ids)
        step = max(1, CELLS // n_items)
        for first in range(0, len(sizes), step):
            low, high = np.searchsorted(text, [first, first + step])
            n = questions.first[term[low:high] + 1] - questions.first[term[low:high]]
            ends = np.cumsum(n)
            leads = np.repeat(questions.first[term[low:high]] - (ends - n), n) + np.arange(ends[-1] if len(n) else 0)
            cell = np.repeat(text[low:high] - first, n) * n_items + questions.items[leads]
            rows = min(step, len(sizes) - first)
            # Sums stay below 2**53, where doubles are exact.
            table = np.bincount(cell, np.repeat(points[low:high], n), minlength=rows * n_items)
            yield first, table.astype(np.int64).reshape(rows, n_items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions = shared.value
        automaton, least = questions.automaton(), np.ones(len(questions.item_ids), dtype=np.int64)
        held = [np.empty(0, dtype=np.int64)] * 3
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, sizes, found in _count(automaton, batch["text"]):
                for first, table in scores(questions, sizes, found):
                    text, item = np.nonzero(table >= least)
                    new = item, ids[row + first + text], table[text, item]
                    held = [np.concatenate(pair) for pair in zip(held, new)]
                    if len(held[0]) > 4 * top * len(least) + CELLS // 10:
                        held = [x[kept] for kept in [best(*held, top)] for x in held]
                        full = np.bincount(held[0], minlength=len(least)) == top
                        last = np.searchsorted(held[0], np.arange(len(least)), side="right") - 1
                        least[full] = held[2][last[full]]
        item, doc, score = (x[kept] for kept in [best(*held, top)] for x in held)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (questions.item_ids[item], doc, score)],
                                         names=["item_id", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, questions: Questions, top: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(questions)
    counts = docs.select("text").mapInArrow(_statistics(shared), "term long, n long").groupBy("term").agg(F.sum("n"))
    held = dict(counts.collect())  # one row for each term of the block at most
    documents, length = held.get(-1, 0), held.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(k, 0) + 1)))
                        for k in range(len(questions.terms))], dtype=np.int64)
    return docs.mapInArrow(_ranking(shared, weights, documents, length, top), "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` best rows of ``docs`` (doc_id, text) for each item.

    Only scores above 0 count; equal ones are ranked by doc_id.  Rare terms weigh more, repeats
    of a term and long texts count for less.  Rows of ``items`` (item_id, text) with one item_id
    are one item.  Null and empty texts match nothing; rows without id are left out; repeated
    documents are ranked one by one; other columns are not read; no rows give none.
    """
    texts = docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    parts = [_search_block(texts, block, top) for block in question_blocks(items)]
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id")]
    found = reduce(DataFrame.unionByName, parts).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
    for keys in (["item_id", "group"], ["item_id"]):  # an item's rows from all tasks never meet in one
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        found = found.where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
