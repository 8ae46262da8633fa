"""A byte-level convolutional network, in numpy, that scores the quality of whole texts.

Every byte enters as one of 512 symbols: its value, and whether it continues a stretch
that was just repeated.  Learned filters slide over the symbols.  Their largest response
in each of the overlapping chunks that cover the document is kept, and the chunks' mean
responses combine into one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm import text_hashing as th
from roomledger.llm.worker_memory import frugal

WIDTH, FILTERS, SYMBOLS = 6, 8, 512
# A chunk is two steps long, so neighbours overlap by half.
STEP = 128
# A byte continues a repetition if it and the bytes before it equal those up to MAX_LAG back.
RUN, MAX_LAG = 8, 40
SLICE = 250_000


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols of the texts, each padded to whole steps; first step of each text).

    Neither repetitions nor filters reach from one text into another: each text begins with
    as many zeros as a filter can look ahead.
    """
    repeated, sizes = np.zeros(len(data), dtype=bool), np.diff(offsets)
    before = np.minimum(np.arange(len(data)) - np.repeat(offsets[:-1], sizes), 255).astype(np.uint8)
    for lag in range(2, min(MAX_LAG, len(data) - RUN) + 1):
        run = data[lag:] == data[:-lag]
        for shift in (1, 2, 4):  # eight equal bytes in a row
            run = run[shift:] & run[:-shift]
        repeated[lag + RUN - 1:] |= run & (before[lag + RUN - 1:] >= lag + RUN - 1)
    first = np.concatenate([[0], np.cumsum((sizes + WIDTH - 1) // STEP + 1)])
    out = np.zeros(first[-1] * STEP + WIDTH, dtype=np.uint16)
    out[np.repeat(first[:-1] * STEP + WIDTH - 1 - offsets[:-1], sizes) + np.arange(len(data))] = data + np.uint16(256) * repeated
    return out, first


@dataclass
class QualityModel:
    filters: np.ndarray  # (WIDTH, SYMBOLS, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, codes: np.ndarray) -> np.ndarray:
        n = len(codes) - WIDTH
        out = np.take(self.filters[0], codes[:n], axis=0)
        for k in range(1, WIDTH):
            out += np.take(self.filters[k], codes[k:k + n], axis=0)
        return out.reshape(-1, STEP, FILTERS)

    def logits(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        pooled = chunks(self.responses(codes).max(axis=1), first)
        return means(np.maximum(pooled + self.bias, 0), first) @ self.weights + self.offset


def chunks(steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The larger response of each step and the next one of the same text."""
    joined = np.maximum(steps, np.concatenate([steps[1:], steps[-1:]]))
    joined[first[1:] - 1] = steps[first[1:] - 1]
    return joined


def means(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first[:-1], axis=0) / np.diff(first)[:, None]


def fit(texts: list[bytes], labels: np.ndarray, rounds: int = 12, batch: int = 48, rate: float = 0.02,
        seed: int = 7) -> QualityModel:
    """Fit by Adam on the log loss; gradients flow through each chunk's largest responses only."""
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32),
                         np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32),
                         np.zeros(1, np.float32))
    values = [model.filters, model.bias, model.weights, model.offset]
    first_moment, second_moment = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    coded = [symbols(np.frombuffer(x, np.uint8), np.array([0, len(x)])) for x in texts]
    step = 0
    for _ in range(rounds if texts else 0):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            some = order[low:low + batch]
            codes = np.concatenate([coded[k][0][:-WIDTH] for k in some] + [np.zeros(WIDTH, np.uint16)])
            first = np.concatenate([[0], np.cumsum([coded[k][1][1] for k in some])])
            responses = model.responses(codes)
            steps, at = responses.max(axis=1), responses.argmax(axis=1) + np.arange(len(responses))[:, None] * STEP
            after = np.minimum(np.arange(len(steps)) + 1, len(steps) - 1)
            after[first[1:] - 1] = first[1:] - 1
            at = np.where(steps >= steps[after], at, at[after])
            hidden = np.maximum(np.maximum(steps, steps[after]) + model.bias, 0)
            mean = means(hidden, first)
            error = 1 / (1 + np.exp(-(mean @ model.weights + model.offset))) - labels[some]
            error = (error / len(some)).astype(np.float32)
            back = np.repeat(error / np.diff(first), np.diff(first))[:, None] * model.weights * (hidden > 0)
            slopes = np.zeros_like(model.filters)
            for k in range(WIDTH):
                np.add.at(slopes[k], (codes[at + k], np.arange(FILTERS)), back)
            step += 1
            for value, slope, m, v in zip(values, (slopes, back.sum(axis=0), error @ mean, error.sum(keepdims=True)),
                                          first_moment, second_moment):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 2000) -> QualityModel:
    """Fit on the texts of at most ``sample`` rows of ``labels`` (doc_id and the 0/1 column ``label``).

    The rows with the smallest hash of doc_id are taken.  Only texts and labels are used.
    Without labelled texts every score is 0.5.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("double").alias("label")).dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label", "doc_id").collect()
    rows.sort(key=lambda x: x.doc_id)
    return fit([(x.text or "").encode() for x in rows], np.array([x.label for x in rows], dtype=np.float32))


def _score(model: QualityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in th.slices(batch["text"], SLICE):
                scores = 1 / (1 + np.exp(-model.logits(*symbols(data, offsets)).astype(np.float64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(scores)), pa.array(scores)],
                                                 names=["doc_id", "score"])
    return run


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text, ...): the probability of label 1.

    The whole text counts and nothing else, so equal texts score alike.  Null and empty texts
    are scored as a text of no bytes, repeated rows each get their score, no rows give none.
    """
    return docs.select("doc_id", "text").mapInArrow(frugal(_score(model)), "doc_id long, score double")
