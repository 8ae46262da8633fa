"""Byte-level BPE encoding and decoding with an existing vocabulary file.

Words repeat, so each distinct word of a slice of texts is looked up once by its
hash, and only new words are merged.  A short word is a contiguous array of parts
with the merge rank of every adjacent pair.  The smallest rank is found by a scan,
the boundary inside that pair is deleted, and the ranks of its two neighbours are
refreshed, for many words at a time.  Long words keep their pairs in a heap.

Texts with special tokens or rare white space go to the tokenizers library whole.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roomledger.llm import text_hashing as th

# How the byte-level pre-tokenizer splits a text if the file names no pattern of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RARE_SPACE = regex.compile(r"[\s--\x09-\x0D\x20]", regex.V1)
NONE = np.int32(2**31 - 1)
# Classes of bytes; an apostrophe is ODD because of 's, 't and the like.
WHITE, LETTER, DIGIT, SIGN, ODD = range(5)
CLASSES = np.full(256, ODD, dtype=np.uint8)
CLASSES[:0x80] = SIGN
CLASSES[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
CLASSES[0x30:0x3A] = DIGIT
CLASSES[th.SPACE] = WHITE
CLASSES[0x27] = ODD
# Bytes of a word that is merged in an array; longer ones use a heap.
SHORT = 48
# Distinct words remembered by a worker before it starts afresh.
REMEMBERED = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself, or 256 and up."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Subwords:
    """A vocabulary with its merges, and the words seen so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        vocab, end = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        self.size = max(vocab.values()) + 1
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters], dtype=np.int32)
        self.last = np.array([vocab[x + end] for x in letters], dtype=np.int32)
        merges = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int32)
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs))))

        self.spaced = not end  # the white space before a word belongs to it, or is dropped
        splits = [x["pattern"]["Regex"] for x in spec["pre_tokenizer"].get("pretokenizers", []) if x["type"] == "Split"]
        self.pattern = regex.compile(splits[0] if splits else BYTE_LEVEL_PATTERN)
        self.normalizer = self.library.normalizer
        self.special = [x.content for x in self.library.get_added_tokens_decoder().values()]
        self.text_of = [self.library.id_to_token(k) or "" for k in range(self.library.get_vocab_size())]
        self.forget()

    def forget(self) -> None:
        """Start without known words: their sorted hashes and numbers, and where a number's ids begin and end."""
        self.known, self.numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.bounds, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (a >= 0) & (b >= 0), self.ranks[at], NONE)

    def _merge_short(self, flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(parts of all words in order, number of parts of each), for words of similar length."""
        width, n = int(sizes.max()), len(sizes)
        columns = np.arange(width)
        parts = np.full((n, width + 1), -1, dtype=np.int32)
        inside = columns < sizes[:, None]
        parts[:, :-1][inside] = self.inner[flat]
        parts[np.arange(n), sizes - 1] = self.last[flat[np.cumsum(sizes) - 1]]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        out, counts = np.full((n, width), -1, dtype=np.int32), np.zeros(n, dtype=np.int64)
        rows, sizes = np.arange(n), sizes.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            if (done := best == NONE).any():
                out[rows[done], :parts.shape[1] - 1] = parts[done, :-1]
                counts[rows[done]] = sizes[done]
                going = ~done
                rows, sizes, parts, ranks, at, best = (x[going] for x in (rows, sizes, parts, ranks, at, best))
                if not len(rows):
                    break
                every = np.arange(len(rows))
            parts[every, at] = self.merged[best]
            later = columns[None, :] > at[:, None]
            parts[:, :-1] = np.where(later, parts[:, 1:], parts[:, :-1])  # the boundary goes
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            sizes -= 1
            ranks[every, at] = self._rank(parts[every, at], parts[every, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[every, before] = np.where(at > 0, self._rank(parts[every, before], parts[every, before + 1]),
                                            ranks[every, before])
            if (longest := int(sizes.max())) < len(columns):
                columns, parts, ranks = columns[:longest], parts[:, :longest + 1].copy(), ranks[:, :longest].copy()
                parts[:, longest] = -1
        return out[np.arange(width) < counts[:, None]], counts

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        parts = self.inner[word].tolist()
        parts[-1] = int(self.last[word[-1]])
        n = len(parts)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] >= 0 and (r := self.rank_of.get(key := parts[a] * self.size + parts[after[a]])) is not None:
                heapq.heappush(heap, (r, a, key))

        for k in range(n - 1):
            offer(k)
        while heap:
            rank, a, key = heapq.heappop(heap)
            b = after[a] if parts[a] >= 0 else -1
            if b < 0 or parts[a] * self.size + parts[b] != key:
                continue
            parts[a], parts[b], after[a] = int(self.merged[rank]), -1, after[b]
            if after[a] >= 0:
                before[after[a]] = a
            offer(a)
            offer(before[a])
        return np.array([x for x in parts if x >= 0], dtype=np.int32)

    def _merge(self, flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(parts of all words in order, number of parts of each)."""
        first, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
        short, made = np.searchsorted(sizes[order], SHORT, side="right"), []
        for low in range(0, short, 20_000):
            some = order[low:min(low + 20_000, short)]
            made.append(self._merge_short(th.gather(flat, first[some], sizes[some]), sizes[some]))
        for k in order[short:]:
            parts = self._merge_long(flat[first[k]:first[k] + sizes[k]])
            made.append((parts, np.array([len(parts)])))
        parts, counts = (np.concatenate(x) for x in zip(*made)) if made else (np.zeros(0, np.int32), sizes)
        begin, size = np.empty_like(counts), np.empty_like(counts)
        begin[order], size[order] = np.cumsum(counts) - counts, counts
        return th.gather(parts, begin, size), size

    def _encode_words(self, words: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, number of ids of each); no merge crosses a word.

        Unless ``plain``, words may hold special tokens or white space outside ASCII.
        """
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        odd = [] if plain else [k for k, x in enumerate(words)
                                if any(y in x for y in self.special) or RARE_SPACE.search(x)]
        apart = {k: np.array(self.library.encode(words[k], add_special_tokens=False).ids, np.int32) for k in odd}
        for k in odd:
            words[k] = ""
        if self.normalizer:
            words = self.normalizer.normalize_str(" ".join(words)).split(" ") if plain else [
                self.normalizer.normalize_str(x) for x in words]
        found = [self.pattern.findall(x) for x in words]
        pieces, counts = [x.encode() for some in found for x in some], list(map(len, found))
        ids, sizes = self._merge(np.frombuffer(b"".join(pieces), dtype=np.uint8),
                                 np.array(list(map(len, pieces)), dtype=np.int64))
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        if not apart:
            return ids, np.diff(ends)
        all_ids = [apart.get(k, ids[ends[k]:ends[k + 1]]) for k in range(len(words))]
        return np.concatenate(all_ids), np.array([len(x) for x in all_ids])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray, whole: np.ndarray, kinds: np.ndarray,
              odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, end) of the stretches to look up, in order; the texts in ``whole`` stay in one.

        Words are cut where the pattern cuts them, between kinds of characters, unless a byte is odd.
        """
        found = th.words(data, offsets)
        start, end = found.start, found.end
        change = kinds[1:] != kinds[:-1]
        if not self.spaced:
            change |= kinds[1:] == DIGIT  # each digit stands alone
        inner = np.flatnonzero(change & (kinds[1:] != WHITE) & (kinds[:-1] != WHITE)) + 1
        if len(inner):
            word = np.searchsorted(start, inner, side="right") - 1
            inner = inner[(odd[end[word]] == odd[start[word]]) & (start[word] < inner)]
        if self.spaced:
            text_start = np.zeros(len(data) + 1, dtype=bool)
            text_start[offsets] = True
            gap = ~text_start[start] & th.SPACE[data[np.maximum(start - 1, 0)]]
            own = ~gap | (data[np.maximum(start - 1, 0)] != 0x20)
            cuts = np.unique(np.concatenate([offsets, end, start[gap] - 1, start[own], inner]))
            start, end = cuts[:-1], cuts[1:]
        else:
            start, end = np.sort(np.concatenate([start, inner])), np.sort(np.concatenate([end, inner]))
        if len(whole):
            text = np.searchsorted(offsets, start, side="right") - 1
            keep = ~np.isin(text, whole)
            start = np.concatenate([start[keep], offsets[whole]])
            end = np.concatenate([end[keep], offsets[whole + 1]])
            order = np.argsort(start, kind="stable")
            start, end = start[order], end[order]
        return start, end

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts with white space outside ASCII."""
        next1, next2 = np.append(data[1:], [0]), np.append(data[2:], [0, 0])[:len(data)]
        at = np.flatnonzero(
            (data == 0xC2) & ((next1 == 0x85) | (next1 == 0xA0))
            | (data == 0xE1) & (next1 == 0x9A) & (next2 == 0x80) | (data == 0xE3) & (next1 == 0x80) & (next2 == 0x80)
            | (data == 0xE2) & ((next1 == 0x80) & ((next2 <= 0x8A) | np.isin(next2, [0xA8, 0xA9, 0xAF]))
                                | (next1 == 0x81) & (next2 == 0x9F)))
        return np.unique(np.searchsorted(offsets, at, side="right") - 1)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, offsets of the rows in ids) for consecutive rows."""
        for row, data, offsets in th.slices(texts, 2 * th.SLICE_BYTES):
            raw, lower = data.tobytes(), None
            whole = self._whole(data, offsets)
            if special := any(x.encode() in raw for x in self.special):
                whole = np.union1d(whole, [k for k in range(len(offsets) - 1) if any(
                    x.encode() in raw[offsets[k]:offsets[k + 1]] for x in self.special)]).astype(np.int64)
            latin = np.append(False, (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
            kinds = CLASSES[data]
            kinds[latin | np.append(latin[1:], False)] = LETTER  # À to ÿ but for two signs
            odd = np.concatenate([[0], np.cumsum(kinds == ODD)])
            start, end = self._cuts(data, offsets, whole, kinds, odd)
            hashes, example, where = np.unique(th.span_hashes(th.prefix_hashes(data), start, end),
                                               return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self.forget()
            place = np.searchsorted(self.known, hashes)
            seen = np.zeros(len(hashes), dtype=bool)
            inside = place < len(self.known)
            seen[inside] = self.known[place[inside]] == hashes[inside]
            entry = np.empty(len(hashes), dtype=np.int64)
            entry[seen] = self.numbers[place[seen]]
            if len(new := np.flatnonzero(~seen)):
                at = example[new]
                easy = (odd[end[at]] == odd[start[at]]) & ~np.isin(start[at], offsets[whole])
                entry[np.concatenate([new[easy], new[~easy]])] = len(self.known) + np.arange(len(new))
                at = np.concatenate([at[easy], at[~easy]])
                self.known = np.insert(self.known, place[new], hashes[new])
                self.numbers = np.insert(self.numbers, place[new], entry[new])
                size = (end - start)[at]
                if lower is None and self.normalizer:
                    lower = np.where(latin & (data <= 0x9E), data + np.uint8(0x20), th.LOWER_ASCII[data])
                n = int(easy.sum())
                some = self._merge(th.gather(lower if self.normalizer else data, start[at[:n]], size[:n]), size[:n])
                spans = zip(start[at[n:]].tolist(), end[at[n:]].tolist())
                rest = self._encode_words([raw[a:b].decode() for a, b in spans], not len(whole) and not special)
                ids, sizes = (np.concatenate(x) for x in zip(some, rest))
                self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
                self.ids = np.concatenate([self.ids, ids])
            begin, size = self.bounds[entry][where], (self.bounds[entry + 1] - self.bounds[entry])[where]
            total = np.concatenate([[0], np.cumsum(size)])
            yield row, th.gather(self.ids, begin, size), total[np.searchsorted(start, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        if self.library.decoder is None:
            return " ".join(map(self.text_of.__getitem__, ids.tolist()))
        return self.library.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=4)
def subwords(path: str) -> Subwords:
    """One per worker and file, so that its words stay known from task to task."""
    return Subwords(path)


def _encode(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = subwords(path)
        for batch in batches:
            for row, ids, first in codec.encode(batch["text"]):
                n = len(first) - 1
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, n),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids)),
                    pa.array([codec.decode(ids[a:b]) for a, b in zip(first[:-1], first[1:])], pa.string()),
                ], names=["doc_id", "ids", "decoded"])
    return run


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text, ...).

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library, readable on
    every executor.  ``ids`` are those that the library gives without added special tokens,
    truncation or padding, and ``decoded`` is their text.  Null and empty texts have no ids
    and decode to an empty text.
    """
    return docs.select("doc_id", "text").mapInArrow(_encode(tokenizer), "doc_id long, ids array<int>, decoded string")
