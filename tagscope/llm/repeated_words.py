"""Removing passages of words that came earlier in the corpus.

A window of 20 words repeats if the same words start earlier: in a document
with a smaller id, or further up in the same one. Nearly all windows of a
corpus occur once, so the first pass only estimates. Every bundle of documents
counts its windows in a count-min sketch of two rows, and the sketches are
added up. A sum is never too small: a window whose smaller counter stands at
one occurs in no other bundle. The second pass compares only the windows that
may repeat, by 128-bit names, and so finds all repeats and no others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from tagscope.llm.columns import texts
from tagscope.llm.exchange import BLOCK, answered, blocks, bundled, slices, unpacked

WORDS = 20
#: Counters in each row of a slice's sketch, as a power of two.
COUNTERS = 24
#: Words whose hashes a worker keeps, and the longest of them.
CACHE, LONGEST = 300_000, 64
#: Odd factors of the two halves of a window's name.
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
BACK = np.array([pow(int(s), -1, 2**64) for s in STEPS], np.uint64)


class _Names(dict):
    """128-bit hashes of words."""

    def __missing__(self, word: bytes) -> bytes:
        name = xxhash.xxh3_128_digest(word)
        if len(word) <= LONGEST:
            if len(self) >= CACHE:
                self.clear()
            self[word] = name
        return name


_names = _Names()


def _powers(step: np.ndarray, n: int) -> np.ndarray:
    out = np.broadcast_to(step, (n, 2)).copy()
    out[:1] = 1
    return np.cumprod(out, axis=0)


class Windows:
    """The windows of a bundle's texts, equal ones side by side in ascending order of their names."""

    def __init__(self, doc_ids: np.ndarray, bundle: np.ndarray) -> None:
        self.tokens = [t.encode("utf-8", "surrogatepass").split() for t in bundle]  # bytes: ASCII white space only
        sizes = np.array([len(t) for t in self.tokens], np.int64)
        words = np.frombuffer(b"".join(map(_names.__getitem__, chain.from_iterable(self.tokens))), "<u8").reshape(-1, 2)
        self.ends = np.cumsum(sizes)
        n = max(0, len(words) - WORDS + 1)
        text = np.repeat(np.arange(len(sizes)), sizes)[:n]
        sums = np.concatenate((np.zeros((1, 2), np.uint64), np.cumsum(words * _powers(STEPS, len(words)), axis=0)))
        places = np.flatnonzero(np.arange(n) + WORDS <= self.ends[text])
        names = ((sums[WORDS:] - sums[:-WORDS]) * _powers(BACK, n))[places] if n else words[:0]
        order = np.argsort(names[:, 0], kind="stable")
        names = names[order]
        self.places, self.text = places[order], text[places[order]]
        #: Where a new name begins.
        self.starts = np.flatnonzero(np.concatenate((np.ones(1, bool), (names[1:] != names[:-1]).any(1)))) if len(names) else np.zeros(0, np.int64)
        self.names = names[self.starts]
        self.docs = np.asarray(doc_ids, np.int64)[self.text]
        #: The smallest document id with each name.
        self.first = np.minimum.reduceat(self.docs, self.starts) if len(names) else self.docs

    def repeated(self, before: np.ndarray) -> np.ndarray:
        """For each word of the bundle whether a repeated window covers it. ``before`` tells which names have a smaller document elsewhere."""
        name = np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.places))))
        again = np.zeros(len(name), bool)
        again[1:] = (name[1:] == name[:-1]) & (self.text[1:] == self.text[:-1])
        gone = self.places[again | before[name] | (self.docs > self.first[name])]
        marks = np.zeros((self.ends[-1] if len(self.ends) else 0) + 1, np.int64)
        marks[gone] += 1
        marks[gone + WORDS] -= 1
        return np.cumsum(marks)[:-1] > 0


def may_repeat(cells: np.ndarray) -> np.ndarray:
    """Which windows of a slice stand above one in both rows of the summed sketches."""
    out = np.ones(len(cells), bool)
    nth = np.arange(len(cells), dtype=np.int32)
    for row in np.ascontiguousarray(cells).view("<u4").reshape(-1, 2).T:
        cell = row >> np.uint32(32 - COUNTERS)
        last, several = np.zeros(1 << COUNTERS, np.int32), np.zeros(1 << COUNTERS, bool)
        last[cell] = nth
        several[cell[last[cell] != nth]] = True
        out &= several[cell]
    return out


def came_before(rows: np.ndarray) -> np.ndarray:
    """For rows of a window's name and a document id: whether the name has a smaller id in another row."""
    if not len(rows):
        return np.zeros(0, bool)
    order = np.lexsort((rows[:, 1], rows[:, 0]))
    names, docs = rows[order, :2], rows[order, 2].astype(np.int64)
    starts = np.flatnonzero(np.concatenate((np.ones(1, bool), (names[1:] != names[:-1]).any(1))))
    first = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(rows))))
    out = np.empty(len(rows), bool)
    out[order] = docs > first
    return out


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, n_words, n_removed, kept_sha256, kept (the words that are left, joined by single spaces).

    Words lie between ASCII white space and count as written. Null texts have
    none, and texts of fewer than 20 words stay whole. Rows that share a
    doc_id are not earlier than each other; each is only compared with smaller
    ids and with itself.
    """
    bundles = bundled(texts(docs))
    n = slices(bundles)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle, ids, own in batch.itertuples(index=False):
                w = Windows(ids, own)
                yield blocks(bundle, w.names[:, 0], n, np.ascontiguousarray(w.names[:, 1]))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle, ids, own, often in batch.itertuples(index=False):
                w, some = Windows(ids, own), unpacked(often)
                high, low = np.ascontiguousarray(w.names[some].T)
                yield blocks(bundle, high, n, high, low, w.first[some])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, own, often, earlier in batch.itertuples(index=False):
                w = Windows(ids, own)
                before = np.zeros(len(w.names), bool)
                before[np.flatnonzero(unpacked(often))] = unpacked(earlier)
                gone = np.split(w.repeated(before), w.ends[:-1])
                left = [b" ".join(compress(t, (~g).tolist())) for t, g in zip(w.tokens, gone, strict=True)]
                yield pd.DataFrame({
                    "doc_id": ids,
                    "n_words": [len(t) for t in w.tokens],
                    "n_removed": [int(g.sum()) for g in gone],
                    "kept_sha256": [hashlib.sha256(x).hexdigest() for x in left],
                    "kept": [x.decode("utf-8", "surrogatepass") for x in left],
                })

    often = answered(bundles.select("bundle", "doc_ids", "texts").mapInPandas(count, BLOCK), lambda x: may_repeat(x[:, 0]), 1, "often")
    asked = bundles.join(often, "bundle").select("bundle", "doc_ids", "texts", "often").mapInPandas(ask, BLOCK)
    earlier = answered(asked, came_before, 3, "earlier")
    both = bundles.join(often, "bundle", "left").join(earlier, "bundle", "left")
    return both.select("doc_ids", "texts", "often", "earlier").mapInPandas(finish, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
