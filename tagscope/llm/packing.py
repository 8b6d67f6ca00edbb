"""Packing documents into training windows of a fixed number of tokens.

Every document becomes its token ids and an end id. Full windows are cut from
long documents as they are. What is left is cut into short pieces, and pieces
are gathered until they fill a group of windows almost to the brim; the group
is then divided evenly by multiway differencing (Karmarkar and Karp): each
piece starts as a partial partition of its own, and the two partitions with the
largest imbalance are merged so that the fullest windows of one meet the
emptiest of the other, until one partition is left. If a window is over its
capacity, the group is divided anew over one more window.

Each task packs its own documents, a bounded group at a time; nothing is
shuffled, and only the last group of a task can be far from full.
"""

from __future__ import annotations

import heapq
import itertools
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tagscope.llm.columns import texts
from tagscope.llm.tokens import encoder

WINDOW = 2048
#: Windows that are packed together, the longest piece, and the share of a group that is left free so that an even division fits.
GROUP, PIECE, FREE = 64, 512, 0.003
SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def divide(sizes: list[int], windows: int) -> list[list[int]]:
    """Indices of ``sizes`` in ``windows`` lists with nearly equal sums. No sizes: empty lists."""
    order = itertools.count()
    # A partition: its windows from the fullest to the emptiest, as (sum, members), members being nested pairs.
    heap = [(-n, next(order), [(n, i), *[(0, None)] * (windows - 1)]) for i, n in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(a + b, y if x is None else x if y is None else (x, y)) for (a, x), (b, y) in zip(one, reversed(other), strict=True)]
        merged.sort(key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], next(order), merged))
    out = []
    for _, members in heap[0][2] if heap else [(0, None)] * windows:
        found, open_ = [], [members]
        while open_:
            x = open_.pop()
            if isinstance(x, tuple):
                open_ += x
            elif x is not None:
                found.append(x)
        out.append(found)
    return out


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``sizes`` in as few windows as an even division allows, none over ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = divide(sizes, windows)
        if max(sum(sizes[i] for i in w) for w in found) <= capacity:
            return found
        windows += 1


class _Packer:
    """Gathers the pieces of one task and yields rows of SCHEMA."""

    def __init__(self, capacity: int, task: int) -> None:
        self.capacity, self.free, self.sequence = capacity, 0, itertools.count(task << 40)
        self.room = round(GROUP * capacity * (1 - FREE))
        self.waiting: list[tuple[int, int, int, int, int]] = []
        self.free = self.room

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        """Takes a document's ids, four bytes each."""
        n, at = len(ids) // 4, 0
        while at < n:
            length = self.capacity if n - at >= self.capacity else min(n - at, PIECE, self.free)
            piece = (doc_id, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), n)
            at += length
            if length == self.capacity:
                yield (*piece, next(self.sequence), 0)
                continue
            self.waiting.append(piece)
            self.free -= length
            if not self.free:
                yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        for members in pack([p[2] for p in self.waiting], self.capacity) if self.waiting else []:
            sequence, offset = next(self.sequence), 0
            for i in members:
                yield (*self.waiting[i], sequence, offset)
                offset += self.waiting[i][2]
        self.waiting, self.free = [], self.room


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """One row a piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer file on every worker. Null and
    empty texts are their end id alone. An empty table packs into no rows.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    end = end_id.to_bytes(4, "little")

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(window, TaskContext.get().partitionId())
        for batch in batches:
            found = encoder(tokenizer).encode(batch["text"].tolist())
            yield pd.DataFrame([row for d, ids in zip(batch["doc_id"], found, strict=True) for row in packer.add(d, ids + end)], columns=names)
        yield pd.DataFrame(packer.flush(), columns=names)

    return texts(docs).mapInPandas(work, SCHEMA)
