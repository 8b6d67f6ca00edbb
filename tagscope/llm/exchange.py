"""Comparing what bundles of documents hold, without moving it row by row.

Texts are read in bundles of some megabytes. Each bundle writes what it wants
to compare as sorted binary blocks, one for each slice of the hash space. All
blocks of a slice meet in one task, which answers every bundle with one bit an
entry. A bundle brings equal things once, so however often a passage occurs, a
slice holds it at most once a bundle; slices grow in number with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.storage import stored

#: Characters of text in a bundle; a longer text has one of its own.
BUNDLE = 2_000_000
#: Characters of text for each slice of the hash space.
SLICE = 24_000_000
BLOCK = "slice long, bundle long, data binary"


def _bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first, n = TaskContext.get().partitionId() << 33, 0
    ids: list[int] = []
    texts: list[str] = []
    size = 0

    def row() -> pd.DataFrame:
        return pd.DataFrame({"bundle": [first + n], "size": [size], "doc_ids": [ids], "texts": [texts]})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
            if ids and size + len(text) > BUNDLE:
                yield row()
                ids, texts, size, n = [], [], 0, n + 1
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
    if ids:
        yield row()


def bundled(texts: DataFrame) -> DataFrame:
    """Documents (doc_id, text) as a written table of bundles: bundle, size, doc_ids, texts."""
    return stored(texts.select("doc_id", "text").mapInPandas(_bundle, "bundle long, size long, doc_ids array<long>, texts array<string>"), "bundles")


def slices(bundles: DataFrame) -> int:
    """How many slices keep the work of one task bounded."""
    return 1 + (bundles.agg(F.sum("size")).first()[0] or 0) // SLICE


def blocks(bundle: int, names: np.ndarray, n: int, *columns: np.ndarray) -> pd.DataFrame:
    """The entries of ``columns`` (8 bytes a row in each) as one block for each of ``n`` slices of the ascending ``names``."""
    which = (names >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(which, prepend=np.uint64(n)))
    data = np.column_stack([c.view("<u8") for c in columns])
    return pd.DataFrame({"slice": which[starts].astype(np.int64), "bundle": bundle, "data": [p.tobytes() for p in np.split(data, starts[1:])] if len(starts) else []})


def answered(asked: DataFrame, answer: Callable[[np.ndarray], np.ndarray], width: int, name: str) -> DataFrame:
    """bundle, and as ``name`` the packed answers to all its entries, in the order of the bundle's blocks.

    ``answer`` takes all entries of a slice, ``width`` columns of 8 bytes, and returns a boolean for each.
    """

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        ends = np.cumsum(rows["data"].str.len().to_numpy() // (8 * width))
        found = answer(np.frombuffer(b"".join(rows["data"]), "<u8").reshape(-1, width))
        bits = [np.packbits(part).tobytes() for part in np.split(found, ends[:-1])]
        return pd.DataFrame({"slice": rows["slice"], "bundle": rows["bundle"], "n": np.diff(ends, prepend=0), "bits": bits})

    bits = asked.groupBy("slice").applyInPandas(solve, "slice long, bundle long, n long, bits binary")
    return stored(bits.groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("slice", "n", "bits"))).alias(name)), name)


def unpacked(answers: list | None) -> np.ndarray:
    """A bundle's answers, one boolean an entry."""
    parts = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in (answers if answers is not None else [])]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)
