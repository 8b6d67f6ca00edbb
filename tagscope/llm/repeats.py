"""Removing passages that other documents have already.

A passage repeats if all its 50-byte strings also start in a document with a
smaller id. The strings are compared in suffix arrays, but no suffix array
holds the corpus. Every 50-byte string has a key, the smallest hash among its
20-byte strings, which only its content decides; neighbouring strings mostly
share it. A text is cut into segments of one key, and only segments whose key
occurs in several documents are gathered, by key, where equal strings must meet.

There the distinct segments are sorted as suffix arrays in two stages: only the
suffixes that are smaller than their successors are sorted directly; scanning
the buckets of the first bytes in order puts all others into their places.
Neighbours with 50 bytes in common are equal strings, and the smallest document
id among them tells what the others repeat.

A frequent phrase in ever new surroundings gives its key a new segment each
time. Keys with many segments are not sorted in one place: their strings are
spread over all tasks by a hash of their own 50 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.columns import texts
from tagscope.llm.storage import partitions, stored

LENGTH, KEY = 50, 20
#: Strings in a segment at most, so that they fit the bits of a number.
RUN = 60
#: Bytes that are hashed or sorted at once; single texts and keys may be longer.
TOGETHER = 1_000_000
#: Segments of one key that are sorted together at most.
MANY = 10_000
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 2**64))


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def keys(data: np.ndarray) -> np.ndarray:
    """The key of the 50-byte string at each place of at least 50 bytes."""
    with np.errstate(over="ignore"):
        powers = np.full(len(data), STEP)
        powers[0] = 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * np.cumprod(powers))))
        powers[1:] = BACK
        x = (sums[KEY:] - sums[:-KEY]) * np.cumprod(powers)[: len(data) - KEY + 1]
        x = (x ^ x >> np.uint64(32)) * STEP
    x ^= x >> np.uint64(29)
    for width in (1, 2, 4, 8):
        x = np.minimum(x[:-width], x[width:])
    rest = LENGTH - KEY + 1 - 16
    return np.minimum(x[:-rest], x[rest:])


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """key, doc_id and place of every segment; a place is its first byte * 64 + its number of strings."""
    for batch in batches:
        data = [_bytes(t) for t in batch["text"]]
        sizes = np.array([len(d) for d in data], np.int64)
        for part in np.split(np.arange(len(data)), np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1):
            joined = np.frombuffer(b"".join([data[i] for i in part]), np.uint8)
            if len(joined) < LENGTH:
                continue
            found = keys(joined)
            ends = np.cumsum(sizes[part])
            doc = np.searchsorted(ends, np.arange(len(found)), "right")
            inside = np.arange(len(found)) + LENGTH <= ends[doc]
            new = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]) | (doc[1:] != doc[:-1]))))
            runs = np.add.reduceat(inside.astype(np.int64), new)
            new, runs = new[runs > 0], runs[runs > 0]
            pieces = -(-runs // RUN)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, run = np.repeat(new, pieces) + nth * RUN, np.minimum(np.repeat(runs, pieces) - nth * RUN, RUN)
            d = doc[first]
            yield pd.DataFrame({"key": found[first].view(np.int64), "doc_id": batch["doc_id"].to_numpy()[part][d], "place": (first - (ends - sizes[part])[d]) * 64 + run})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of shared segments; equal ones of a batch travel once, with the smallest document id."""
    for batch in batches:
        rows, seen = [], set()
        for doc_id, text, pairs in batch.sort_values("doc_id").itertuples(index=False):
            data = _bytes(text)
            for pair in pairs:
                first, run = divmod(pair["place"], 64)
                segment = data[first : first + run + LENGTH - 1]
                name = xxhash.xxh3_64_intdigest(segment) - 2**63
                rows.append((pair["key"], name, None if name in seen else segment, doc_id, pair["place"]))
                seen.add(name)
        yield pd.DataFrame(rows, columns=["key", "name", "segment", "doc_id", "place"])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The places of ``text`` in the order of the suffixes there, by their first 50 bytes at least."""
    text = np.append(text, np.uint8(0))  # an end below all others, so that it can start the scan
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger.
    changes = np.append(text[1:] != text[:-1], True)
    following = np.minimum.accumulate(np.where(changes, np.arange(n), n)[::-1])[::-1]
    smaller = np.append(text, np.uint8(255))[following + 1] > text[following]
    direct = np.flatnonzero(smaller)
    padded = np.concatenate((text, np.zeros(LENGTH, np.uint8)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(windows).view(f"S{LENGTH}").ravel(), kind="stable")]
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        placed = waiting[byte]
        last = np.concatenate(placed) if placed else np.zeros(0, np.int64)
        while len(last := last[last > 0] - 1):  # runs of one byte
            last = last[(text[last] == byte) & ~smaller[last]]
            placed.append(last)
        bucket = np.concatenate((*placed, direct[edges[byte] : edges[byte + 1]]))
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        starts = np.flatnonzero(np.diff(text[before], prepend=-1) != 0) if len(before) else []
        for part in np.split(before, starts[1:]) if len(before) else []:
            waiting[text[part[0]]].append(part)
    order = np.concatenate(out)
    return order[order < n - 1]


def repeated(segments: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each segment a number whose bit i tells that its string at byte i is also in a segment with a smaller owner."""
    text = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    segment = np.repeat(np.arange(len(segments)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_order(text)
    order = order[offset[order] + LENGTH <= sizes[segment[order]]]
    # Common prefixes of neighbours, eight bytes at a time.
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    words = np.ascontiguousarray(words).view("<u8").ravel()
    same = np.ones(max(0, len(order) - 1), bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        some = np.flatnonzero(same)
        same[some] = words[order[some] + k] == words[order[some + 1] + k]
    starts = np.flatnonzero(np.append(True, ~same))
    owner = owners[segment[order]]
    first = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(order))))
    hit = order[first < owner]
    out = np.zeros(len(segments), np.int64)
    np.bitwise_or.at(out, segment[hit], np.int64(1) << offset[hit])
    return out


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """name, owner (smallest document id) and bits of each distinct segment. Rows come sorted by key, so a key's segments meet."""

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id").drop_duplicates("name")
        return pd.DataFrame({"name": rows["name"], "owner": rows["doc_id"], "bits": repeated(rows["segment"].tolist(), rows["doc_id"].to_numpy())})

    held, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += int(batch["segment"].str.len().sum())
        if size >= TOGETHER:
            rows = pd.concat(held)
            open_ = rows["key"] == rows["key"].iloc[-1]
            if not open_.all():
                yield solve(rows[~open_])
            # What stays is one key: equal segments count once.
            held = [rows[open_].sort_values("doc_id").drop_duplicates("name")]
            size = int(held[0]["segment"].str.len().sum())
    if held:
        yield solve(pd.concat(held))


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A 128-bit hash of every 50-byte string of each segment."""
    for batch in batches:
        rows = [(name, owner, i, xxhash.xxh3_128_digest(segment[i : i + LENGTH])) for name, owner, segment in batch.itertuples(index=False) for i in range(len(segment) - LENGTH + 1)]
        yield pd.DataFrame(rows, columns=["name", "owner", "nth", "string"])


def _spread(segments: DataFrame) -> DataFrame:
    """What ``_compare`` finds, by grouping single strings, so that no task needs all segments of a key."""
    owned = stored(segments.groupBy("name").agg(F.min("doc_id").alias("owner"), F.first("segment").alias("segment")), "owned")
    strings = stored(owned.mapInPandas(_strings, "name bigint, owner bigint, nth int, string binary"), "strings")
    first = strings.groupBy("string").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).filter("first < last")
    hit = strings.join(first, "string").filter("first < owner").groupBy("name").agg(F.expr("bit_or(shiftleft(1L, nth))").alias("bits"))
    return owned.join(hit, "name", "left").select("name", "owner", F.coalesce("bits", F.lit(0)).cast("long").alias("bits"))


def _removed(data: bytes, marks: list) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and in how many runs."""
    starts = np.zeros(len(data) + 1, np.int64)
    places, bits = (np.fromiter((m[k] for m in marks), np.int64, len(marks))[:, None] for k in ("place", "bits"))
    nth = np.arange(RUN)
    at = (places // 64 + nth)[(bits >> nth & 1 > 0) & (nth < places % 64)]  # each string lies in one segment: no place twice
    starts[at] += 1
    starts[at + LENGTH] -= 1
    gone = np.cumsum(starts)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, marks in batch.itertuples(index=False):
            data = _bytes(text)
            left, n, runs = (data, 0, 0) if marks is None else _removed(data, marks)
            rows.append((doc_id, len(data), n, runs, hashlib.sha256(left).hexdigest(), left))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (the bytes that are left).

    Texts count as UTF-8 bytes; a cut may fall inside a character. The first
    document with a passage keeps it. Null texts are empty, and texts of fewer
    than 50 bytes stay whole.
    """
    n = partitions(docs.sparkSession)
    own = texts(docs)
    segments = own.mapInPandas(_segments, "key bigint, doc_id bigint, place bigint")
    several = segments.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low <> high")
    shared = segments.join(stored(several.select("key"), "shared-keys"), "key")
    places = stored(shared.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("places")), "places")
    cut = stored(own.join(places, "doc_id").mapInPandas(_cut, "key bigint, name bigint, segment binary, doc_id bigint, place bigint"), "segments")
    distinct = cut.filter("segment is not null").select("key", "name", "segment", "doc_id")
    frequent = stored(distinct.groupBy("key").count().filter(F.col("count") > MANY).select("key"), "frequent-keys")
    if frequent.isEmpty():
        few, many = distinct, None
    else:  # at most one key for MANY segments, so every task can know them
        few, many = (distinct.join(F.broadcast(frequent), "key", how) for how in ("left_anti", "left_semi"))
    found = few.repartition(n, "key").sortWithinPartitions("key").mapInPandas(_compare, "name bigint, owner bigint, bits bigint")
    found = stored(found if many is None else found.union(_spread(many)), "repeats")
    # A segment's first owner repeats what others had before; all later documents repeat the whole segment.
    marked = cut.select("name", "doc_id", "place").join(found, "name").withColumn("bits", F.expr("if(doc_id > owner, -1L, bits)")).filter("bits <> 0")
    marks = marked.groupBy("doc_id").agg(F.collect_list(F.struct("place", "bits")).alias("marks"))
    return own.join(marks, "doc_id", "left").mapInPandas(_finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
