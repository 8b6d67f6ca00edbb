"""Near-duplicate documents by min-max hashing.

A document is the set of its 5-word shingles. Under each random hash both the
smallest and the largest value are kept, so half the hashes give a signature of
the same length, and both halves estimate set similarity without bias.
Signatures are cut into bands; documents that agree in a band are candidates.

Equal sets are one class first and travel once. In each band's bucket all
classes are compared with its best-connected member, which links most of a
group in as many comparisons as it has members. Where a bucket still holds
several components, pairs between them are open. Most are ruled out by how
their documents differ from the bucket's centre: two that are alike must share
many of these differences, which edits of their own prevent. The rest are
compared, so no candidate is lost and no group is expanded into all its pairs.
Every link is confirmed on the full sets. Components are found by passing the
smallest id along links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.columns import keep_ids, texts
from tagscope.llm.storage import stored

WORDS = 5
#: Bands and values in each; two values a hash. Sets 80% alike share a band with a chance above 0.9999.
BANDS, ROWS = 28, 5
#: Words whose hashes a worker keeps.
CACHE = 300_000
#: Shingles that a worker keeps of documents compared before.
HELD = 4_000_000
#: Documents hashed at once.
TOGETHER = 256
_RANDOM = np.random.default_rng(20090101)
FACTORS = _RANDOM.integers(1, 2**63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = _RANDOM.integers(1, 2**63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = _WordHashes()


def shingles(text: str) -> np.ndarray:
    """The hashes of a text's shingles, repeats included: one for each 5 consecutive words, one for all of fewer, none without words."""
    if len(_words) > CACHE:
        _words.clear()
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    n = max(len(words) - WORDS + 1, min(len(words), 1))
    out = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for k in range(min(WORDS, len(words))):
        out = out * STEP + hashes[k : k + n]
    return out ^ out >> np.uint64(29)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The band values of non-empty shingle sets, one row each."""
    joined = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    values = np.empty((len(sets), BANDS * ROWS), np.uint64)
    for k, factor in enumerate(FACTORS):
        hashed = (joined * factor >> np.uint64(32)).astype(np.uint32)
        values[:, 2 * k] = np.minimum.reduceat(hashed, starts)
        values[:, 2 * k + 1] = np.maximum.reduceat(hashed, starts)
    bands = (values.reshape(len(sets), BANDS, ROWS) * MIX).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * STEP
    return (bands ^ bands >> np.uint64(31)) * STEP


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), TOGETHER):
            part = batch.iloc[i : i + TOGETHER]
            sets = [np.unique(shingles(t)) for t in part["text"]]
            full = [s for s in sets if len(s)]
            bands = iter(signatures(full).view(np.int64).tolist() if full else [])
            yield pd.DataFrame({
                "doc_id": part["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [next(bands) if len(s) else None for s in sets],
            })


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) with size_a, size_b and both (shared shingles); if they are at least half alike, also ``apart``, the shingles that only one has."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets: dict[int, np.ndarray] = {}
        held = 0  # shingles in sets

        def of(doc_id: int, text: str) -> np.ndarray:
            nonlocal held
            if doc_id not in sets:
                if held > HELD:
                    sets.clear()
                    held = 0
                sets[doc_id] = np.unique(shingles(text))
                held += len(sets[doc_id])
            return sets[doc_id]

        for batch in batches:
            for i in range(0, len(batch), TOGETHER):
                rows = []
                for a, b, one, other in batch.iloc[i : i + TOGETHER].itertuples(index=False):
                    left, right = of(a, one), of(b, other)
                    both = len(np.intersect1d(left, right, assume_unique=True))
                    near = 3 * both >= len(left) + len(right)
                    rows.append((a, b, len(left), len(right), both, np.setxor1d(left, right, assume_unique=True).view(np.int64) if near else None))
                yield pd.DataFrame(rows, columns=["a", "b", "size_a", "size_b", "both", "apart"])

    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    own = stored(texts(keep_ids(docs.select("doc_id", "text"), needed)), "compared-texts")
    left = pairs.join(own.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
    both = left.join(own.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b").select("a", "b", "one", "other")
    return both.mapInPandas(compare, "a bigint, b bigint, size_a bigint, size_b bigint, both bigint, apart array<bigint>")


def _linked(percent: int) -> Column:
    """Whether compared documents are at least ``percent`` alike."""
    return 100 * F.col("both") >= percent * (F.col("size_a") + F.col("size_b") - F.col("both"))


def _differences(members: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """``members`` (bucket, node, component, centre) that can have a link to another component, with ``common`` and ``excess``.

    Let x and y differ from the centre in d(x) and d(y) shingles. They differ
    from each other in d(x) + d(y) less twice the differences they share, and a
    link allows (100 - percent) / (100 + percent) of their summed sizes. So
    twice the shared differences must reach excess(x) + excess(y), where
    excess is d less that part of the own size. ``common`` counts the
    differences from the centre that any other member has as well: no more can
    be shared. Both are null for members less than half like the centre.

    Two members that are linked to the centre are in one component, so such a
    member needs a partner that isn't. By the triangle inequality all partners
    of members near enough to the centre are at least half like it, and counted.
    """
    near = compared.filter("apart is not null").withColumnsRenamed({"a": "node", "b": "centre"}).join(members.select("node", "centre").distinct(), ["node", "centre"], "left_semi")
    owners = near.select("centre", "node", F.explode("apart").alias("shingle")).groupBy("centre", "shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    alone = owners.filter("n = 1").groupBy("centre", "node").agg(F.count("*").alias("alone"))
    apart = F.col("size_a") + F.col("size_b") - 2 * F.col("both")
    measured = near.join(alone, ["centre", "node"], "left").select(
        "centre",
        "node",
        (apart - F.coalesce("alone", F.lit(0))).alias("common"),
        # In parts of 100 + percent, to stay with whole numbers.
        (apart * (100 + percent) - (100 - percent) * F.col("size_a")).alias("excess"),
        _linked(150 - percent).alias("sure"),
        _linked(percent).alias("linked"),
    )
    least = measured.groupBy("centre").agg(F.min("excess").alias("any"), F.min(F.when(~F.col("linked"), F.col("excess"))).alias("unlinked"))
    partner = F.when(F.col("linked"), F.col("unlinked")).otherwise(F.col("any"))
    possible = F.coalesce(2 * (100 + percent) * F.col("common") >= F.col("excess") + partner, F.lit(False))
    checked = measured.join(least, "centre").select("centre", "node", "common", "excess", (~F.col("sure") | possible).alias("possible"))
    return members.join(checked, ["centre", "node"], "left").filter("possible is null or possible").select("bucket", "node", "component", "centre", "common", "excess")


def _several(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component."""
    buckets = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("bucket")
    return stored(members.join(buckets, "bucket"), "buckets")


def _reach(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """node, size (of its set), reach: the largest set that it can be linked with.

    A shingle that no other of these documents has is in no intersection. What
    is left bounds the intersection i, and a link needs
    100 * i >= percent * (size + other - i).
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                yield pd.DataFrame({"shingle": np.unique(shingles(text)).view(np.int64), "node": doc_id})

    own = texts(keep_ids(docs.select("doc_id", "text"), nodes.withColumnRenamed("node", "doc_id")))
    owners = own.mapInPandas(spread, "shingle bigint, node bigint").groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    alone = owners.filter("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    sizes = own.mapInPandas(_sizes, "node bigint, size bigint")
    shared = F.col("size") - F.coalesce("alone", F.lit(0))
    return sizes.join(alone, "node", "left").select("node", "size", (F.floor(shared * (100 + percent) / percent) - F.col("size")).alias("reach"))


def _sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["doc_id"], "size": [len(np.unique(shingles(t))) for t in batch["text"]]})


def components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node of the links (a, b)."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        # The label's own label is at least as small: taking it halves long chains.
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = stored(lower.join(further, "component", "left").select("node", F.least("component", "next").alias("component"), "before"), "components")
        labels = new.select("node", "component")
        if new.filter("component <> before").isEmpty():
            return labels


def group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row a document: doc_id, n_shingles (set size), component_id (smallest doc_id reachable by links), kept.

    Documents are linked if their shingle sets are at least ``percent`` alike;
    ``kept`` marks the one document of each group that stays. Null texts and
    texts without words have no shingles, are linked with nothing and stay.
    """
    signed = stored(texts(docs).mapInPandas(_sign, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"), "signatures")
    classes = stored(signed.filter("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n"), F.min("bands").alias("bands")), "classes")
    entries = classes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = stored(entries.join(shared, "bucket"), "buckets")
    company = buckets.groupBy("node").agg(F.sum("size").alias("company"))
    placed = stored(buckets.join(company, "node").select("bucket", "node", "n", "company"), "buckets")
    centres = stored(placed.groupBy("bucket").agg(F.max(F.struct("company", (-F.col("node")).alias("node"), "n")).alias("most")).select("bucket", (-F.col("most.node")).alias("b"), F.col("most.n").alias("n_b")), "centres")
    # With less than half the shingles of the other, no document is half like it; its text needn't travel.
    first = stored(placed.join(centres, "bucket").filter("node <> b and n <= 2 * n_b and n_b <= 2 * n").select(F.col("node").alias("a"), "b").distinct(), "pairs")
    compared = stored(_compared(first, docs), "compared")
    links = compared.filter(_linked(percent)).select("a", "b")

    # Where a bucket still holds several components, compare the pairs between them that its centre leaves possible.
    found = components(links)
    open_ = placed.join(centres.withColumnRenamed("b", "centre"), "bucket").filter("node <> centre").join(found, "node", "left")
    open_ = _several(open_.select("bucket", "node", F.coalesce("component", "node").alias("component"), "centre"))
    for _ in range(2):  # Once the members close to a centre are out, those further away share fewer differences.
        open_ = _several(_differences(open_.select("bucket", "node", "component", "centre"), compared, percent))
    reach = _reach(open_.select("node").distinct(), docs, percent)
    open_ = open_.join(reach, "node")
    smallest = open_.groupBy("bucket").agg(F.min("size").alias("smallest"))
    open_ = stored(open_.join(smallest, "bucket").filter("reach >= smallest"), "buckets")
    one, other = (open_.select("bucket", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "size", "reach", "common", "excess")]) for x in "ab")
    shared = F.coalesce(2 * (100 + percent) * F.least("common_a", "common_b") >= F.col("excess_a") + F.col("excess_b"), F.lit(True))
    between = one.join(other, "bucket").filter("node_a > node_b and component_a <> component_b and size_a <= reach_b and size_b <= reach_a").filter(shared)
    tested = first.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    more = stored(between.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct().join(tested, ["a", "b"], "left_anti"), "pairs")
    if not more.isEmpty():
        new = stored(_compared(more, docs).filter(_linked(percent)).select("a", "b"), "links")
        if not new.isEmpty():
            found = components(links.union(new))

    final = stored(classes.select("content", "node").join(found, "node", "left").select("content", F.coalesce("component", "node").alias("component")), "classes")
    return signed.select("doc_id", "n_shingles", "content").join(final, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept")
    )


def keep_one(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all columns."""
    return keep_ids(docs, group(docs, percent).filter("kept"))
