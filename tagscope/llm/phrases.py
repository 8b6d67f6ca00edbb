"""Collocations: phrases of two to five words that the corpus uses as one.

Frequent phrases are found by partitioning. Each language is mined in shards, each
completely, with a support lowered to the shard's share of the language: a
phrase that is frequent overall reaches that share in one shard at least. In a
shard, a longer phrase is counted only where both its shorter ends are frequent
there. What the shards report is added up; with what each silent shard could
hide at most, it tells which phrases may be frequent overall. A second pass
counts exactly those, over all texts.

The more shards there are, the less each can leave out: with more shards than
the support, every phrase is reported once. Results stay equal, but let the
support grow with the corpus where the work matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagscope.llm.columns import texts
from tagscope.llm.storage import stored

LONGEST = 5
#: Bytes of text in a shard, about, and at most.
SHARD, MOST = 32_000_000, 64_000_000
#: Bits of the filter that tells the second pass what to count, as a power of two. Its size doesn't grow with the corpus.
FILTER = 27
STEP = 0x9E3779B97F4A7C15
#: A-Z in lower case, every sign that ends a piece as a full stop, and tabs as spaces.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class Shard:
    """Texts of one language as numbered words; 0 stands between pieces."""

    def __init__(self, lang: str, parts: list[bytes]) -> None:
        numbers = _Numbers({b".": 0})
        self.words = np.concatenate([np.fromiter(map(numbers.__getitem__, (part + b".").replace(b".", b" . ").split()), np.int32) for part in parts])
        self.names = list(numbers)
        self._hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.names), np.uint64, len(self.names))
        self._salt = np.uint64(xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass")))

    def hashes(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the phrases of ``n`` words at the given places."""
        out = np.full(len(at), self._salt)
        for k in range(n):
            out += self._hashes[self.words[at + k]] * np.uint64(pow(STEP, k + 1, 2**64))
        return out

    def frequent(self, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(hashes, counts) of all phrases used at least ``least`` times, by length."""
        codes = self.words.astype(np.int64)
        at, keys = np.flatnonzero(codes), codes[codes > 0]
        for n in range(1, LONGEST + 1):
            _, first, code, uses = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            kept = uses >= least
            yield self.hashes(at[first[kept]], n), uses[kept]
            codes = np.full(len(self.words), -1, np.int64)
            codes[at] = np.where(kept[code], code, -1)
            at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))  # both ends of the longer phrase are frequent
            keys = codes[at] * (len(uses) + 1) + codes[at + 1]

    def counted(self, bits: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
        """(phrases, counts) of all phrases that the filter holds, by length."""
        at = np.flatnonzero(self.words)
        for n in range(1, LONGEST + 1):
            hashes = self.hashes(at, n)
            place = hashes >> np.uint64(64 - FILTER)
            held = bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
            at = at[held]
            _, first, uses = np.unique(hashes[held], return_index=True, return_counts=True)
            yield [b" ".join([self.names[w] for w in self.words[p : p + n]]).decode("utf-8", "surrogatepass") for p in at[first]], uses
            at = at[:-1][np.diff(at) == 1]


def _cut(text: str) -> Iterator[bytes]:
    """A text's pieces in lower case, divided by full stops; very long texts in several parts."""
    data, at = text.encode("utf-8", "surrogatepass").translate(PIECES), 0
    while len(data) - at > SHARD and (end := data.find(b".", at + SHARD // 2)) >= 0:
        yield data[at:end]
        at = end
    yield data[at:]


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, int, Shard]]:
    """(language, its bytes in the corpus, bytes in the shard, shard) for all of a task's texts."""
    held: dict[str, list[bytes]] = {}
    totals: dict[str, int] = {}
    size = 0

    def release() -> Iterator[tuple[str, int, int, Shard]]:
        while held:
            lang, parts = held.popitem()
            yield lang, totals[lang], sum(map(len, parts)), Shard(lang, parts)

    for batch in batches:
        for lang, total, text in zip(batch["lang"], batch["total"].tolist(), batch["text"], strict=True):
            totals[lang] = total
            for part in _cut(text):
                if size + len(part) > MOST:
                    yield from release()
                    size = 0
                held.setdefault(lang, []).append(part)
                size += len(part)
    yield from release()


def frequent_phrases(docs: DataFrame, support: int = 100) -> DataFrame:
    """lang, phrase, uses: every phrase of up to five words with at least ``support`` uses in its language.

    The row with the empty phrase tells how many words the language has.
    """
    own = texts(docs.withColumn("lang", F.coalesce(F.col("lang").cast("string"), F.lit("und"))), "lang")
    # Each language lies in as few shards as hold it, all alike, so that the support in a shard stays high.
    sizes = own.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("total")).withColumn("shards", F.greatest(F.lit(1), F.round(F.col("total") / SHARD)).cast("int"))
    sizes = stored(sizes.withColumn("end", F.sum("shards").over(Window.orderBy("lang"))), "language-sizes")  # a row a language
    shard = F.col("end") - 1 - F.pmod(F.xxhash64("doc_id"), "shards")
    own = own.join(sizes, "lang").repartitionById(int(sizes.agg(F.max("end")).first()[0] or 1), shard.cast("int")).select("lang", "total", "text")

    def mine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, total, size, shard in _shards(batches):
            least = max(1, -(-support * size // max(1, total)))
            yield pd.DataFrame({"lang": [lang], "phrase": [None], "uses": [least - 1]}).astype({"phrase": "Int64"})
            for hashes, uses in shard.frequent(least):
                yield pd.DataFrame({"lang": lang, "phrase": pd.array(hashes.view(np.int64), "Int64"), "uses": uses - (least - 1)})

    found = own.mapInPandas(mine, "lang string, phrase long, uses long").groupBy("lang", "phrase").agg(F.sum("uses").alias("uses"))
    found = stored(found, "found-in-shards")
    hidden = found.filter("phrase is null").select("lang", F.col("uses").alias("hidden"))
    likely = found.filter("phrase is not null").join(hidden, "lang").filter(F.col("uses") + F.col("hidden") >= support)
    place = F.shiftrightunsigned("phrase", 64 - FILTER) + 1
    rows = likely.groupBy(F.bitmap_bucket_number(place).alias("nth")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # FILTER bits at most
    bits = np.zeros(1 << FILTER >> 3, np.uint8)
    for r in rows:
        bits[(r["nth"] - 1) * 4096 : r["nth"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, _, _, shard in _shards(batches):
            yield pd.DataFrame({"lang": [lang], "phrase": [""], "uses": [np.count_nonzero(shard.words)]})
            for phrases, uses in shard.counted(shared.value):
                yield pd.DataFrame({"lang": lang, "phrase": pd.Series(phrases, dtype=object), "uses": uses})

    counts = own.mapInPandas(count, "lang string, phrase string, uses long").groupBy("lang", "phrase").agg(F.sum("uses").alias("uses"))
    return counts.filter((F.col("uses") >= support) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, support: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language (``lang``; null counts as ``und``) whose words belong together most.

    Returns lang, rank, phrase, a (uses), l and r (uses of the two parts at the
    weakest cut), n (words of the language) and score, floor(1000*a*n/(l*r)).
    Phrases lie within pieces between the signs ``.,;:!?`` and line breaks. A
    phrase whose every use is part of one longer phrase is left out. Null and
    empty texts have no words.
    """
    frequent = stored(frequent_phrases(docs, support), "frequent-phrases")
    words = F.split("phrase", " ")
    known = frequent.filter("phrase <> ''").withColumn("size", F.size(words))
    longer = known.filter("size > 2")
    inside = [longer.select("lang", F.array_join(F.slice(words, start, F.col("size") - 1), " ").alias("phrase"), F.col("uses").alias("a")) for start in (1, 2)]
    candidates = known.filter("size > 1").select("lang", "phrase", "size", F.col("uses").alias("a")).join(inside[0].union(inside[1]), ["lang", "phrase", "a"], "left_anti")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ")).withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " "))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("uses").alias(name)), ["lang", side])
    cuts = cuts.join(frequent.filter("phrase = ''").select("lang", F.col("uses").alias("n")), "lang")
    a, n, left, right = (F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r"))
    cuts = cuts.withColumn("over", a * n * F.lit(1000).cast("decimal(4,0)")).withColumn("under", left * right).withColumn("score", F.expr("over div under"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
