"""Token ids in a compact binary file format.

Ids are ranked by how often the corpus uses them, and ranks are stored in as
few whole bytes as they need (one to four). The byte counts, two bits a rank,
lie apart from the bytes themselves, so a reader looks up four lengths at a
time in a small table and finds every value with a running sum; numpy decodes
whole blocks without a loop.

A corpus is a folder with two Parquet tables. ``ranks`` maps ranks to ids.
``blocks`` holds the ids in ascending ``doc_id`` order: shard, block, doc_ids,
lengths (ids of each document), control and data. A block has whole documents
and at least one. Parquet carries the blocks, so the folder can lie in any
store that Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagscope.llm.columns import texts
from tagscope.llm.storage import partitions, stored, writing
from tagscope.llm.tokens import encoder

#: Ids after which a block is closed.
BLOCK = 1 << 18
#: The four lengths that a control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of unsigned 32-bit numbers."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), data[np.arange(4) <= extra[:, None]].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that pack_ranks() stored."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    stored_bytes = np.frombuffer(data, np.uint8)
    out = stored_bytes[starts].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        if not len(longer):
            break
        out[longer] |= stored_bytes[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def narrow(ids: bytes) -> bytes:
    """Ids of four bytes in two bytes each if all fit, after a byte that tells their width."""
    numbers = np.frombuffer(ids, "<u4")
    width = 2 if numbers.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def widen(stored_ids: bytes) -> np.ndarray:
    """The numbers that narrow() stored."""
    return np.frombuffer(stored_ids, f"<u{stored_ids[0]}", offset=1)


def write_corpus(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encodes every text, with ``end_id`` after each, into a new corpus folder.

    ``tokenizer`` is the path of a tokenizer file on every worker. Texts are
    tokenized once, into a table of the shared folder; ids are counted and
    ordered from there. Null and empty texts are their end id alone.
    """
    spark = docs.sparkSession
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [narrow(x + end) for x in encoder(tokenizer).encode(batch["text"].tolist())]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(np.concatenate([widen(x) for x in batch["ids"]])) if len(batch) else total[:0]
            total = np.pad(total, (0, max(0, len(new) - len(total))))
            total[: len(new)] += new
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "uses": total[used]})

    encoded = stored(texts(docs).mapInPandas(encode, "doc_id bigint, ids binary"), "token-ids")
    uses = encoded.select("ids").mapInPandas(count, "id bigint, uses bigint").groupBy("id").agg(F.sum("uses").alias("uses"))
    with writing(spark):
        counted = uses.toPandas()  # one number an id of the vocabulary
    ranked = counted.sort_values(["uses", "id"], ascending=[False, True])["id"].to_numpy()
    spark.createDataFrame([(i, int(x)) for i, x in enumerate(ranked)], "rank int, id bigint").coalesce(1).write.parquet(f"{folder}/ranks")
    rank = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))
    table = spark.sparkContext.broadcast(rank)

    def block(shard: int, number: int, doc_ids: list[int], ids: list[np.ndarray]) -> tuple:
        control, data = pack_ranks(table.value[np.concatenate(ids)])
        return shard, number, doc_ids, [len(x) for x in ids], control, data

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, size, doc_ids, ids, shard = 0, 0, [], [], 0
        names = ["shard", "block", "doc_ids", "lengths", "control", "data"]
        for batch in batches:
            for shard, doc_id, x in batch.itertuples(index=False):
                doc_ids.append(doc_id)
                ids.append(widen(x))
                size += len(ids[-1])
                if size >= BLOCK:
                    yield pd.DataFrame([block(shard, number, doc_ids, ids)], columns=names)
                    number, size, doc_ids, ids = number + 1, 0, [], []
        if ids:
            yield pd.DataFrame([block(shard, number, doc_ids, ids)], columns=names)

    ordered = encoded.repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "ids").mapInPandas(
        pack, "shard int, block int, doc_ids array<bigint>, lengths array<bigint>, control binary, data binary"
    )
    with writing(spark):
        blocks.write.parquet(f"{folder}/blocks")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One row a document, read from the files: doc_id, start (ids of all documents before it), ids (four bytes each)."""
    ranks = spark.read.parquet(f"{folder}/ranks").toPandas()  # one number an id of the vocabulary
    ids = np.zeros(len(ranks), "<u4")
    ids[ranks["rank"]] = ranks["id"]
    table = spark.sparkContext.broadcast(ids)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # A running total over one small row a block gives where each block starts.
    sizes = blocks.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    within = F.sum("size").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.withColumn("within", F.coalesce(within, F.lit(0))).join(shards.select("shard", F.coalesce(before, F.lit(0)).alias("before")), "shard")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.cumsum(row.lengths)
                data = table.value[unpack_ranks(row.control, row.data, int(ends[-1]))].tobytes()
                begins = ends - row.lengths
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.start + begins, "ids": [data[4 * a : 4 * b] for a, b in zip(begins, ends, strict=True)]})

    placed = blocks.join(starts.select("shard", "block", (F.col("before") + F.col("within")).alias("start")), ["shard", "block"])
    return placed.select("start", "doc_ids", "lengths", "control", "data").mapInPandas(unpack, "doc_id bigint, start bigint, ids binary")


def digests(corpus: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of what read_corpus() returned."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": [len(x) // 4 for x in batch["ids"]], "ids_crc32": [zlib.crc32(x) for x in batch["ids"]]})

    return corpus.mapInPandas(work, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
