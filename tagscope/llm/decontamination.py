"""Finding benchmark passages inside training documents.

A window is 13 consecutive words of a benchmark item (the whole item if it is
shorter). A document word inside any occurrence of a window is hit.

The benchmark becomes a broadcast hash table of short word blocks, taken at
every position of every item. A document is cut into back-to-back blocks of
the same length, and only those are looked up: an occurrence of a window of
w words always holds one whole block of (w + 1) // 2 words, wherever it
starts, so a seventh of the lookups finds every occurrence. All windows that
hold a block lie within a block's length of it, so only these words travel with
it, however long the text. A found block fixes how item and document line up;
the words around it are then compared one by one, which gives the exact hit words.
Everything runs as Spark SQL expressions in one pass over the text; only one
small row a document, and one a hit, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.columns import ascii_lower, drop_ids, texts

WINDOW = 13
#: Benchmark characters up to which its block table, about 40 bytes for each, is sent to every executor; beyond, blocks are shuffled.
BROADCAST_CHARS = 4_000_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _plain(text: Column) -> Column:
    """The words of a text, lower-cased (A-Z) and joined by single spaces."""
    return F.btrim(F.regexp_replace(ascii_lower(text), NOT_WORD, " "))


def _blocks(benchmark: DataFrame, window: int) -> DataFrame:
    """The different blocks of the items: block, item_id, item_part (the block and up to its length of words on both sides), item_lead (words before it), w (window length), m (block length)."""
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), _plain(F.col("text").cast("string")).alias("plain"))
        .filter("item_id is not null and plain <> ''")
        .distinct()
        .select("item_id", F.split("plain", " ").alias("item"))
        .withColumn("w", F.least(F.size("item"), F.lit(window)))
        .withColumn("m", F.expr("(w + 1) div 2").cast("int"))
    )
    # Cut before the rows are spread, so that none carries its item.
    parts = F.expr(
        "transform(sequence(0, size(item) - m), at -> struct("
        "array_join(slice(item, at + 1, m), ' ') as block,"
        "array_join(slice(item, greatest(at - m, 0) + 1, least(at, m) + 2 * m), ' ') as item_part,"
        "least(at, m) as item_lead))"
    )
    return items.select("item_id", "w", "m", F.explode(parts).alias("part")).select("part.*", "item_id", "w", "m").distinct()


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row a document: doc_id, n_words, n_hit (words hit), items (sorted ids of the items with occurrences).

    Null and empty texts have no words and no hits; items without words or id
    are skipped; repeated items count once. An empty benchmark hits nothing.
    """
    table = _blocks(benchmark, window)
    lengths = sorted(r.m for r in table.select("m").distinct().collect()) or [1]  # at most (window + 1) / 2 values
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size <= BROADCAST_CHARS:
        table = F.broadcast(table)
    # The last block of a text may be shorter; it equals none of the table, but its words follow the block before.
    cut = [F.expr(f"regexp_extract_all(plain, '[^ ]++(?: [^ ]++){{0,{m - 1}}}+', 0)").alias(f"cut_{m}") for m in lengths]
    around = [
        F.expr(f"transform(cut_{m}, (b, i) -> struct(i * {m} as start, if(i = 0, 0, {m}) as lead, b as block, concat_ws(' ', get(cut_{m}, i - 1), b, get(cut_{m}, i + 1)) as part))")
        for m in lengths
    ]
    looked_up = (
        texts(docs)
        .select("doc_id", _plain(F.col("text")).alias("plain"))
        .select("doc_id", F.expr("if(plain = '', 0, length(plain) - length(replace(plain, ' ', '')) + 1)").cast("long").alias("n_words"), *cut)
        .select("doc_id", "n_words", F.posexplode_outer(F.concat(*around)).alias("nth", "cut"))
        .select("doc_id", "n_words", "nth", "cut.*")
        .join(table.drop("m"), "block", "left")
        .filter("item_id is not null or nth is null or nth = 0")
    )
    # Both parts start as many words before the block as the shorter lead has.
    lined_up = looked_up.withColumn("before", F.least("lead", "item_lead")).select(
        "doc_id", "n_words", "item_id", "w",
        (F.col("start") - F.col("before")).alias("first"),
        F.expr("slice(split(part, ' '), lead - before + 1, size(split(part, ' ')))").alias("words"),
        F.expr("slice(split(item_part, ' '), item_lead - before + 1, size(split(item_part, ' ')))").alias("item"),
    )
    same = F.expr("array_join(zip_with(words, item, (x, y) -> if(x <=> y, '1', '0')), '')")
    hit = F.expr(
        "filter(sequence(0, length(same) - 1), i -> "
        "instr(substring(same, greatest(i - w + 2, 1), i + w - greatest(i - w + 1, 0)), repeat('1', w)) > 0)"
    )
    hits = (
        lined_up.withColumn("same", F.when(F.col("item_id").isNotNull(), same))
        .withColumn("hit", F.when(F.col("item_id").isNotNull(), F.transform(hit, lambda i: (i + F.col("first")).cast("int"))))
        .select("doc_id", "n_words", F.when(F.size("hit") > 0, F.struct("item_id", "hit")).alias("found"))
    )
    return hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("found").alias("found")).select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(F.flatten("found.hit"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("found.item_id")).alias("items"),
    )


def contaminated() -> Column:
    """Whether a scanned document counts as contaminated: at least a twentieth of its words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return drop_ids(docs, scan(docs, benchmark, window).filter(contaminated()))
