"""Ready-made corpus jobs over an archive folder.

Each function takes ``(spark, data_dir)``, applies one operator to the whole
``documents`` table and returns one row a document (packing: one a piece).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.llm import decontamination, language_model, near_duplicates, packing, phrases, pseudonyms, quality, repeated_words, repeats, secrets, token_files, toxicity
from tagscope.sources import fresh_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.scan(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of each document and whether it stays in the corpus."""
    judged = quality.judge(_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")
    return judged.select("doc_id", *[f"quality.{n}" for n in names])


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of passwords, keys and tokens in each document."""
    found = _table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "checked")
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def _tokenizer(name: str) -> str:
    """A file of the tokenizer folder, which every machine has under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in a training window of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to corpus files, and tells what the files hold of each."""
    folder = fresh_path(spark, "corpus")
    token_files.write_corpus(_table(spark, data_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"))
    return token_files.digests(token_files.read_corpus(spark, folder))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document: 5-word shingle sets that are at least 85% alike."""
    return near_duplicates.group(_table(spark, data_dir, "documents"), percent=85)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal data, under the session's ``spark.tagscope.pseudonymKey``."""
    key = spark.conf.get("spark.tagscope.pseudonymKey", "unset")
    return pseudonyms.pseudonymize(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def _remainder(n: int) -> Column:
    """The remainder of the CRC-32 of a document's id, by which rows are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned without the held-out quarter of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    score = toxicity.scorer(docs, _table(spark, data_dir, "labels").filter(_remainder(4) != 2))
    return docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), score(F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model that never saw a held-out tenth."""
    return language_model.score(_table(spark, data_dir, "documents").select("doc_id", "text"), _remainder(10) == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of what is left."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in 20-word windows that came earlier, and a digest of what is left."""
    return repeated_words.remove_repeated_words(_table(spark, data_dir, "documents")).drop("kept")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
