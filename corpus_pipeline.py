"""From raw documents to packed training windows.

STAGES lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents that it keeps, with the columns of ``documents``; the
last returns the pieces of the training windows. run() applies them to the
``documents`` table and writes every step's result as Parquet, so a lost
executor never repeats an earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.llm import decontamination, near_duplicates, packing, quality, secrets
from tagscope.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose 5-word shingles are at least 80% alike."""
    return near_duplicates.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that contain too much of the ``benchmark`` table."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passwords, keys and tokens out of the texts."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def training_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into windows of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", training_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training windows of an archive's ``documents``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
