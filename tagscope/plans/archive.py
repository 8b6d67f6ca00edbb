"""The archive folder: where the raw tables live and how they are loaded for a job.

An archive folder holds ``questions.parquet``, ``question_tags.parquet``,
``term_lists.parquet`` and, for the vector jobs, ``embeddings.parquet``.
A table may also be a CSV export, ``questions.csv`` and so on.
:class:`Archive` reads them by name and applies the standard preparation, so
every job starts from the same typed tables.

Tables are left in the partitions in which they are read. Filters and typing
happen at the scan, so only typed columns cross the shuffle that makes question
ids unique, and tag counts shuffle by tag alone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagscope.operators.prepare import TYPED_COLUMNS, distinct_questions, load_question_tags, load_questions
from tagscope.operators.words import title_words, tokenize_titles
from tagscope.sources.tables import path_exists, read_embeddings, read_question_tags, read_questions, read_term_lists


class Archive:
    """Lazily loaded tables of one archive folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, table: str) -> str:
        """Where the table's Parquet data is, or its CSV export if there is only that."""
        parquet, csv = (f"{self.data_dir}/{table}.{ending}" for ending in ("parquet", "csv"))
        return csv if path_exists(self.spark, csv) and not path_exists(self.spark, parquet) else parquet

    @cached_property
    def raw_questions(self) -> DataFrame:
        return read_questions(self.spark, self.path("questions"))

    @cached_property
    def questions(self) -> DataFrame:
        return load_questions(self.raw_questions)

    def questions_with(self, *columns: str, strict: bool = False) -> DataFrame:
        """Typed questions with ``id`` and the given columns only, one row per id (hash de-duplicated)."""
        return distinct_questions(self.raw_questions, columns or TYPED_COLUMNS[1:], strict)

    @cached_property
    def tags(self) -> DataFrame:
        return load_question_tags(read_question_tags(self.spark, self.path("question_tags")))

    @cached_property
    def terms(self) -> DataFrame:
        return read_term_lists(self.spark, self.path("term_lists"))

    @cached_property
    def embeddings(self) -> DataFrame:
        return read_embeddings(self.spark, self.path("embeddings"))

    @cached_property
    def tokens(self) -> DataFrame:
        return tokenize_titles(self.questions_with("year", "title"))

    def words(self, *keep: str) -> DataFrame:
        """One row per title token occurrence with the ``keep`` columns (default id, year)."""
        keep = keep or ("id", "year")
        return title_words(self.questions_with(*keep, "title"), keep)
