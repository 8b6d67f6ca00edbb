"""Reading the archive's raw tables and writing result tables."""

from tagscope.sources.sinks import fresh_path, shared_dir, write_table
from tagscope.sources.tables import (
    read_embeddings,
    read_question_tags,
    read_questions,
    read_term_lists,
    select_by_name,
)

__all__ = [
    "fresh_path",
    "read_embeddings",
    "read_question_tags",
    "read_questions",
    "read_term_lists",
    "select_by_name",
    "shared_dir",
    "write_table",
]
