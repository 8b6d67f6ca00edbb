"""Incremental loading and running counts over question and tag records as they arrive."""

from tagscope.streaming.questions import (
    load_question_stream,
    raw_question_stream,
    raw_tag_stream,
    read_current_counts,
    read_stream,
    tag_counts,
    term_year_counts,
    typed_question_stream,
    word_counts,
    write_count_updates,
    year_hour_counts,
)

__all__ = [
    "load_question_stream",
    "raw_question_stream",
    "raw_tag_stream",
    "read_current_counts",
    "read_stream",
    "tag_counts",
    "term_year_counts",
    "typed_question_stream",
    "word_counts",
    "write_count_updates",
    "year_hour_counts",
]
