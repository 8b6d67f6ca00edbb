"""Column-level building blocks: calendar parts, number parsing and title tokenizing."""

from tagscope.functions.calendar import creation_parts
from tagscope.functions.numbers import is_number, parse_number
from tagscope.functions.text import STOP_WORDS, is_stop_word, remove_stop_words, tokenize

__all__ = [
    "STOP_WORDS",
    "creation_parts",
    "is_number",
    "is_stop_word",
    "parse_number",
    "remove_stop_words",
    "tokenize",
]
