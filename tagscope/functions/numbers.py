"""Numeric text parsing for the score column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction, an
# optional exponent, surrounding white space allowed. Anything else (``NA``,
# ``n/a``, ``12a``, ``1,204``, empty) is not a number.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(text: Column | str) -> Column:
    """Return the double a number string denotes, or NULL when it is not a number.

    The shape is checked before casting because a plain cast would also accept
    forms such as ``12d``, ``Infinity`` or hexadecimal floats.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).cast("double"))


def is_number(text: Column | str) -> Column:
    """True when the text is a readable number; false for NULL or anything else."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))
