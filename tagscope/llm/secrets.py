"""Finding passwords, keys and tokens in documents.

An Aho-Corasick automaton looks for all keywords at once; only around its hits
do anchored regular expressions run. Long hexadecimal runs have no keyword, so
one plain scan finds them. Tokens that carry their own checksum (six base-62 digits of a
CRC-32 at their end) count only if it holds.

Patterns run over UTF-8 bytes, all being ASCII, and spans are given in code
points. Each text is handled on its own: no shuffle.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
#: Kinds of spans; ties in start are ordered as listed.
KINDS = ("assign", "access", "hex", "checked")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(body: bytes, digits: bytes) -> bool:
    """Whether ``digits`` is the CRC-32 of ``body`` in base 62, padded with zeros to six digits."""
    value, out = zlib.crc32(body), ""
    while value:
        value, digit = divmod(value, 62)
        out = BASE62[digit] + out
    return out.rjust(6, "0").encode() == digits


def byte_spans(data: bytes) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of every secret, by start and then kind; leftmost and non-overlapping within a kind."""
    spans = []
    behind = dict.fromkeys(KEYWORDS, 0)  # where the last match of each kind ended
    for last, (kind, length) in _automaton().iter(data.lower().decode("latin-1")):
        start = last - length + 1
        if start < behind[kind]:
            continue
        if kind == "assign":
            if m := ASSIGN.match(data, start):
                behind[kind] = m.end()
                if len(m[2]) >= 6:
                    spans.append((start, 0, m.end()))
        elif kind == "access":
            if m := ACCESS.match(data, start):
                behind[kind] = m.end()
                if len(m[0]) >= 20:
                    spans.append((start, 1, m.end()))
        elif (m := CHECKED.match(data, start)) and checksum_holds(m[1], m[2]):
            behind[kind] = m.end()
            spans.append((start, 3, m.end()))
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(data)]
    return sorted(spans)


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in code points, end exclusive."""
    data = text.encode("utf-8", "surrogatepass")
    spans = byte_spans(data)
    if len(data) != len(text) and spans:
        places, at, chars = {}, 0, 0
        for p in sorted({p for s, _, e in spans for p in (s, e)}):
            chars += len(data[at:p].decode("utf-8", "surrogatepass"))
            places[p], at = chars, p
        spans = [(places[s], k, places[e]) for s, k, e in spans]
    return [(s, KINDS[k], e) for s, k, e in spans]


def _spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for s, k, e in find_secrets(t)] if t else [] for t in batch], dtype=object)


def _redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([t and redact(t) for t in batch], dtype=object)


def secret_spans(text: Column) -> Column:
    """The secrets of each text by start, then kind. Null and empty texts: an empty list."""
    return F.pandas_udf(_spans, "array<struct<kind: string, start: int, end: int>>")(text.cast("string"))


def redact(text: str) -> str:
    """The text with ``[secret]`` in place of every secret, overlapping ones as one."""
    out, at = [], 0
    spans = [[s, e] for s, _, e in find_secrets(text)]
    for i, (start, end) in enumerate(spans):
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = end
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets cut from its texts (null stays null), all other columns unchanged."""
    return docs.withColumn("text", F.pandas_udf(_redacted, "string")(F.col("text").cast("string")))
