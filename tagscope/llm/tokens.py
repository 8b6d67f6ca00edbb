"""Token ids of whole texts from a public tokenizer file, with a cache of text pieces.

The tokenizers treat what lies between two spaces on its own: no token spans
the place before a single space that a visible character follows. A text is
cut at those places, each distinct piece is encoded once in a worker's life,
and the ids of a text are the joined ids of its pieces, equal to those of the
whole text. Most pieces are common words, so this is many times faster than
encoding every text from its start.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np

#: Bytes of pieces and ids that a worker keeps, about; beyond, it starts its cache anew.
CACHE = 100_000_000
#: Characters of the longest piece that is kept. Text without spaces is one piece and hardly ever comes again.
LONGEST = 64
#: Characters that are cut into pieces at once.
AT_ONCE = 500_000
#: New pieces that are encoded as one text, with separators between them.
TOGETHER = 400
CUT = re.compile(r" (?=\S)")
UNEVEN = re.compile(r"\s ")
SIMPLE = re.compile(r"[^\s\x01]+")


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, file: str) -> None:
        # A task has one core: threads of the library's own would only hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_file(file)
        self._model.encode_special_tokens = True  # their names in a text are ordinary text
        self._first: dict[str, bytes] = {}  # pieces that begin a text
        self._later: dict[str, bytes] = {}  # pieces after a space
        self.held = 0
        # A separator that makes one id of its own between words: a line break, or a control character where white space is dropped.
        self._between, self._mark = next((sep, ids[1]) for sep in ("\n", " \x01") if len(ids := self._ids(f"a{sep} a")) == 3)

    def _ids(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        out: list[bytes] = []
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size > AT_ONCE:
                out += self._encode(part)
                part, size = [], 0
        return out + self._encode(part)

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        cut = [CUT.split(t) if UNEVEN.search(t) else t.split(" ") for t in texts]
        if self.held > CACHE:
            self._later.clear()
            self._first.clear()
            self.held = 0
        first = {pieces[0] for pieces in cut}.difference(self._first)
        self._first |= {p: np.array(self._ids(p), "<u4").tobytes() for p in first}
        later = set().union(*[pieces[1:] for pieces in cut]).difference(self._later)
        self._learn(later)
        found = self._later.__getitem__
        out = [self._first[pieces[0]] + b"".join(map(found, pieces[1:])) for pieces in cut]
        for new, known in ((first, self._first), (later, self._later)):
            for p in new:
                if len(p) > LONGEST:
                    del known[p]
                else:
                    self.held += 200 + len(p) + len(known[p])  # with what Python needs for each
        return out

    def _learn(self, new: Iterable[str]) -> None:
        odd, simple = [], []
        for p in new:
            (simple if SIMPLE.fullmatch(p) else odd).append(p)
        parts = [simple[i : i + TOGETHER] for i in range(0, len(simple), TOGETHER)]
        joined = self._model.encode_batch_fast([self._between.join(["", *[" " + p for p in part]]) for part in parts], add_special_tokens=False)
        for part, found in zip(parts, joined, strict=True):
            ids = np.array(found.ids, "<u4")
            at = (np.flatnonzero(ids == self._mark) * 4).tolist()
            if len(at) != len(part):
                odd += part
                continue
            data = ids.tobytes()
            self._later.update(zip(part, [data[a + 4 : b] for a, b in zip(at, [*at[1:], len(data)], strict=True)], strict=True))
        for p, found in zip(odd, self._model.encode_batch_fast([" " + p for p in odd], add_special_tokens=False), strict=True):
            self._later[p] = np.array(found.ids, "<u4").tobytes()


@cache
def encoder(file: str) -> Encoder:
    """One encoder for each file in a worker, kept from task to task."""
    return Encoder(file)
