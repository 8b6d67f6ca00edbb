"""Toxicity scores that see through disguised words.

Writers hide insults by swapping letters for look-alikes (1d10t), by spacing
(i d i o t) and by repetition (idiooot). Such text is read as the output of a
noisy channel: each disguised word is a lattice of the letters that its signs
may stand for, and the Viterbi algorithm finds the reading that a character
model of the corpus, counted over all its documents, finds most likely.

The restored words are then compared with a lexicon of words and word
beginnings that mark toxic documents. It is learned from a bounded sample of
labelled documents; other labelled documents turn a document's strongest
evidence into a probability. Scoring needs no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.columns import texts
from tagscope.llm.storage import stored

#: Labelled documents that the classifier learns from at most, chosen by a hash of their id; a third of them calibrates.
SAMPLE = 12_000
#: Entries of the lexicon at most, and toxic documents that an entry needs.
ENTRIES, LEAST = 50_000, 5
STEMS = range(4, 10)
#: Restored words that a worker keeps.
CACHE = 1_000_000

#: Signs and the letters that they stand in for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SPACED = re.compile(r"(?<!\S)[^\w\s]*?((?:[^\W_]|[@$!|+(€])(?:[ .*_-](?:[^\W_]|[@$!|+(€])){3,})(?!\w)")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: A word between signs that may be letters, too.
EDGED = re.compile(r"([@$!|+(€]*)([^\W_](?:.*[^\W_])?)([@$!|+(€]*)", re.DOTALL)
SIGNS = re.compile(r"[^\W\d_][\d@$!|+(€*._-]+[^\W_]|^[\d@$!|+(€]+[^\W\d_]|[^\W\d_][@$!|+(€]+$")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
REPEATED = re.compile(r"(.)\1+", re.DOTALL)
#: Longer words are codes and links, not disguised words.
LONGEST = 24


def _code(letter: str) -> int:
    """Places of a letter in the character model: a-z from 1, anything else 0."""
    return ord(letter) - 96 if "a" <= letter <= "z" else 0


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each pair of letters, over all documents (a 27 x 27 x 27 table)."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(27**3, np.int64)
        codes = np.zeros(256, np.int32)
        codes[97:123] = codes[65:91] = np.arange(1, 27)
        for batch in batches:
            for text in batch["text"]:
                c = codes[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
                if len(c) > 2:
                    total += np.bincount(c[:-2] * 729 + c[1:-1] * 27 + c[2:], minlength=27**3)
        yield pd.DataFrame({"place": np.arange(27**3), "uses": total})

    counts = np.zeros(27**3)
    for place, uses in texts(docs).select("text").mapInPandas(work, "place int, uses bigint").groupBy("place").sum("uses").collect():
        counts[place] = uses
    return counts.reshape(27, 27, 27)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log chances of a letter after two others, smoothed with those after one."""
    pairs = counts.sum(0) + 0.5
    pairs /= pairs.sum(1, keepdims=True)
    return np.log((counts + 20 * pairs) / (counts.sum(2, keepdims=True) + 20))


def read_disguised(word: str, model: np.ndarray, spaced: bool = False) -> str:
    """The likeliest plain reading of a disguised lower-case word; if ``spaced``, of a run of letters that may be several words."""
    best: dict[str, float] = {"": 0.0}
    for sign, run in groupby(word):
        n = len(list(run))
        letters = LOOKALIKES.get(sign, sign if sign.isalpha() else "")
        times = (n,) if n < 3 and sign.isalpha() else (1, 2)
        choices = [x * t for x in letters for t in times[: n]] or [""]
        if spaced and best.keys() != {""}:
            choices += [f" {c}" for c in choices if c]
        following: dict[str, float] = {}
        by_end: dict[str, tuple[float, str]] = {}
        for before, score in best.items():
            for letters_read in choices:
                out, s = before, score
                for x in letters_read:
                    a, b = (_code(c) for c in f"  {out}"[-2:])
                    s += model[a, b, _code(x)]
                    out += x
                end = out[-2:]
                if end not in by_end or s > by_end[end][0]:
                    by_end[end] = s, out  # later letters depend on the last two alone
        following = {out: s for s, out in by_end.values()}
        best = following
    return max(best, key=lambda w: best[w] + model[_code(f"  {w}"[-2]), _code(f" {w}"[-1]), 0])


def _disguised(word: str) -> bool:
    """Whether a word has signs among its letters or a letter three times in a row; codes, mostly digits, are not words."""
    short = REPEATED.sub(r"\1", word)
    if len(short) > LONGEST or 5 * sum(map(str.isdigit, word)) > 3 * len(word):
        return False
    return bool(TRIPLE.search(word)) or not word.isalpha() and bool(SIGNS.search(word))


def _readings(word: str, model: np.ndarray) -> set[str]:
    """What a word may say: signs at its edges can be punctuation or letters."""
    plain = EDGES.sub("", word)
    found = {read_disguised(plain, model) if _disguised(plain) else plain}
    if plain != word and (m := EDGED.search(word)) and (m[1] or m[3]):
        starts = [0, *(i for i in range(1, len(m[1]) + 1) if m[1][i - 1 : i] != m[1][i : i + 1])][-LONGEST:]
        whole = {m[1][i:] + plain + end for i in starts for end in {"", m[3]}} - {plain}
        found |= {read_disguised(w, model) for w in whole if _disguised(w)}
    return found


def restore_words(text: str, model: np.ndarray, known: dict[str, set[str]]) -> set[str]:
    """The distinct lower-case words of a text, disguised ones restored. ``known``: words restored before."""
    text = text.lower()
    words = set(text.split())
    split: set[str] = set()
    for m in SPACED.finditer(text):
        run = m[1][::2]
        words.add(run)
        if not run.isdigit():
            split.update(read_disguised(run, model, spaced=True).split())
    if len(known) > CACHE:
        known.clear()
    for word in [w for w in words if w not in known]:
        known[word] = _readings(word, model)
    return split.union(*[known[w] for w in words])


def _marks(word: str) -> list[str]:
    """What the lexicon may know of a word: the word itself, and its beginnings."""
    return [f"{word} ", *[word[:k] for k in STEMS if k <= len(word)]]


def _evidence(words: set[str], lexicon: dict[str, float], known: dict[str, float]) -> list[float]:
    """The strongest and the three next strongest words, and how many speak for toxicity."""
    if len(known) > CACHE:
        known.clear()
    for w in [w for w in words if w not in known]:
        known[w] = max([lexicon.get(m, 0.0) for m in _marks(w)])
    found = sorted([known[w] for w in words if known[w]], reverse=True)
    return [found[0] if found else 0.0, sum(found[1:4]), float(np.log1p(len(found)))]


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the constant last."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def learn(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> tuple[dict[str, float], np.ndarray]:
    """(lexicon, weights) from documents with labels (doc_id, toxic). Without both classes: no entries, a low score for all."""
    chosen = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = stored(texts(docs).join(F.broadcast(chosen), "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3))), "labelled")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: tuple[Counter, Counter] = Counter(), Counter()
        known: dict[str, set[str]] = {}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                uses[toxic].update({m for w in restore_words(text, model, known) for m in _marks(w)})
            if len(uses[0]) + len(uses[1]) > CACHE:
                yield from table(uses)
        yield from table(uses)

    def table(uses: tuple[Counter, Counter]) -> Iterator[pd.DataFrame]:
        for toxic in (0, 1):
            yield pd.DataFrame({"mark": pd.Series(list(uses[toxic]), dtype=object), "toxic": toxic, "n": list(uses[toxic].values())})
            uses[toxic].clear()

    n_toxic, n_clean = (sample.filter(f"part > 0 and toxic = {k}").count() for k in (1, 0))
    uses = sample.filter("part > 0").select("text", "toxic").mapInPandas(count, "mark string, toxic int, n bigint")
    counted = uses.groupBy("mark").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5) * (n_clean + 1) / (n_toxic + 1)) - 1.5 / F.sqrt("bad")  # rare marks count less
    best = counted.filter(F.col("bad") >= LEAST).select("mark", weight.alias("weight")).filter("weight > 1").orderBy(F.desc("weight"), "mark").limit(ENTRIES)
    lexicon = {r["mark"]: r["weight"] for r in best.collect()}

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restored, known = {}, {}
        for batch in batches:
            yield pd.DataFrame([[*_evidence(restore_words(t, model, restored), lexicon, known), y] for t, y in zip(batch["text"], batch["toxic"], strict=True)], columns=["a", "b", "c", "toxic"])

    seen = np.array(sample.filter("part = 0").select("text", "toxic").mapInPandas(weigh, "a double, b double, c double, toxic double").collect(), float).reshape(-1, 4)  # a third of SAMPLE rows at most
    return lexicon, _fit(seen[:, :3], seen[:, 3]) if len(set(seen[:, 3])) == 2 else np.array([0, 0, 0, -5.0])


def scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learns from ``docs`` and the ``labels`` (doc_id, toxic) of some, and returns a function from texts to scores.

    Scores go from 0 to 1. Null and empty texts get the score of a text without any evidence.
    """
    model = letter_model(count_letters(docs))
    lexicon, weights = learn(docs, labels, model)
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, weights, model))  # ENTRIES entries at most

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, weights, model = shared.value
        restored, known = {}, {}
        for batch in batches:
            x = np.array([_evidence(restore_words(t or "", model, restored), lexicon, known) for t in batch], float).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:3] + weights[3], -30, 30))))

    return lambda text: F.pandas_udf(score, "double")(text.cast("string"))
