"""Quality filtering by weak supervision.

Simple rules look at a document and vote good, bad or abstain. None is trusted
on its own: how often each is right is estimated by expectation-maximisation
from how the rules agree over the whole corpus, without labels, and a document
stays if the posterior probability that it is good is high enough.

A document's votes form a short pattern, and the estimate only needs how often
each pattern occurs, so Spark counts patterns (a few thousand at most, however
large the corpus) and the estimate itself takes milliseconds on the driver.
The text is measured once for the counts and once for the verdicts; nothing
but pattern counts is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, votes string"
#: Good documents among all, where the estimate starts.
PRIOR = 0.8
SYMBOLS = b"#*$%&|<>"
BEYOND_ASCII = bytes(range(128, 256))
UPPER, LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()


def _count(data: bytes, of: bytes) -> int:
    return len(data) - len(data.translate(None, of))


def _repeat_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    n = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    windows = (n[:-2] * len(ids) + n[1:-1]) * len(ids) + n[2:] if len(ids) < 2_000_000 else np.unique(np.stack((n[:-2], n[1:-1], n[2:])), axis=1, return_inverse=True)[1].ravel()
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    found = np.zeros(len(words), bool)
    twice = np.concatenate((order[1:][same], order[:-1][same]))
    for k in range(3):
        found[twice + k] = True
    return int(found.sum())


def measure(text: str) -> tuple[int, int, int, int, int, str]:
    """The measures of one text, and one vote a rule: + good, - bad, 0 abstain."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at ASCII white space only
    n = len(words)
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "surrogatepass"))
    symbols = _count(joined, SYMBOLS)
    lines = [x for x in data.split(b"\n") if x.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = _repeat_words(words)
    upper, lower = _count(joined, UPPER), _count(joined, LOWER)
    letters = upper + lower + _count(joined, BEYOND_ASCII)
    bars, shouts = data.count(b"|"), data.count(b"!!")

    def vote(bad: bool, good: bool) -> str:
        return "-" if bad else "+" if good else "0"

    votes = "".join((
        vote(n < 50, n >= 80),
        vote(symbols > 0.1 * n, symbols <= 0.01 * n),
        vote(upper > 0.4 * (upper + lower), upper <= 0.15 * (upper + lower)),
        vote(repeats > 0.3 * n, repeats <= 0.1 * n),
        vote(bars + shouts > 0.1 * n, bars + shouts <= 0.01 * n),
        vote(2 * dup_lines > len(lines) > 2, False),
        vote(letters < 0.8 * len(joined), letters >= 0.9 * len(joined)),
        vote(symbols + shouts > 0.15 * n, symbols + shouts <= 0.02 * n),
        vote(len(set(words)) < 0.25 * n, len(set(words)) >= 0.4 * n),
    )) if n else "-" * 9
    return n, chars, symbols, dup_lines, repeats, votes


def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([measure(t) for t in batch], columns=[c.split()[0] for c in MEASURES.split(", ")])


def estimate(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a document is good, by vote pattern, from how often each pattern occurs.

    Each rule has its own chances of voting +, - and 0 on good and on bad
    documents. A majority vote gives the first guess; then chances and
    posteriors are estimated in turn. Votes are taken as independent given the
    class. No patterns: an empty result.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    seen = np.array([[["+", "-", "0"].index(v) for v in p] for p in patterns])
    one_hot = np.eye(3)[seen]  # pattern, rule, vote
    lead = (seen == 0).sum(1) - 2.0 * (seen == 1).sum(1)
    good = 1 / (1 + np.exp(-lead - np.log(PRIOR / (1 - PRIOR)) * 0.5))
    for _ in range(rounds):
        chances = []
        for share in (good, 1 - good):
            votes = np.einsum("p,prv->rv", share * weight, one_hot) + 0.5
            chances.append(np.log(votes / votes.sum(1, keepdims=True)))
        prior = np.clip((good * weight).sum() / weight.sum(), 0.05, 0.95)
        odds = np.log(prior / (1 - prior)) + np.einsum("prv,rv->p", one_hot, chances[0] - chances[1])
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return dict(zip(patterns, good.tolist(), strict=True))


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with one more column, ``quality``: the measures, good (the probability), base_failed and kept.

    A document fails the base rule with fewer than 50 words, or if over half of
    its words lie in repeated 3-word windows. Null and empty texts have no
    words and fail. A column already called quality is replaced.
    """
    found = F.pandas_udf(_measures, MEASURES)(F.coalesce(F.col("text").cast("string"), F.lit("")))
    counted = docs.select(found["votes"].alias("votes")).groupBy("votes").count()
    chances = estimate({r["votes"]: r["count"] for r in counted.collect()})  # at most 3 ** rules patterns
    known = F.create_map(*[F.lit(x) for pair in chances.items() for x in pair]) if chances else F.lit(None).cast("map<string,double>")
    judged = docs.withColumn("quality", found)
    failed = (F.col("quality.n_words") < 50) | (100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words"))
    good = known[F.col("quality.votes")]
    return judged.withColumn("quality", F.struct("quality.*", good.alias("good"), failed.alias("base_failed"), (~failed & (good >= least)).alias("kept")))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    return judge(marked, least).filter("quality.kept").select("row.*")
