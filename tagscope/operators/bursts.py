"""Months in which a title word was used far more than usual.

A word is either in its usual state or in a burst, in which its odds are
doubled. Each month has a gain for being counted to a burst, and every burst
costs something to begin, so short noise doesn't pay. The best sequence of
states comes from one pass over the months with two running totals, for many
words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sums that differ by less are equal.
EQUAL = 1e-9


def burst_months(gains: np.ndarray, cost: float) -> np.ndarray:
    """For each row of monthly gains, which months lie in bursts: the largest total less ``cost`` a burst, with the fewest months."""
    words, n = gains.shape
    usual, burst = np.zeros(words), np.full(words, -np.inf)
    usual_months, burst_months = np.zeros(words, int), np.zeros(words, int)
    ended, went_on = np.zeros((n, words), bool), np.zeros((n, words), bool)

    def better(a: np.ndarray, a_months: np.ndarray, b: np.ndarray, b_months: np.ndarray) -> np.ndarray:
        return (a > b + EQUAL) | ((a >= b - EQUAL) & (a_months < b_months))

    for t in range(n):
        ended[t] = better(burst, burst_months, usual, usual_months)
        went_on[t] = ~better(usual - cost, usual_months, burst, burst_months)
        usual, usual_months, burst, burst_months = (
            np.where(ended[t], burst, usual),
            np.where(ended[t], burst_months, usual_months),
            gains[:, t] + np.where(went_on[t], burst, usual - cost),
            1 + np.where(went_on[t], burst_months, usual_months),
        )
    state = better(burst, burst_months, usual, usual_months)
    out = np.zeros((words, n), bool)
    for t in reversed(range(n)):
        out[:, t] = state
        state = np.where(state, went_on[t], ended[t])
    return out


def keyword_bursts(words: DataFrame) -> DataFrame:
    """Every word's bursts: word, first_month, last_month, occurrences, weight.

    ``words`` has a row for each title word with its year and month; rows
    without them, and empty words, don't count. The weight is what the burst
    gains over the usual state, its cost taken off. It is always positive, and
    two bursts of a word never touch.
    """
    known = words.where((F.col("word") != "") & F.col("year").isNotNull() & F.col("month").isNotNull())
    counts = known.groupBy("word", (F.col("year") * 12 + F.col("month") - 1).alias("at")).agg(F.count(F.lit(1)).alias("uses"))
    totals = {r["at"]: r["uses"] for r in counts.groupBy("at").agg(F.sum("uses").alias("uses")).collect()}  # a number a month
    first, last = min(totals, default=0), max(totals, default=0)
    tokens = np.array([totals.get(t, 0) for t in range(first, last + 1)], float)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uses = np.zeros((len(batch), len(tokens)))
            for row, months in zip(uses, batch["months"], strict=True):
                for m in months:
                    row[m["at"] - first] = m["uses"]
            gains = uses * np.log(2) - tokens * np.log1p(uses.sum(1, keepdims=True) / tokens.sum())
            inside = np.pad(burst_months(gains, np.log(len(tokens))), ((0, 0), (1, 1))).astype(int)
            (word, start), (_, end) = np.nonzero(np.diff(inside) > 0), np.nonzero(np.diff(inside) < 0)
            yield pd.DataFrame({
                "word": batch["word"].to_numpy()[word],
                "start": start + first,
                "end": end - 1 + first,
                "occurrences": [int(uses[w, a:b].sum()) for w, a, b in zip(word, start, end, strict=True)],
                "weight": [gains[w, a:b].sum() - np.log(len(tokens)) for w, a, b in zip(word, start, end, strict=True)],
            })

    per_word = counts.groupBy("word").agg(F.collect_list(F.struct("at", "uses")).alias("months"))  # a number a month at most
    found = per_word.mapInPandas(find, "word string, start int, end int, occurrences long, weight double")
    day = {c: F.make_date(F.floor(F.col(c) / 12).cast("int"), F.col(c) % 12 + 1, F.lit(1)) for c in ("start", "end")}
    return found.select("word", day["start"].alias("first_month"), day["end"].alias("last_month"), "occurrences", "weight")
