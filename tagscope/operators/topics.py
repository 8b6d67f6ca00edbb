"""Topics of question titles, by latent Dirichlet allocation.

The model is fitted by expectation maximisation over all titles. A title's
topics follow from its words and the topics of the round before, so nothing is
kept for a title between rounds: every round reads the titles once, and only the
words' uses by topic, a table as small as the vocabulary, leave the tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.sources.sinks import fresh_path, write_table

# Executors need numpy, pandas and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Steps in which a title's topics settle; after a single one, all topics stay alike.
STEPS = 3


def occurrence_topics(words: np.ndarray, sizes: np.ndarray, shares: np.ndarray, prior: float) -> np.ndarray:
    """For every word of every title, in a row, how likely it belongs to each topic.

    Titles have ``sizes`` words, one at least; ``shares`` has a row for each
    word of the vocabulary: its probability within each topic.
    """
    title, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    own, uses = shares[words], np.ones((len(sizes), shares.shape[1]))
    for _ in range(STEPS):
        likely = own * uses[title]
        likely /= likely.sum(1, keepdims=True)
        uses = np.add.reduceat(likely, starts) + prior
    return likely


def _shares(uses: np.ndarray) -> np.ndarray:
    """Each word's probability within each topic; unused words keep a little."""
    return (uses + 0.05) / (uses + 0.05).sum(0)


def title_topics(tokens: DataFrame, vocabulary: DataFrame, topics: int = 10, k: int = 10, seed: int = 42, rounds: int = 40) -> DataFrame:
    """The ``k`` most probable words of each topic: topic (from 1), rank, word, weight.

    ``tokens`` is the output of ``tokenize_titles``; only words of
    ``vocabulary`` (a column ``word``) count, and the vocabulary fits on the
    driver. ``weight`` is the word's probability within its topic. Titles have
    few words and hardly ever two subjects, so the model expects one topic a
    title. Without words there are no rows.
    """
    spark = tokens.sparkSession
    schema = "topic int, rank int, word string, weight double"
    words = sorted(r["word"] for r in vocabulary.where("word <> ''").select("word").collect())
    if not words:
        return spark.createDataFrame([], schema)
    places = {w: i for i, w in enumerate(words)}

    def numbered(batches):
        for pdf in batches:
            yield pd.DataFrame({"words": [[places[t] for t in title if t in places] for title in pdf["tokens"]]})

    known = tokens.where(F.col("tokens").isNotNull()).select("tokens").mapInPandas(numbered, "words array<int>")
    titles = write_table(known.where(F.size("words") > 0), fresh_path(spark, "numbered_titles"))

    columns = [f"topic{t}" for t in range(topics)]
    uses = 1 + np.random.default_rng(seed).random((len(words), topics))
    for _ in range(rounds):
        shares = _shares(uses)

        def counted(batches, shares=shares):
            found = np.zeros_like(shares)
            for batch in batches:
                if batch.num_rows:
                    own, sizes = batch.column(0).flatten().to_numpy(), pc.list_value_length(batch.column(0)).to_numpy()
                    likely = occurrence_topics(own, sizes, shares, 1 / topics)
                    found += np.stack([np.bincount(own, column, len(found)) for column in likely.T], 1)
            used = np.flatnonzero(found.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, found[used].T.copy())], ["word", *columns])

        parts = titles.mapInArrow(counted, ", ".join(["word int", *(f"{c} double" for c in columns)]))
        sums = parts.groupBy("word").agg(*[F.sum(c) for c in columns]).toPandas().to_numpy()
        uses = np.zeros_like(uses)
        uses[sums[:, 0].astype(int)] = sums[:, 1:]

    shares = _shares(uses)
    first = np.argsort(-shares, axis=0, kind="stable")[:k]
    rows = [(t + 1, rank, words[w], float(shares[w, t])) for t in range(topics) for rank, w in enumerate(first[:, t].tolist(), 1)]
    return spark.createDataFrame(rows, schema)
