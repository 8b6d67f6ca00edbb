"""Word and tag embeddings (skip-gram Word2Vec) and related-term lookups.

Training uses Spark ML's ``Word2Vec`` (skip-gram with hierarchical softmax)
with these settings: 100 dimensions, window 5, minimum count 5, step
0.025, one iteration and a caller-fixed seed. Each title's token list, or
each question's tag list, is one sentence.

Every core of the session trains on its own part of the sentences, and Spark
merges the weights after each iteration. The vectors thus depend on how the
sentences are partitioned, but related terms end up close together however many
tasks take part. Spark's Word2Vec keeps the
vocabulary and the weights (vocabulary x dimensions) on the driver and on
every executor, so the vocabulary, not the corpus, bounds what fits.

Lookups run as jobs over the vector table (see :mod:`tagscope.operators.neighbours`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.neighbours import cosine_top_k
from tagscope.sources.sinks import write_table

DEFAULTS = {
    "vector_size": 100,
    "window": 5,
    "min_count": 5,
    "step_size": 0.025,
    "max_iter": 1,
    "seed": 42,
    "num_partitions": None,
}


def train_vectors(
    sentences: DataFrame,
    column: str,
    vector_size: int = 100,
    window: int = 5,
    min_count: int = 5,
    step_size: float = 0.025,
    max_iter: int = 1,
    seed: int = 42,
    num_partitions: int | None = None,
) -> DataFrame:
    """Fit Word2Vec on the array column ``column``; one row per vocabulary word: word, vector.

    ``num_partitions`` tasks train, by default as many as the session runs at
    once. The vocabulary is every token occurring at least ``min_count`` times.
    Fails (as Spark's Word2Vec does) when no token reaches ``min_count``.
    """
    corpus = sentences.where(F.col(column).isNotNull()).select(F.col(column).alias("sentence"))
    estimator = Word2Vec(
        vectorSize=vector_size,
        windowSize=window,
        minCount=min_count,
        stepSize=step_size,
        maxIter=max_iter,
        seed=seed,
        numPartitions=num_partitions or sentences.sparkSession.sparkContext.defaultParallelism,
        inputCol="sentence",
        outputCol="sentence_vector",
    )
    model = estimator.fit(corpus)
    return model.getVectors().select("word", vector_to_array("vector", "float64").alias("vector"))


def title_word_vectors(tokens: DataFrame, **params) -> DataFrame:
    """Word vectors trained on title token lists (``tokenize_titles`` output): word, vector."""
    return train_vectors(tokens, "tokens", **params)


def tag_vectors(lists: DataFrame, **params) -> DataFrame:
    """Tag vectors trained on each question's tag list (``tag_lists`` output): tag, vector."""
    vectors = train_vectors(lists, "tags", **params)
    return vectors.withColumnRenamed("word", "tag")


def probe_neighbours(vectors: DataFrame, probes: Iterable[str], k: int = 10, key: str = "word", lower: bool = False) -> DataFrame:
    """The ``k`` terms most similar to each probe present in ``vectors``: probe, rank, term, similarity.

    ``vectors`` has a ``key`` column and ``vector``. Probes are lower-cased
    first when ``lower``; an unknown probe gives no rows and a probe is never
    its own neighbour.
    """
    probes = sorted({p.lower() if lower else p for p in probes})
    spark = vectors.sparkSession
    probe_df = spark.createDataFrame([(p,) for p in probes], f"{key} string")
    queries = vectors.join(probe_df, key, "left_semi")
    found = cosine_top_k(queries, vectors, k, key, key, "vector", True)
    return found.select(F.col("qid").alias("probe"), "rank", F.col("cid").alias(key), "similarity")


def all_neighbours(vectors: DataFrame, k: int = 10, key: str = "word") -> DataFrame:
    """The ``k`` nearest other terms of every vocabulary term: key, rank, neighbour, similarity."""
    found = cosine_top_k(vectors, vectors, k, key, key, "vector", True)
    return found.select(F.col("qid").alias(key), "rank", F.col("cid").alias("neighbour"), "similarity")


def save_vectors(titles: DataFrame, tags: DataFrame, path: str) -> DataFrame:
    """Write both models' vectors (word, vector and tag, vector) as one table: word, vector, model (``titles`` or ``tags``)."""
    named = titles.select("word", "vector", F.lit("titles").alias("model")).union(tags.select("tag", "vector", F.lit("tags")))
    return write_table(named, path, partition_by=["model"])


def look_up_words(saved: DataFrame, words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest words of each word, in every saved model that knows it: model, word, rank, neighbour, similarity.

    ``saved`` is what :func:`save_vectors` wrote; nothing is trained. ``words``
    has a column ``word``: lower-cased for titles, as given for tags. Ties go to
    the first word in code-point order. Unknown words give no rows.
    """
    found = []
    for model, asked in (("titles", F.lower("word")), ("tags", F.col("word"))):
        vectors = saved.where(F.col("model") == model).select("word", "vector")
        queries = vectors.join(words.select(asked.alias("word")).distinct(), "word", "left_semi")
        near = cosine_top_k(queries, vectors, k, "word", "word", "vector", True)
        found.append(near.select(F.lit(model).alias("model"), F.col("qid").alias("word"), "rank", F.col("cid").alias("neighbour"), "similarity"))
    return found[0].union(found[1])
