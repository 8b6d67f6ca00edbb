"""Approximate summaries for very large archives: distinct counts, quantiles, heavy hitters.

Each is one aggregate whose per-task state has a fixed size, merged across
tasks, so memory does not grow with the data and a hot key costs nothing
extra:

* distinct counts use HyperLogLog++ (``approx_count_distinct``); a relative
  standard deviation of 1% keeps estimates well within a few percent;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  whose rank error is at most ``n / accuracy``; the answers are values that
  occur in the data;
* frequent words use a frequent-items sketch (``approx_top_k``), whose count
  error is a small fraction of the total number of items for
  ``max_items_tracked`` in the thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
MAX_ITEMS_TRACKED = 10_000


def approx_distinct_owners_per_year(questions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null owners per known year: year, owners."""
    return (
        questions.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("owner_user_id", rsd).cast("double").alias("owners"))
    )


def approx_distinct_words_per_year(words: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct title words per known year: year, distinct_words."""
    return (
        words.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
    )


def approx_score_quantiles_by_year(questions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of scores per known year: year, p50, p90, p99."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        questions.where(F.col("year").isNotNull() & F.col("score").isNotNull())
        .groupBy("year")
        .agg(q.alias("q"))
        .select("year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_word_frequency(words: DataFrame, k: int = 20, max_items_tracked: int = MAX_ITEMS_TRACKED) -> DataFrame:
    """Estimated ``k`` most frequent words in one pass: rank, word, occurrences (an estimate)."""
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("occurrences")
    )
    window = Window.orderBy(F.desc("occurrences"), F.asc("word"))
    return items.select(F.row_number().over(window).cast("int").alias("rank"), "word", "occurrences")
