"""Title words: token lists, word occurrences and word counts.

A title's *tokens* are its lower-cased white-space tokens without English
stop words (see :mod:`tagscope.functions.text`). Queries that only count
words do not build the filtered arrays at all: they explode the raw token
array and drop stop words afterwards, where the test is a codegen'd hash-set
lookup instead of an interpreted array lambda. Year filters are applied
before exploding so they prune rows early.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.text import STOP_WORDS, is_stop_word, remove_stop_words, tokenize
from tagscope.operators.prepare import TYPED_QUESTIONS_SQL


def title_tokens(questions: DataFrame) -> DataFrame:
    """Every title's tokens before stop-word removal: id, words."""
    return questions.select("id", tokenize("title").alias("words"))


def tokenize_titles(questions: DataFrame) -> DataFrame:
    """Every title's tokens after stop-word removal: id, year, tokens (order and repeats kept)."""
    return questions.select("id", "year", remove_stop_words(tokenize("title")).alias("tokens"))


def title_words(questions: DataFrame, keep: Iterable[str] = ("id", "year")) -> DataFrame:
    """One row per non-stop-word token occurrence: the ``keep`` columns plus ``word``.

    Equal, as a multiset, to exploding ``tokenize_titles``; built for counting.
    """
    keep = list(keep)
    exploded = questions.select(*keep, F.explode(tokenize("title")).alias("word"))
    return exploded.where(~is_stop_word("word"))


def word_occurrences(tokens: DataFrame) -> DataFrame:
    """One row per token occurrence of ``tokenize_titles`` output: id, position (1-based), year, word."""
    exploded = tokens.select("id", "year", F.posexplode("tokens").alias("pos", "word"))
    return exploded.select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), "year", "word"
    )


def _ranked(df: DataFrame, order: list, k: int, partition: list[str] | None = None) -> DataFrame:
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered 1..k in ``rank``.

    The limit runs as a distributed top-k (each task keeps k rows), so only
    ``k`` rows per task reach the single numbering step.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered in ``rank``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a hot group sends at most ``k`` rows per task.
    """
    return _ranked(df, order, k, group).withColumn("rank", F.col("rank").cast("int"))


def word_frequency(words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words: rank, word, occurrences (ties by word)."""
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k(counts, [F.desc("occurrences"), F.asc("word")], k)
    return ranked.select("rank", "word", "occurrences")


def word_frequency_per_year(words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each non-null year: year, rank, word, occurrences."""
    counts = (
        words.where(F.col("year").isNotNull())
        .groupBy("year", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k_per_group(counts, ["year"], [F.desc("occurrences"), F.asc("word")], k)
    return ranked.select("year", "rank", "word", "occurrences")


def years_frame(spark, years: Iterable[int]) -> DataFrame:
    """A one-column ``year`` frame of the requested years (a small parameter list)."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"))


def yearly_token_totals(words: DataFrame, years: Iterable[int] = range(2008, 2017)) -> DataFrame:
    """Token occurrences per requested year, 0 for a year without tokens: year, tokens."""
    years = [int(y) for y in years]
    totals = (
        words.where(F.col("year").isin(years))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("tokens"))
    )
    grid = years_frame(words.sparkSession, years)
    return grid.join(totals, "year", "left").select(
        "year", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens")
    )


def vocabulary_size_per_year(words: DataFrame) -> DataFrame:
    """Distinct words and token occurrences per non-null year: year, distinct_words, tokens."""
    return (
        words.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count_distinct("word").alias("distinct_words"),
            F.count(F.lit(1)).alias("tokens"),
        )
    )


def new_words_per_year(words: DataFrame) -> DataFrame:
    """Words whose first year is each year, 0 included: year, new_words."""
    # One pass: distinct (year, word) pairs, each word's first year from a
    # window over its own pairs (at most one row per year, so even the most
    # common word is a small group), then a count per year in which every
    # year with a token appears, new words or not.
    pairs = words.where(F.col("year").isNotNull()).select("year", "word").distinct()
    first = F.min("year").over(Window.partitionBy("word"))
    return (
        pairs.withColumn("first_year", first)
        .groupBy("year")
        .agg(F.count(F.when(F.col("year") == F.col("first_year"), F.lit(1))).alias("new_words"))
    )


def title_length_by_year(tokens: DataFrame) -> DataFrame:
    """Token-list lengths per non-null year: year, questions, mean_tokens, max_tokens, empty."""
    size = F.size("tokens")
    return (
        tokens.where(F.col("year").isNotNull() & F.col("tokens").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.avg(size).alias("mean_tokens"),
            F.max(size).cast("int").alias("max_tokens"),
            F.count(F.when(size == 0, F.lit(1))).alias("empty"),
        )
    )


def title_vocabulary(words: DataFrame, minimum: int = 5) -> DataFrame:
    """Words occurring at least ``minimum`` times: word, occurrences (the embedding vocabulary)."""
    return (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= minimum)
    )


def _duckdb_list(values: Iterable[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


# Reference SQL (DuckDB). ``title_tokens`` holds each typed question's words
# before and tokens after stop-word removal; ``title_words`` one row per token.
# Full Unicode lower-casing maps the dotted capital I (U+0130) to 'i' plus a
# combining dot (U+0307) and a word-final capital sigma to the final form;
# DuckDB's lower() does neither, so both are spelled out.
TITLE_TOKENS_SQL = TYPED_QUESTIONS_SQL + r""",
lowered AS (
    SELECT id, year, month, title, lower(regexp_replace(replace(title, chr(304), 'i' || chr(775)),
        '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS low FROM typed_questions
),
split_titles AS (
    SELECT id, year, month, title,
        CASE WHEN title IS NULL THEN NULL
             WHEN title = '' THEN ['']
             WHEN regexp_replace(low, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split_regex(regexp_replace(low, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
        END AS words
    FROM lowered
),
title_tokens AS (
    SELECT id, year, month, words,
        list_filter(words, lambda w: NOT list_contains(""" + _duckdb_list(STOP_WORDS) + r""", w)) AS tokens
    FROM split_titles
),
title_words AS (
    SELECT id, year, month, unnest(tokens) AS word FROM title_tokens
)
"""

TITLE_TOKENS_QUERY_SQL = TITLE_TOKENS_SQL + """
SELECT id, words FROM title_tokens
"""

TOKENIZE_TITLES_SQL = TITLE_TOKENS_SQL + """
SELECT id, year, tokens FROM title_tokens
"""

WORD_OCCURRENCES_SQL = TITLE_TOKENS_SQL + """
SELECT id, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, year, unnest(tokens) AS word
FROM title_tokens
"""

WORD_FREQUENCY_SQL = TITLE_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS occurrences
FROM title_words GROUP BY word ORDER BY rank LIMIT 20
"""

WORD_FREQUENCY_PER_YEAR_SQL = TITLE_TOKENS_SQL + """
SELECT year, rank, word, occurrences FROM (
    SELECT year, word, count(*) AS occurrences,
        CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, word) AS INTEGER) AS rank
    FROM title_words WHERE year IS NOT NULL GROUP BY year, word
) WHERE rank <= 20
"""

YEARLY_TOKEN_TOTALS_SQL = TITLE_TOKENS_SQL + """
SELECT CAST(y.year AS INTEGER) AS year, CAST(count(w.word) AS BIGINT) AS tokens
FROM range(2008, 2017) y(year) LEFT JOIN title_words w ON w.year = y.year
GROUP BY y.year
"""

VOCABULARY_SIZE_PER_YEAR_SQL = TITLE_TOKENS_SQL + """
SELECT year, count(DISTINCT word) AS distinct_words, count(*) AS tokens
FROM title_words WHERE year IS NOT NULL GROUP BY year
"""

NEW_WORDS_PER_YEAR_SQL = TITLE_TOKENS_SQL + """
, firsts AS (SELECT word, min(year) AS year FROM title_words WHERE year IS NOT NULL GROUP BY word)
SELECT p.year, CAST(count(f.word) AS BIGINT) AS new_words
FROM (SELECT DISTINCT year FROM title_words WHERE year IS NOT NULL) p
LEFT JOIN firsts f ON f.year = p.year GROUP BY p.year
"""

TITLE_LENGTH_BY_YEAR_SQL = TITLE_TOKENS_SQL + """
SELECT year, count(*) AS questions, avg(len(tokens)) AS mean_tokens,
    CAST(max(len(tokens)) AS INTEGER) AS max_tokens, count(*) FILTER (WHERE len(tokens) = 0) AS empty
FROM title_tokens WHERE year IS NOT NULL AND tokens IS NOT NULL GROUP BY year
"""

WORD_COUNTS_SQL = TITLE_TOKENS_SQL + """
SELECT word, count(*) AS occurrences FROM title_words GROUP BY word
"""

TITLE_VOCABULARY_SQL = TITLE_TOKENS_SQL + """
SELECT word, count(*) AS occurrences FROM title_words GROUP BY word HAVING count(*) >= 5
"""
