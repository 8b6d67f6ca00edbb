"""Keyword trends: how often listed terms occur as title words, per year or month.

A term matches a token only when it is exactly equal to it (``java?`` is not
``java``), and every occurrence counts. Absent terms are reported as 0, which
a plain ``groupBy`` would omit, so counts are left-joined onto a grid of
(period, term) built from the requested periods and the term list.

Yearly trends join the term table, whatever its length; Spark broadcasts it
while it is small. Callers may also pass a plain list of (term, position). The
per-(year, term) counts are two-phase aggregates, so the shuffle carries at
most one row per term, year and task. Monthly trends and streams take their
few keywords as literals, collected once behind a size check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.text import is_stop_word, tokenize
from tagscope.operators.words import TITLE_TOKENS_SQL

TREND_YEARS = tuple(range(2008, 2017))
MAX_TERMS = 100_000
#: A table with term and position, or such pairs.
Terms = DataFrame | list[tuple[str, int]]


def collect_terms(terms: DataFrame, list_name: str, max_terms: int = MAX_TERMS) -> list[tuple[str, int]]:
    """The (term, position) pairs of one keyword list, in list order.

    Fails rather than pulling an unexpectedly large table to the driver.
    """
    chosen = terms.where(F.col("list_name") == list_name).select("term", "position")
    rows = chosen.limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"term list {list_name!r} has more than {max_terms} terms")
    return sorted(((r["term"], int(r["position"])) for r in rows), key=lambda tp: tp[1])


def listed_terms(terms: DataFrame, list_name: str) -> DataFrame:
    """One keyword list as a table: term, position."""
    return terms.where(F.col("list_name") == list_name).select("term", "position")


def term_table(spark, terms: Terms) -> DataFrame:
    """Terms as a table, also those given as a list."""
    return terms if isinstance(terms, DataFrame) else spark.range(1).select(F.inline(_term_structs(terms)))


def known_terms(table: DataFrame) -> DataFrame:
    """The terms once each, to be joined with words."""
    return table.select(F.col("term").alias("word"), "term").distinct()


def _term_structs(terms: list[tuple[str, int]]):
    return F.array(*[F.struct(F.lit(t).alias("term"), F.lit(p).alias("position")) for t, p in terms])


def _term_grid(table: DataFrame, years: Iterable[int]) -> DataFrame:
    """Every year paired with every term: year, term, position."""
    return table.select(F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"), "term", "position")


def term_counts(words: DataFrame, terms: Terms, years: Iterable[int] = TREND_YEARS) -> DataFrame:
    """Occurrences of every term in every requested year, zeros included: year, term, position, occurrences."""
    years = [int(y) for y in years]
    table = term_table(words.sparkSession, terms)
    hits = (
        words.where(F.col("year").isin(years))
        .join(known_terms(table), "word")
        .groupBy("year", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return complete_term_counts(hits, table, years)


def complete_term_counts(hits: DataFrame, terms: Terms, years: Iterable[int] = TREND_YEARS) -> DataFrame:
    """Spread (year, term, occurrences) counts onto every requested year and term, zeros included.

    Columns: year, term, position, occurrences.
    """
    grid = _term_grid(term_table(hits.sparkSession, terms), years)
    return grid.join(hits.select("year", "term", "occurrences"), ["year", "term"], "left").select(
        "year", "term", "position", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences")
    )


def rank_terms(counts: DataFrame, value: str = "occurrences", by: str = "year") -> DataFrame:
    """Rank terms within each period by count, ties by list position (1 = most)."""
    window = Window.partitionBy(by).orderBy(F.desc(value), F.asc("position"))
    return counts.withColumn("rank", F.row_number().over(window).cast("int"))


def term_trends(words: DataFrame, terms: Terms, years: Iterable[int] = TREND_YEARS) -> DataFrame:
    """Counts and ranks of a term list per year, zeros included: year, term, occurrences, rank."""
    ranked = rank_terms(term_counts(words, terms, years))
    return ranked.select("year", "term", "occurrences", "rank")


def term_count_in_year(words: DataFrame, year: int, term: str) -> DataFrame:
    """Occurrences of one exact term in one year's titles, 0 when absent: year, term, occurrences."""
    matched = words.where((F.col("year") == int(year)) & (F.col("word") == term))
    return matched.agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit(int(year)).alias("year"), F.lit(term).alias("term"), "occurrences"
    )


def monthly_term_counts(questions: DataFrame, terms: list[tuple[str, int]]) -> DataFrame:
    """Occurrences per (year, month) that has a question, for every term, zeros included.

    ``questions`` carries year, month and title, one row per question.
    Columns: year, month, term, occurrences. One pass: each title's tokens
    are exploded together with one NULL marker, so every question's month is
    present in the single (year, month, term) aggregate even when its title
    has no tokens; each month then becomes one row with a term -> count map
    from which the term grid is generated, with no join.
    """
    names = [t for t, _ in terms]
    tokens = F.coalesce(tokenize("title"), F.array().cast("array<string>"))
    marked = F.concat(tokens, F.array(F.lit(None).cast("string")))
    exploded = (
        questions.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .select("year", "month", F.explode(marked).alias("word"))
    )
    per_month = (
        exploded.where(F.col("word").isNull() | ~is_stop_word("word"))
        .groupBy("year", "month", F.when(F.col("word").isin(names), F.col("word")).alias("term"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("year", "month")
        .agg(F.map_from_entries(F.collect_list(F.when(F.col("term").isNotNull(), F.struct("term", "n")))).alias("hits"))
    )
    spread = per_month.select("year", "month", "hits", F.explode(_term_structs(terms)).alias("t"))
    return spread.select(
        "year",
        "month",
        F.col("t.term").alias("term"),
        F.coalesce(F.try_element_at("hits", F.col("t.term")), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def rising_terms(words: DataFrame, terms: Terms, years: Iterable[int] = range(2009, 2017)) -> DataFrame:
    """Year-over-year change of each term's count: year, term, occurrences, previous, change."""
    years = sorted(int(y) for y in years)
    span = list(range(years[0] - 1, years[-1] + 1))
    # The zero-filled grid holds every consecutive year of the span, so the
    # previous row of a term's window is exactly the year before.
    counts = term_counts(words, terms, span)
    prev = F.coalesce(F.lag("occurrences").over(Window.partitionBy("term").orderBy("year")), F.lit(0)).cast("bigint")
    with_prev = counts.withColumn("previous", prev)
    return with_prev.where(F.col("year").isin(years)).select(
        "year", "term", "occurrences", "previous", (F.col("occurrences") - F.col("previous")).alias("change")
    )


def term_share_by_year(words: DataFrame, terms: Terms, years: Iterable[int] = TREND_YEARS) -> DataFrame:
    """Each term's yearly count as a share of the year's tokens: year, term, occurrences, tokens, share."""
    years = [int(y) for y in years]
    table = term_table(words.sparkSession, terms)
    # One pass over the words: every token lands in its term's row or in the
    # year's NULL-term row; each year then becomes one row with its token total
    # and a term -> count map, joined once onto the (year, term) grid.
    per_year = (
        words.where(F.col("year").isin(years))
        .join(known_terms(table), "word", "left")
        .groupBy("year", "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("year")
        .agg(
            F.sum("n").alias("tokens"),
            F.map_from_entries(F.collect_list(F.when(F.col("term").isNotNull(), F.struct("term", "n")))).alias("hits"),
        )
    )
    grid = _term_grid(table, years)
    joined = grid.join(per_year, "year", "left").select(
        "year",
        "term",
        F.coalesce(F.try_element_at("hits", F.col("term")), F.lit(0)).cast("bigint").alias("occurrences"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
    )
    return joined.select(
        "year",
        "term",
        "occurrences",
        "tokens",
        F.when(F.col("tokens") > 0, F.col("occurrences") / F.col("tokens")).alias("share"),
    )


# Reference SQL (DuckDB) over the raw tables.
def _term_trends_sql(list_name: str) -> str:
    return TITLE_TOKENS_SQL + f"""
, terms AS (SELECT term, position FROM term_lists WHERE list_name = '{list_name}'),
grid AS (SELECT CAST(y.year AS INTEGER) AS year, term, position FROM range(2008, 2017) y(year), terms),
hits AS (SELECT year, word, count(*) AS n FROM title_words GROUP BY year, word)
SELECT g.year, g.term, CAST(coalesce(h.n, 0) AS BIGINT) AS occurrences,
    CAST(row_number() OVER (PARTITION BY g.year ORDER BY coalesce(h.n, 0) DESC, g.position) AS INTEGER) AS rank
FROM grid g LEFT JOIN hits h ON h.year = g.year AND h.word = g.term
"""


LANGUAGE_TRENDS_SQL = _term_trends_sql("languages")
EDITOR_TRENDS_SQL = _term_trends_sql("editors")

TERM_COUNT_IN_YEAR_SQL = TITLE_TOKENS_SQL + """
SELECT 2008 AS year, 'sql' AS term, count(*) AS occurrences
FROM title_words WHERE year = 2008 AND word = 'sql'
"""

MONTHLY_LANGUAGE_TRENDS_SQL = TITLE_TOKENS_SQL + """
, terms AS (SELECT term FROM term_lists WHERE list_name = 'languages'),
months AS (SELECT DISTINCT year, month FROM typed_questions WHERE year IS NOT NULL AND month IS NOT NULL),
hits AS (SELECT year, month, word, count(*) AS n FROM title_words GROUP BY year, month, word)
SELECT m.year, m.month, t.term, CAST(coalesce(h.n, 0) AS BIGINT) AS occurrences
FROM months m CROSS JOIN terms t
LEFT JOIN hits h ON h.year = m.year AND h.month = m.month AND h.word = t.term
"""

RISING_LANGUAGES_SQL = TITLE_TOKENS_SQL + """
, terms AS (SELECT term FROM term_lists WHERE list_name = 'languages'),
hits AS (SELECT year, word, count(*) AS n FROM title_words GROUP BY year, word)
SELECT CAST(y.year AS INTEGER) AS year, t.term,
    CAST(coalesce(h.n, 0) AS BIGINT) AS occurrences,
    CAST(coalesce(p.n, 0) AS BIGINT) AS previous,
    CAST(coalesce(h.n, 0) - coalesce(p.n, 0) AS BIGINT) AS change
FROM range(2009, 2017) y(year) CROSS JOIN terms t
LEFT JOIN hits h ON h.year = y.year AND h.word = t.term
LEFT JOIN hits p ON p.year = y.year - 1 AND p.word = t.term
"""

TERM_SHARE_BY_YEAR_SQL = TITLE_TOKENS_SQL + """
, terms AS (SELECT term FROM term_lists WHERE list_name = 'languages'),
hits AS (SELECT year, word, count(*) AS n FROM title_words GROUP BY year, word),
totals AS (SELECT year, count(*) AS n FROM title_words GROUP BY year)
SELECT CAST(y.year AS INTEGER) AS year, t.term,
    CAST(coalesce(h.n, 0) AS BIGINT) AS occurrences,
    CAST(coalesce(tt.n, 0) AS BIGINT) AS tokens,
    CASE WHEN coalesce(tt.n, 0) > 0 THEN coalesce(h.n, 0) / tt.n END AS share
FROM range(2008, 2017) y(year) CROSS JOIN terms t
LEFT JOIN hits h ON h.year = y.year AND h.word = t.term
LEFT JOIN totals tt ON tt.year = y.year
"""
