"""Programming languages across titles, tags and askers.

The term table is joined, never collected: Spark broadcasts it while it is
small and shuffles it beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.prepare import TYPED_QUESTIONS_SQL
from tagscope.operators.tags import TAG_LISTS_CTE
from tagscope.operators.words import TITLE_TOKENS_SQL


def listed_terms(terms: DataFrame, list_name: str) -> DataFrame:
    """The distinct terms of one keyword list with their first position: term, position."""
    chosen = terms.where((F.col("list_name") == list_name) & F.col("term").isNotNull())
    return chosen.groupBy("term").agg(F.min("position").alias("position"))


def keyword_tag_agreement(tokens: DataFrame, with_tags: DataFrame, terms: DataFrame, list_name: str = "languages") -> DataFrame:
    """How well keywords in titles agree with tags: term, in_title, in_tags, in_both, precision, recall.

    Counts are questions, each once a term. Words and tags that are no listed
    term go before the shuffle. Terms that never occur have zeros, and a share
    without a divisor is NULL.
    """
    listed = listed_terms(terms, list_name).select("term")
    titles = tokens.select("id", F.explode("tokens").alias("term"), F.lit(1).alias("title"), F.lit(0).alias("tag"))
    tagged = with_tags.select("id", F.explode("tags").alias("term"), F.lit(0).alias("title"), F.lit(1).alias("tag"))
    uses = titles.union(tagged).join(listed, "term", "left_semi").groupBy("term", "id").agg(F.max("title").alias("title"), F.max("tag").alias("tag"))
    counts = uses.groupBy("term").agg(F.sum("title").alias("in_title"), F.sum("tag").alias("in_tags"), F.sum(F.col("title") * F.col("tag")).alias("in_both"))
    full = listed.join(counts, "term", "left").na.fill(0)
    return full.select(
        "*",
        F.when(F.col("in_title") > 0, F.col("in_both") / F.col("in_title")).alias("precision"),
        F.when(F.col("in_tags") > 0, F.col("in_both") / F.col("in_tags")).alias("recall"),
    )


def language_migration(questions: DataFrame, with_tags: DataFrame, terms: DataFrame, list_name: str = "languages") -> DataFrame:
    """How many askers move from one language to another in the next year: year, from_term, to_term, owners.

    An owner's language in a year is the listed tag on most of their questions
    of that year, ties by list position. Owners who stay are counted as well.
    """
    asked = questions.where(F.col("owner_user_id").isNotNull() & F.col("year").isNotNull()).select("id", "owner_user_id", "year")
    tagged = with_tags.select("id", F.explode(F.array_distinct("tags")).alias("term")).join(listed_terms(terms, list_name), "term")
    used = asked.join(tagged, "id").groupBy("owner_user_id", "year", "term", "position").agg(F.count("*").alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("order"), "position", "term"))
    language = used.groupBy("owner_user_id", "year").agg(first["term"].alias("from_term"))
    later = language.select("owner_user_id", (F.col("year") - 1).alias("year"), F.col("from_term").alias("to_term"))
    return language.join(later, ["owner_user_id", "year"]).groupBy("year", "from_term", "to_term").agg(F.count("*").alias("owners"))


# Reference SQL (DuckDB) over the raw tables.
KEYWORD_TAG_AGREEMENT_SQL = TITLE_TOKENS_SQL + TAG_LISTS_CTE + """
, terms AS (SELECT DISTINCT term FROM term_lists WHERE list_name = 'languages' AND term IS NOT NULL),
titles AS (SELECT word AS term, count(DISTINCT id) AS n FROM title_words GROUP BY word),
tagged AS (SELECT tag AS term, count(DISTINCT id) AS n FROM question_tag GROUP BY tag),
agreed AS (SELECT tag AS term, count(DISTINCT w.id) AS n FROM title_words w JOIN question_tag q ON q.id = w.id AND q.tag = w.word GROUP BY tag)
SELECT term, coalesce(t.n, 0) AS in_title, coalesce(g.n, 0) AS in_tags, coalesce(b.n, 0) AS in_both,
    coalesce(b.n, 0) / t.n AS precision, coalesce(b.n, 0) / g.n AS recall
FROM terms LEFT JOIN titles t USING (term) LEFT JOIN tagged g USING (term) LEFT JOIN agreed b USING (term)
"""

LANGUAGE_MIGRATION_SQL = TYPED_QUESTIONS_SQL + TAG_LISTS_CTE + """
, terms AS (SELECT term, min(position) AS position FROM term_lists WHERE list_name = 'languages' GROUP BY term),
used AS (
    SELECT q.owner_user_id AS owner, q.year, t.term, t.position, count(*) AS n
    FROM typed_questions q JOIN question_tag g ON g.id = q.id JOIN terms t ON t.term = g.tag
    WHERE q.owner_user_id IS NOT NULL AND q.year IS NOT NULL GROUP BY ALL
),
main AS (SELECT * FROM used QUALIFY row_number() OVER (PARTITION BY owner, year ORDER BY n DESC, position, term) = 1)
SELECT a.year, a.term AS from_term, b.term AS to_term, count(*) AS owners
FROM main a JOIN main b ON b.owner = a.owner AND b.year = a.year + 1 GROUP BY ALL
"""
