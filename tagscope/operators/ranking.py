"""Ranking questions by score: archive-wide top-k and the best of each year.

Two readings of "best question per year" are kept apart:

* ``best_questions_per_year`` returns, for each year, the questions whose
  score equals that year's maximum (ties kept). ``rank() == 1`` over a
  year window is planned with a partial group limit before the shuffle, so a
  year with a third of all rows sends only its local leaders.
* ``yearly_max_score_matches`` reproduces the uncorrelated ``IN`` subquery:
  questions whose score equals *any* year's maximum, whatever their own year.
  It is a left-semi join against the per-year maxima; that side has one row
  per distinct year, and Spark broadcasts it only when its measured size is
  under the broadcast threshold (otherwise a shuffle join runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.basics import matching_group_maxima, top_per_group
from tagscope.operators.prepare import TYPED_QUESTIONS_SQL
from tagscope.operators.words import top_k


def top_scored_questions(questions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scored questions, ties by smaller id: rank, id, score, title, year."""
    scored = questions.where(F.col("score").isNotNull()).select("id", "score", "title", "year")
    ranked = top_k(scored, [F.desc("score"), F.asc("id")], k)
    return ranked.select("rank", "id", "score", "title", "year")


def best_questions_per_year(questions: DataFrame) -> DataFrame:
    """Every question scoring its year's maximum, ties kept: year, id, score, title."""
    return top_per_group(questions.select("year", "id", "score", "title"), "year", "score")


def yearly_max_score_matches(questions: DataFrame) -> DataFrame:
    """Questions whose score equals the maximum of any year group: id, score, year, title."""
    return matching_group_maxima(questions, "year", "score").select("id", "score", "year", "title")


# Reference SQL (DuckDB) over the raw tables.
TOP_SCORED_QUESTIONS_SQL = TYPED_QUESTIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, score, title, year
FROM typed_questions WHERE score IS NOT NULL ORDER BY rank LIMIT 20
"""

BEST_QUESTIONS_PER_YEAR_SQL = TYPED_QUESTIONS_SQL + """
SELECT year, id, score, title FROM (
    SELECT year, id, score, title, rank() OVER (PARTITION BY year ORDER BY score DESC) AS r
    FROM typed_questions WHERE year IS NOT NULL AND score IS NOT NULL
) WHERE r = 1
"""

YEARLY_MAX_SCORE_MATCHES_SQL = TYPED_QUESTIONS_SQL + """
SELECT id, score, year, title FROM typed_questions
WHERE score IN (SELECT max(score) FROM typed_questions GROUP BY year)
"""
