"""Profiling the typed question table: counts by calendar part and score statistics.

All of these are single grouped aggregates. Spark plans them in two phases
(partial aggregate per task, then a shuffle of one row per group and task),
so a year, hour or owner holding a large share of the rows never sends those
rows through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.calendar import creation_parts
from tagscope.operators.basics import counts_by, distinct_values, group_maxima, in_years
from tagscope.operators.prepare import TYPED_QUESTIONS_SQL
from tagscope.operators.words import top_k

RECENT_YEARS = (2013, 2014, 2015, 2016)


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def question_profile(questions: DataFrame, unique_ids: bool = True) -> DataFrame:
    """One row: questions, distinct_ids, distinct_owners, score_count, score_mean,
    score_stddev (sample), score_min, score_max.

    A NULL owner counts as one distinct owner (distinct rows, as ``SELECT
    DISTINCT`` counts them). ``unique_ids`` states that ids are already unique,
    as ``load_questions`` guarantees; the distinct id count is then the row
    count and the plan keeps a single distinct aggregate, avoiding an
    ``Expand`` that would multiply every row before the shuffle.
    """
    distinct_ids = F.count(F.lit(1)) if unique_ids else F.count_distinct("id")
    return questions.agg(
        _count("questions"),
        distinct_ids.alias("distinct_ids"),
        F.count_distinct(F.struct("owner_user_id")).alias("distinct_owners"),
        F.count("score").alias("score_count"),
        F.avg("score").alias("score_mean"),
        F.stddev_samp("score").alias("score_stddev"),
        F.min("score").alias("score_min"),
        F.max("score").alias("score_max"),
    )


def distinct_years(questions: DataFrame) -> DataFrame:
    """The creation years present, NULL included when some year is unknown: year."""
    return distinct_values(questions, "year")


def questions_per_year(questions: DataFrame) -> DataFrame:
    """Questions per creation year, unknown years as one NULL row: year, questions."""
    return counts_by(questions, "year", name="questions")


def questions_per_month(questions: DataFrame) -> DataFrame:
    """Questions per (year, month), both known: year, month, questions."""
    return (
        questions.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(_count("questions"))
    )


def questions_per_year_hour(questions: DataFrame) -> DataFrame:
    """Questions per (year, hour of day as written), both known: year, hour, questions."""
    return (
        questions.where(F.col("year").isNotNull() & F.col("hour").isNotNull())
        .groupBy("year", "hour")
        .agg(_count("questions"))
    )


def hour_histogram(questions: DataFrame, years: Iterable[int] = RECENT_YEARS) -> DataFrame:
    """Questions per hour of day within each requested year, all years in one pass.

    Hours without questions give no row. Columns: year, hour, questions.
    """
    years = [int(y) for y in years]
    return (
        questions.where(F.col("year").isin(years) & F.col("hour").isNotNull())
        .groupBy("year", "hour")
        .agg(_count("questions"))
    )


def questions_in_years(questions: DataFrame, years: Iterable[int] = RECENT_YEARS) -> DataFrame:
    """The questions of the requested years, every column unchanged."""
    return in_years(questions, years)


def score_summary_by_year(questions: DataFrame) -> DataFrame:
    """Score statistics per known year: year, questions, score_count, score_mean,
    score_stddev (sample), score_min, score_max."""
    return (
        questions.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            _count("questions"),
            F.count("score").alias("score_count"),
            F.avg("score").alias("score_mean"),
            F.stddev_samp("score").alias("score_stddev"),
            F.min("score").alias("score_min"),
            F.max("score").alias("score_max"),
        )
    )


def closed_share_by_year(raw: DataFrame) -> DataFrame:
    """Share of each known year's questions that were closed: year, questions, closed, share.

    A question is closed when its closed date is a readable instant; ``NA``
    marks an open question, and a NULL or unreadable closed date counts as
    not closed. Each id counts once (repeated deliveries are identical).
    """
    flagged = raw.select(
        "id",
        creation_parts("creation_date").getField("year").alias("year"),
        creation_parts("closed_date").getField("valid").alias("closed"),
    ).distinct()
    return (
        flagged.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(_count("questions"), F.count(F.when(F.col("closed"), F.lit(1))).alias("closed"))
        .withColumn("share", F.col("closed") / F.col("questions"))
    )


def questions_per_weekday_hour(raw: DataFrame) -> DataFrame:
    """Questions per (year, ISO weekday, hour), weekday from the written date: year, weekday, hour, questions.

    Weekday 1 is Monday and 7 Sunday. Like the hour, it is the day as written,
    never shifted by an offset. Each id counts once (repeats are identical).
    """
    parts = raw.select("id", creation_parts("creation_date").alias("p")).distinct()
    dated = parts.where(F.col("p.valid")).select(
        F.col("p.year").alias("year"),
        (F.weekday(F.make_date("p.year", "p.month", "p.day")) + 1).cast("int").alias("weekday"),
        F.col("p.hour").alias("hour"),
    )
    return counts_by(dated, "year", "weekday", "hour", name="questions")


def owner_retention_by_cohort(questions: DataFrame) -> DataFrame:
    """Owners grouped by the year of their first question, and how many ask in each year since.

    Columns: cohort (first year), year, owners (distinct owners of the cohort
    asking that year), cohort_size. The year equal to the cohort is the whole
    cohort. Owner-years are de-duplicated before the join on owner, so even
    the most active owner contributes one row per year.
    """
    active = (
        questions.where(F.col("owner_user_id").isNotNull() & F.col("year").isNotNull())
        .select("owner_user_id", "year")
        .distinct()
    )
    cohorts = active.groupBy("owner_user_id").agg(F.min("year").alias("cohort"))
    per_year = active.join(cohorts, "owner_user_id").groupBy("cohort", "year").agg(_count("owners"))
    sizes = cohorts.groupBy("cohort").agg(_count("cohort_size"))
    return per_year.join(sizes, "cohort").select("cohort", "year", "owners", "cohort_size")


def yearly_max_score(questions: DataFrame) -> DataFrame:
    """The highest score of each year value, the NULL year included: year, max_score."""
    return group_maxima(questions, "year", "score")


def owner_question_counts(questions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` owners asking most, ties by smaller id: rank, owner_user_id,
    questions, first_year, last_year."""
    per_owner = (
        questions.where(F.col("owner_user_id").isNotNull())
        .groupBy("owner_user_id")
        .agg(_count("questions"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    ranked = top_k(per_owner, [F.desc("questions"), F.asc("owner_user_id")], k)
    return ranked.select("rank", "owner_user_id", "questions", "first_year", "last_year")


# Reference SQL (DuckDB) over the raw tables.
QUESTION_PROFILE_SQL = TYPED_QUESTIONS_SQL + """
SELECT count(*) AS questions, count(DISTINCT id) AS distinct_ids,
    (SELECT count(*) FROM (SELECT DISTINCT owner_user_id FROM typed_questions)) AS distinct_owners,
    count(score) AS score_count, avg(score) AS score_mean, stddev_samp(score) AS score_stddev,
    min(score) AS score_min, max(score) AS score_max
FROM typed_questions
"""

DISTINCT_YEARS_SQL = TYPED_QUESTIONS_SQL + """
SELECT DISTINCT year FROM typed_questions
"""

QUESTIONS_PER_YEAR_SQL = TYPED_QUESTIONS_SQL + """
SELECT year, count(*) AS questions FROM typed_questions GROUP BY year
"""

QUESTIONS_PER_MONTH_SQL = TYPED_QUESTIONS_SQL + """
SELECT year, month, count(*) AS questions FROM typed_questions
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""

QUESTIONS_PER_YEAR_HOUR_SQL = TYPED_QUESTIONS_SQL + """
SELECT year, hour, count(*) AS questions FROM typed_questions
WHERE year IS NOT NULL AND hour IS NOT NULL GROUP BY year, hour
"""

HOUR_HISTOGRAM_SQL = TYPED_QUESTIONS_SQL + """
SELECT year, hour, count(*) AS questions FROM typed_questions
WHERE year IN (2013, 2014, 2015, 2016) AND hour IS NOT NULL GROUP BY year, hour
"""

QUESTIONS_IN_YEARS_SQL = TYPED_QUESTIONS_SQL + """
SELECT id, owner_user_id, title, score, year, month, hour FROM typed_questions
WHERE year IN (2013, 2014, 2015, 2016)
"""

SCORE_SUMMARY_BY_YEAR_SQL = TYPED_QUESTIONS_SQL + """
SELECT year, count(*) AS questions, count(score) AS score_count, avg(score) AS score_mean,
    stddev_samp(score) AS score_stddev, min(score) AS score_min, max(score) AS score_max
FROM typed_questions WHERE year IS NOT NULL GROUP BY year
"""

CLOSED_SHARE_BY_YEAR_SQL = TYPED_QUESTIONS_SQL + r"""
, closed AS (
    SELECT DISTINCT q.id, trim(q.closed_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c
    FROM questions q
),
flags AS (
    SELECT t.id, t.year,
        coalesce(regexp_full_match(c.c, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}))?')
            AND try_strptime(substr(c.c, 1, 10) || ' ' ||
                             CASE WHEN length(c.c) > 10 THEN substr(c.c, 12, 8) ELSE '00:00:00' END,
                             '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS is_closed
    FROM typed_questions t JOIN closed c ON c.id = t.id
)
SELECT year, count(*) AS questions, count(*) FILTER (WHERE is_closed) AS closed,
    count(*) FILTER (WHERE is_closed) / count(*) AS share
FROM flags WHERE year IS NOT NULL GROUP BY year
"""

QUESTIONS_PER_WEEKDAY_HOUR_SQL = TYPED_QUESTIONS_SQL + """
SELECT year, CAST(isodow(make_date(year, month, CAST(substr(t, 9, 2) AS INTEGER))) AS INTEGER) AS weekday,
    hour, count(*) AS questions
FROM typed_questions t1 JOIN (SELECT DISTINCT id, t FROM checked) c USING (id)
WHERE year IS NOT NULL GROUP BY ALL
"""

OWNER_RETENTION_BY_COHORT_SQL = TYPED_QUESTIONS_SQL + """
, active AS (SELECT DISTINCT owner_user_id, year FROM typed_questions WHERE owner_user_id IS NOT NULL AND year IS NOT NULL),
cohorts AS (SELECT owner_user_id, min(year) AS cohort FROM active GROUP BY owner_user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, a.year, count(*) AS owners, s.cohort_size
FROM active a JOIN cohorts c USING (owner_user_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, a.year, s.cohort_size
"""

YEARLY_MAX_SCORE_SQL = TYPED_QUESTIONS_SQL + """
SELECT year, max(score) AS max_score FROM typed_questions GROUP BY year
"""

OWNER_QUESTION_COUNTS_SQL = TYPED_QUESTIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, owner_user_id) AS INTEGER) AS rank,
    owner_user_id, count(*) AS questions, min(year) AS first_year, max(year) AS last_year
FROM typed_questions WHERE owner_user_id IS NOT NULL
GROUP BY owner_user_id ORDER BY rank LIMIT 20
"""
