"""Tag analyses: popularity, per-question tag lists, co-occurrence and tags by year or score.

Tags are compared exactly as stored: ``Python`` and ``python `` are tags of
their own. Counting queries aggregate in two phases, so a tag that holds a
tenth of all rows is reduced map-side before the shuffle. Joins between tags
and questions are on the question id, where neither side is skewed; building
the tag lists already partitions by that id, so the join can reuse it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagscope.operators.prepare import TYPED_QUESTIONS_SQL
from tagscope.operators.trends import TREND_YEARS, Terms, complete_term_counts, known_terms, rank_terms, term_table
from tagscope.operators.words import TITLE_TOKENS_SQL, top_k, top_k_per_group


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def tag_popularity(tags: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used tags, counting every non-null row: rank, tag, uses (ties by tag)."""
    uses = tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(_count("uses"))
    return top_k(uses, [F.desc("uses"), F.asc("tag")], k).select("rank", "tag", "uses")


def tag_vocabulary(tags: DataFrame, minimum: int = 5) -> DataFrame:
    """Tags with at least ``minimum`` rows: tag, uses (the tag-embedding vocabulary)."""
    return (
        tags.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(_count("uses"))
        .where(F.col("uses") >= minimum)
    )


def tag_lists(tags: DataFrame, order_by: str | None = None) -> DataFrame:
    """Each question's non-null tags, repeats kept: question_id, tags.

    Tags are sorted by code point, or by ``order_by`` (a column such as a
    delivered position) and then by tag. Sorting inside the array makes the
    lists independent of row order and partitioning. Ids without a question
    record are kept.
    """
    present = tags.where(F.col("tag").isNotNull())
    if order_by is None:
        return present.groupBy("question_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("k"), F.col("tag").alias("t"))))
    return present.groupBy("question_id").agg(F.transform(pairs, lambda x: x["t"]).alias("tags"))


def questions_with_tags(questions: DataFrame, lists: DataFrame) -> DataFrame:
    """Every typed question with its tag list (empty when untagged): id, year, score, tags."""
    return attach_tags(questions.select("id", "year", "score"), lists)


def attach_tags(questions: DataFrame, lists: DataFrame) -> DataFrame:
    """``questions`` with one more column, ``tags``: the tag list, empty when untagged."""
    joined = questions.join(lists.withColumnRenamed("question_id", "id"), "id", "left")
    return joined.withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))


def untagged_questions(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Typed questions without any non-null tag row: id, year."""
    tagged = tags.where(F.col("tag").isNotNull()).select(F.col("question_id").alias("id"))
    return questions.select("id", "year").join(tagged, "id", "left_anti")


def orphan_tag_rows(raw_questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag rows whose question id has no question record, counted per id: question_id, rows.

    Rows are counted per id before the anti join, so the join sees one row per id.
    """
    per_id = tags.groupBy("question_id").agg(_count("rows"))
    known = raw_questions.select(F.col("id").alias("question_id"))
    return per_id.join(known, "question_id", "left_anti")


def tag_pair_counts(tags: DataFrame) -> DataFrame:
    """Questions shared by each unordered pair of different tags: tag_a, tag_b, questions.

    Each question contributes every pair of its distinct tags once. The
    self-join is on the question id after de-duplicating (question, tag), so
    repeated assignments do not multiply pairs; a question with an unusually
    long tag list is split across tasks by adaptive skew-join handling.
    """
    distinct = tags.where(F.col("tag").isNotNull()).select("question_id", "tag").distinct()
    a = distinct.select("question_id", F.col("tag").alias("tag_a"))
    b = distinct.select("question_id", F.col("tag").alias("tag_b"))
    pairs = a.join(b, "question_id").where(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(_count("questions"))


def tag_pair_lift(tags: DataFrame, min_questions: int = 5) -> DataFrame:
    """How much more often two tags share a question than chance would give: tag_a, tag_b, questions, lift.

    lift = shared * N / (questions_a * questions_b), where N is the number of
    questions with at least one non-null tag and questions_x the number
    carrying tag x. Pairs sharing fewer than ``min_questions`` questions are
    left out, as their lift is mostly noise. The per-tag counts have one row
    per tag; Spark broadcasts them only when their measured size allows.
    """
    distinct = tags.where(F.col("tag").isNotNull()).select("question_id", "tag").distinct()
    per_tag = distinct.groupBy("tag").agg(_count("n"))
    total = distinct.agg(F.count_distinct("question_id")).scalar()
    pairs = tag_pair_counts(tags).where(F.col("questions") >= min_questions)
    a = per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a"))
    b = per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b"))
    joined = pairs.join(a, "tag_a").join(b, "tag_b")
    lift = F.col("questions") * total.cast("double") / (F.col("n_a") * F.col("n_b"))
    return joined.select("tag_a", "tag_b", "questions", lift.alias("lift"))


def tag_pair_lift_by_year(with_tags: DataFrame) -> DataFrame:
    """How much more often than by chance two tags meet within each known year: year, tag_a, tag_b, questions, lift.

    lift = shared * N / (questions_a * questions_b), all counted over the
    year's questions that have tags. Every pair of different tags that a
    question of the year carries is reported.
    """
    listed = with_tags.where(F.col("year").isNotNull() & (F.size("tags") > 0)).select("year", F.array_sort(F.array_distinct("tags")).alias("tags"))
    total = listed.groupBy("year").agg(_count("n"))
    per_tag = listed.select("year", F.explode("tags").alias("tag")).groupBy("year", "tag").agg(_count("n"))
    first = listed.select("year", "tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = first.select("year", "tag_a", F.explode(F.expr("slice(tags, at + 2, size(tags))")).alias("tag_b"))
    shared = pairs.groupBy("year", "tag_a", "tag_b").agg(_count("questions"))
    a = per_tag.select("year", F.col("tag").alias("tag_a"), F.col("n").alias("n_a"))
    b = per_tag.select("year", F.col("tag").alias("tag_b"), F.col("n").alias("n_b"))
    joined = shared.join(a, ["year", "tag_a"]).join(b, ["year", "tag_b"]).join(total, "year")
    lift = F.col("questions") * F.col("n").cast("double") / (F.col("n_a") * F.col("n_b"))
    return joined.select("year", "tag_a", "tag_b", "questions", lift.alias("lift"))


def _question_tags(with_tags: DataFrame) -> DataFrame:
    """One row per (typed question, distinct tag): the question's columns plus ``tag``."""
    return with_tags.select("id", "year", "score", F.explode(F.array_distinct("tags")).alias("tag"))


def tag_trends_by_year(with_tags: DataFrame) -> DataFrame:
    """Questions carrying each tag per known year: year, tag, questions."""
    per = _question_tags(with_tags.where(F.col("year").isNotNull()))
    return per.groupBy("year", "tag").agg(_count("questions"))


def top_tags_per_year(trends: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most carried tags of each year, ties by tag: year, rank, tag, questions."""
    ranked = top_k_per_group(trends, ["year"], [F.desc("questions"), F.asc("tag")], k)
    return ranked.select("year", "rank", "tag", "questions")


def tags_per_question_histogram(with_tags: DataFrame) -> DataFrame:
    """How many typed questions carry each number of distinct tags: tags, questions."""
    return (
        with_tags.select(F.size(F.array_distinct("tags")).cast("int").alias("tags"))
        .groupBy("tags")
        .agg(_count("questions"))
    )


def tag_score_summary(with_tags: DataFrame) -> DataFrame:
    """Scores of the questions carrying each tag: tag, questions, score_count, mean_score, max_score."""
    return (
        _question_tags(with_tags)
        .groupBy("tag")
        .agg(
            _count("questions"),
            F.count("score").alias("score_count"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )


def top_questions_per_tag(with_tags: DataFrame) -> DataFrame:
    """Every scored question whose score is its tag's highest, ties kept: tag, id, score, year."""
    scored = _question_tags(with_tags.where(F.col("score").isNotNull()))
    window = Window.partitionBy("tag").orderBy(F.desc("score"))
    return (
        scored.select("tag", "id", "score", "year", F.rank().over(window).alias("r"))
        .where(F.col("r") == 1)
        .drop("r")
    )


def tag_term_trends(with_tags: DataFrame, terms: Terms, years: Iterable[int] = TREND_YEARS) -> DataFrame:
    """Questions per year carrying a tag equal to each term, zeros included: year, term, questions, rank."""
    years = [int(y) for y in years]
    table = term_table(with_tags.sparkSession, terms)
    hits = (
        _question_tags(with_tags.where(F.col("year").isin(years)))
        .join(known_terms(table).withColumnRenamed("word", "tag"), "tag")
        .groupBy("year", "term")
        .agg(_count("occurrences"))
    )
    counts = complete_term_counts(hits, table, years).withColumnRenamed("occurrences", "questions")
    return rank_terms(counts, value="questions").select("year", "term", "questions", "rank")


def title_words_by_tag(words: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent title words among each tag's questions: tag, rank, word, occurrences.

    ``words`` has one row per title token occurrence of a typed question,
    with its ``id``; ``tags`` the raw tag assignments. A tag repeated on a
    question counts that question once, and tag rows of ids without a
    question record find no words, so they drop out of the join. Word counts
    per question are taken first, so the join moves one row per distinct word
    of a title; both sides are already partitioned by question id.
    """
    per_question = words.groupBy("id", "word").agg(_count("n"))
    pairs = tags.where(F.col("tag").isNotNull()).select(F.col("question_id").alias("id"), "tag").distinct()
    counts = (
        per_question.join(pairs, "id")
        .groupBy("tag", "word")
        .agg(F.sum("n").cast("bigint").alias("occurrences"))
    )
    ranked = top_k_per_group(counts, ["tag"], [F.desc("occurrences"), F.asc("word")], k)
    return ranked.select("tag", "rank", "word", "occurrences")


# Reference SQL (DuckDB) over the raw tables.
TAG_LISTS_CTE = """
, tag_lists AS (
    SELECT question_id, list_sort(list(tag)) AS tags FROM question_tags WHERE tag IS NOT NULL GROUP BY question_id
),
with_tags AS (
    SELECT q.id, q.year, q.score, coalesce(l.tags, []::VARCHAR[]) AS tags
    FROM typed_questions q LEFT JOIN tag_lists l ON l.question_id = q.id
),
question_tag AS (
    SELECT DISTINCT id, year, score, unnest(tags) AS tag FROM with_tags
)
"""

TAG_PAIR_LIFT_SQL = """
WITH d AS (SELECT DISTINCT question_id, tag FROM question_tags WHERE tag IS NOT NULL),
per_tag AS (SELECT tag, count(*) AS n FROM d GROUP BY tag),
total AS (SELECT count(DISTINCT question_id) AS total FROM d),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
    FROM d a JOIN d b ON a.question_id = b.question_id AND a.tag < b.tag
    GROUP BY a.tag, b.tag HAVING count(*) >= 5
)
SELECT p.tag_a, p.tag_b, p.questions, p.questions * t.total / (na.n * nb.n) AS lift
FROM pairs p JOIN per_tag na ON na.tag = p.tag_a JOIN per_tag nb ON nb.tag = p.tag_b, total t
"""

TAG_POPULARITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS uses
FROM question_tags WHERE tag IS NOT NULL GROUP BY tag ORDER BY rank LIMIT 20
"""

TAG_USES_SQL = """
SELECT tag, count(*) AS uses FROM question_tags WHERE tag IS NOT NULL GROUP BY tag
"""

TAG_VOCABULARY_SQL = """
SELECT tag, count(*) AS uses FROM question_tags WHERE tag IS NOT NULL GROUP BY tag HAVING count(*) >= 5
"""

TAG_LISTS_SQL = """
SELECT question_id, list_sort(list(tag)) AS tags FROM question_tags WHERE tag IS NOT NULL GROUP BY question_id
"""

QUESTIONS_WITH_TAGS_SQL = TYPED_QUESTIONS_SQL + TAG_LISTS_CTE + """
SELECT id, year, score, tags FROM with_tags
"""

UNTAGGED_QUESTIONS_SQL = TYPED_QUESTIONS_SQL + """
SELECT id, year FROM typed_questions q
WHERE NOT EXISTS (SELECT 1 FROM question_tags t WHERE t.question_id = q.id AND t.tag IS NOT NULL)
"""

ORPHAN_TAG_ROWS_SQL = """
SELECT question_id, count(*) AS rows FROM question_tags t
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.id = t.question_id)
GROUP BY question_id
"""

TAG_PAIR_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT question_id, tag FROM question_tags WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM d a JOIN d b ON a.question_id = b.question_id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

TAG_TRENDS_BY_YEAR_SQL = TYPED_QUESTIONS_SQL + TAG_LISTS_CTE + """
SELECT year, tag, count(*) AS questions FROM question_tag WHERE year IS NOT NULL GROUP BY year, tag
"""

TOP_TAGS_PER_YEAR_SQL = TYPED_QUESTIONS_SQL + TAG_LISTS_CTE + """
SELECT year, rank, tag, questions FROM (
    SELECT year, tag, count(*) AS questions,
        CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, tag) AS INTEGER) AS rank
    FROM question_tag WHERE year IS NOT NULL GROUP BY year, tag
) WHERE rank <= 10
"""

TAGS_PER_QUESTION_HISTOGRAM_SQL = TYPED_QUESTIONS_SQL + TAG_LISTS_CTE + """
SELECT CAST(len(list_distinct(tags)) AS INTEGER) AS tags, count(*) AS questions FROM with_tags GROUP BY 1
"""

TAG_SCORE_SUMMARY_SQL = TYPED_QUESTIONS_SQL + TAG_LISTS_CTE + """
SELECT tag, count(*) AS questions, count(score) AS score_count, avg(score) AS mean_score, max(score) AS max_score
FROM question_tag GROUP BY tag
"""

TOP_QUESTIONS_PER_TAG_SQL = TYPED_QUESTIONS_SQL + TAG_LISTS_CTE + """
SELECT tag, id, score, year FROM (
    SELECT tag, id, score, year, rank() OVER (PARTITION BY tag ORDER BY score DESC) AS r
    FROM question_tag WHERE score IS NOT NULL
) WHERE r = 1
"""

TAG_LANGUAGE_TRENDS_SQL = TYPED_QUESTIONS_SQL + TAG_LISTS_CTE + """
, terms AS (SELECT term, position FROM term_lists WHERE list_name = 'languages'),
grid AS (SELECT CAST(y.year AS INTEGER) AS year, term, position FROM range(2008, 2017) y(year), terms),
hits AS (SELECT year, tag, count(*) AS n FROM question_tag GROUP BY year, tag)
SELECT g.year, g.term, CAST(coalesce(h.n, 0) AS BIGINT) AS questions,
    CAST(row_number() OVER (PARTITION BY g.year ORDER BY coalesce(h.n, 0) DESC, g.position) AS INTEGER) AS rank
FROM grid g LEFT JOIN hits h ON h.year = g.year AND h.tag = g.term
"""

TITLE_WORDS_BY_TAG_SQL = TITLE_TOKENS_SQL + TAG_LISTS_CTE + """
, pairs AS (SELECT DISTINCT id, tag FROM question_tag)
SELECT tag, rank, word, occurrences FROM (
    SELECT p.tag, w.word, count(*) AS occurrences,
        CAST(row_number() OVER (PARTITION BY p.tag ORDER BY count(*) DESC, w.word) AS INTEGER) AS rank
    FROM pairs p JOIN title_words w ON w.id = p.id GROUP BY p.tag, w.word
) WHERE rank <= 5
"""
