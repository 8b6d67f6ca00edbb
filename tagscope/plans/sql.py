"""Ad-hoc Spark SQL over the prepared tables.

Statements name their tables in braces. The DataFrames are handed to Spark with
the statement, so no view of the session is made or replaced, and Catalyst plans
the statement as it would the equivalent DataFrame calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.plans.archive import Archive

# How broad each year's questions are: their different tags, and the tags that an average tagged question carries.
TAG_BREADTH = """
WITH given AS (SELECT DISTINCT question_id, tag FROM {question_tags} WHERE tag IS NOT NULL)
SELECT q.year, count(DISTINCT g.tag) AS tags, count(*) / count(DISTINCT q.id) AS tags_per_question
FROM {questions} q JOIN given g ON g.question_id = q.id
GROUP BY q.year
"""


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query``, in which ``{name}`` stands for the table given under that name."""
    return spark.sql(query, **tables)


def run_sql_on_questions(spark: SparkSession, data_dir: str, query: str = TAG_BREADTH) -> DataFrame:
    """Answer ``query`` over the typed ``{questions}`` and raw ``{question_tags}`` of an archive."""
    archive = Archive(spark, data_dir)
    return run_sql(spark, query, questions=archive.questions, question_tags=archive.tags)
