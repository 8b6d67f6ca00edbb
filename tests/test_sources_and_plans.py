"""CSV sources, ad-hoc SQL and the end-to-end study."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagscope.operators import prepare, tags
from tagscope.plans import jobs, sql, study
from tagscope.sources import read_question_tags, read_questions
from tests.oracle import rows_of


def test_csv_export_round_trip(spark, mid_dir):
    """Raw records written as a camel-case CSV export (titles may hold line breaks) read back identically."""
    raw = spark.read.parquet(os.path.join(mid_dir, "questions.parquet"))
    folder = tempfile.mkdtemp(prefix="csv-export-")
    exported = raw.select(
        F.col("id").alias("Id"), F.col("owner_user_id").alias("OwnerUserId"),
        F.col("creation_date").alias("CreationDate"), F.col("closed_date").alias("ClosedDate"),
        F.col("score").alias("Score"), F.col("title").alias("Title"),
    )
    options = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "nullValue": "\\N"}
    keep_spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    exported.write.options(**options, **keep_spaces).csv(os.path.join(folder, "questions"))
    back = read_questions(spark, os.path.join(folder, "questions"), fmt="csv", **options)
    typed_csv = prepare.load_questions(back)
    typed_parquet = prepare.load_questions(read_questions(spark, os.path.join(mid_dir, "questions.parquet")))
    assert rows_of(typed_csv.select(*prepare.TYPED_COLUMNS)) == rows_of(typed_parquet.select(*prepare.TYPED_COLUMNS))

    tag_raw = spark.read.parquet(os.path.join(mid_dir, "question_tags.parquet"))
    tag_raw.select(F.col("question_id").alias("Id"), F.col("tag").alias("Tag")).write.options(**options, **keep_spaces).csv(
        os.path.join(folder, "tags"))
    tags_back = read_question_tags(spark, os.path.join(folder, "tags"), fmt="csv", **options)
    assert rows_of(tags.tag_lists(tags_back)) == rows_of(tags.tag_lists(tag_raw))


def test_csv_archive(spark):
    """Jobs read an archive of CSV files; the rows are made up to hold all that needs quoting."""
    titles = ['a, "b"\nc', " outer ", "back\\slash\\", "", None, '"', "NA"]
    folder = tempfile.mkdtemp(prefix="csv-archive-")
    rows = [(t, str(i), "2014-01-01", i, None) for i, t in enumerate(titles)]
    keep = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    spark.createDataFrame(rows, "Title string, Score string, CreationDate string, Id long, OwnerUserId long").withColumn("ClosedDate", F.lit("NA")).write.options(**keep).csv(f"{folder}/questions.csv")
    spark.createDataFrame([(0, " b"), (0, "a"), (0, None), (0, "a"), (99, "x")], "Id long, Tag string").write.options(**keep).csv(f"{folder}/question_tags.csv")
    got = jobs.load_tagged_questions(spark, folder).orderBy("id").collect()
    assert [(r.title, r.score, r.year) for r in got] == [(t, float(i), 2014) for i, t in enumerate(titles)]
    assert [r.tags for r in got] == [[" b", "a", "a"], *[[]] * 6]


def test_strict_job_fails_on_unreadable_records(spark, odd_dir):
    with pytest.raises(Exception, match="unreadable"):
        jobs.load_questions(spark, odd_dir, strict=True)


def test_run_sql_over_typed_views(spark, mid_dir):
    breadth = {r.year: (r.tags, r.tags_per_question) for r in sql.run_sql_on_questions(spark, mid_dir).collect()}
    carried = jobs.questions_with_tags(spark, mid_dir).where("size(tags) > 0").select("id", "year", F.explode(F.array_distinct("tags")).alias("tag"))
    expected = carried.groupBy("year").agg(F.count_distinct("tag"), F.count("*") / F.count_distinct("id")).collect()
    assert len(breadth) >= 9 and breadth == {r[0]: (r[1], r[2]) for r in expected}
    assert not spark.catalog.tableExists("questions")
    counted = sql.run_sql_on_questions(
        spark, mid_dir, "SELECT count(DISTINCT q.id) AS n FROM {questions} q JOIN {question_tags} t ON t.question_id = q.id AND t.tag IS NOT NULL")
    assert counted.collect()[0].n == jobs.tag_lists(spark, mid_dir).join(
        jobs.load_questions(spark, mid_dir).select(F.col("id").alias("question_id")), "question_id").count()


def test_full_analysis_run_writes_every_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="study-")
    manifest = {r.result: (r.path, r.rows) for r in study.full_analysis_run(spark, small_dir, out_dir=out).collect()}
    expected = {
        "questions", "question_tags", "title_tokens", "question_profile", "questions_per_year",
        "top_scored_questions", "best_questions_per_year", "yearly_max_score_matches", "hour_histogram",
        "word_frequency", "yearly_token_totals", "language_trends", "editor_trends", "tag_popularity",
        "tag_lists", "title_word_vectors", "tag_vectors", "title_neighbours", "tag_neighbours",
    }
    assert set(manifest) == expected
    for name, (path, rows) in manifest.items():
        assert spark.read.parquet(path).count() == rows, name
    assert manifest["language_trends"][1] == 207 and manifest["editor_trends"][1] == 144
    assert rows_of(spark.read.parquet(manifest["language_trends"][0])) == rows_of(jobs.language_trends(spark, small_dir))
