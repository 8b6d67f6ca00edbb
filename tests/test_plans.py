"""Physical-plan properties: column pruning, no Python in the counting paths, pre-limited windows."""

from __future__ import annotations

import pytest

from tagscope.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "questions_per_year", "question_profile", "best_questions_per_year", "word_frequency", "language_trends",
    "monthly_language_trends", "tag_popularity", "tag_pair_counts", "title_words_by_tag", "approx_word_frequency",
    "invalid_question_rows",
])
def test_counting_jobs_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.questions_per_year(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,creation_date:string>" in plan
    plan = _plan(jobs.tag_popularity(spark, small_dir))
    assert "title" not in plan and "PushedFilters: [IsNotNull(tag)]" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, small_dir):
    for name in ("best_questions_per_year", "word_frequency_per_year", "top_questions_per_tag"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "WindowGroupLimit" in plan and "Partial" in plan, name


def test_title_deduplication_is_hash_based(spark, small_dir):
    for name in ("word_frequency", "top_scored_questions", "best_questions_per_year", "language_trends"):
        assert "SortAggregate" not in _plan(getattr(jobs, name)(spark, small_dir)), name


def test_trends_scan_the_questions_once(spark, small_dir):
    plan = _plan(jobs.language_trends(spark, small_dir))
    assert plan.count("questions.parquet") == 1


def _jobs_run(spark, action) -> int:
    sc = spark.sparkContext
    group = f"count-{id(action)}"
    sc.setJobGroup(group, "counting jobs")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_trend_job_count_does_not_grow_with_the_terms(spark, small_dir):
    from tagscope.operators import trends, words
    from tagscope.plans.archive import Archive

    occurrences = words.title_words(Archive(spark, small_dir).questions_with("year", "title"))
    few = [("python", 1), ("java", 2)]
    many = [(f"term{i}", i) for i in range(1, 200)] + [("python", 200)]
    run = lambda terms: trends.term_trends(occurrences, terms).write.format("noop").mode("overwrite").save()
    assert _jobs_run(spark, lambda: run(few)) == _jobs_run(spark, lambda: run(many))
