"""Relations that must hold between results, on the sample archives; and the sketch error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tagscope.plans import jobs
from tagscope.plans.archive import Archive


@pytest.fixture(scope="module", params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_yearly_counts_sum_to_rows(spark, folder):
    total = jobs.load_questions(spark, folder).count()
    assert sum(r.questions for r in jobs.questions_per_year(spark, folder).collect()) == total
    assert jobs.question_profile(spark, folder).collect()[0].questions == total


def test_hour_histogram_sums_to_year_counts(spark, folder):
    q = Archive(spark, folder).questions
    per_year = {r.year: r.n for r in q.where("hour IS NOT NULL").groupBy("year").agg(F.count("*").alias("n")).collect()}
    sums = {}
    for r in jobs.hour_histogram(spark, folder).collect():
        sums[r.year] = sums.get(r.year, 0) + r.questions
    assert sums == {y: per_year[y] for y in (2013, 2014, 2015, 2016) if y in per_year}
    full = {(r.year, r.hour): r.questions for r in jobs.questions_per_year_hour(spark, folder).collect()}
    assert all(full[(r.year, r.hour)] == r.questions for r in jobs.hour_histogram(spark, folder).collect())


def test_term_counts_sum_over_years(spark, folder):
    trends = jobs.language_trends(spark, folder).collect()
    per_term = {}
    for r in trends:
        per_term[r.term] = per_term.get(r.term, 0) + r.occurrences
    words = Archive(spark, folder).words()
    direct = {r.word: r.n for r in words.where(F.col("year").between(2008, 2016))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}
    assert all(direct.get(t, 0) == n for t, n in per_term.items())
    by_year = {}
    for r in trends:
        by_year.setdefault(r.year, []).append(r.rank)
    assert all(sorted(v) == list(range(1, 24)) for v in by_year.values()) and len(by_year) == 9


def test_best_per_year_is_inside_uncorrelated_matches(spark, folder):
    best = {r.id for r in jobs.best_questions_per_year(spark, folder).collect()}
    matches = {r.id for r in jobs.yearly_max_score_matches(spark, folder).collect()}
    assert best and best <= matches


def test_untagged_and_tagged_partition_questions(spark, folder):
    ids = {r.id for r in jobs.load_questions(spark, folder).collect()}
    untagged = {r.id for r in jobs.untagged_questions(spark, folder).collect()}
    tagged = {r.question_id for r in jobs.tag_lists(spark, folder).collect()} & ids
    assert not (untagged & tagged) and untagged | tagged == ids


def test_invalid_rows_are_the_null_typed_ones(spark, folder):
    bad = {r.id for r in jobs.invalid_question_rows(spark, folder).collect()}
    typed = jobs.load_questions(spark, folder)
    nulls = {r.id for r in typed.where("year IS NULL OR score IS NULL").collect()}
    assert bad == nulls


def test_duplicate_law(spark, folder):
    raw = Archive(spark, folder).raw_questions
    dup = jobs.duplicate_question_records(spark, folder).collect()
    assert sum(r.copies for r in dup) - len(dup) == raw.count() - raw.select("id").distinct().count()


def test_sketch_error_bounds(spark, folder):
    q = Archive(spark, folder).questions
    exact = {r.year: r.n for r in q.where("year IS NOT NULL").groupBy("year")
             .agg(F.count_distinct("owner_user_id").alias("n")).collect()}
    approx = {r.year: r.owners for r in jobs.approx_distinct_owners_per_year(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[y] - n) <= 0.05 * n for y, n in exact.items())

    vocab = {r.year: r.distinct_words for r in jobs.vocabulary_size_per_year(spark, folder).collect()}
    est = {r.year: r.distinct_words for r in jobs.approx_distinct_words_per_year(spark, folder).collect()}
    assert est.keys() == vocab.keys() and all(abs(est[y] - n) <= 0.05 * n for y, n in vocab.items())

    scores = {}
    for r in q.where("year IS NOT NULL AND score IS NOT NULL").select("year", "score").collect():
        scores.setdefault(r.year, []).append(r.score)
    for r in jobs.approx_score_quantiles_by_year(spark, folder).collect():
        s = sorted(scores[r.year])
        n = len(s)
        assert r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = s.index(v) + 1, n - s[::-1].index(v)
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

    counts = {r.word: r.occurrences for r in jobs.title_vocabulary(spark, folder).collect()}
    total = sum(vocab_row.tokens for vocab_row in jobs.vocabulary_size_per_year(spark, folder).collect())
    top = jobs.approx_word_frequency(spark, folder).collect()
    assert len(top) == 20
    assert all(abs(r.occurrences - counts.get(r.word, 0)) <= 0.001 * max(total, 1) for r in top)
