"""Every job with a reference SQL statement returns exactly what DuckDB computes.

Runs on the sf0.01 sample archive and on the small archive with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tagscope.operators import languages, prepare, profile, ranking, tags, trends, words
from tagscope.plans import jobs
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.load_questions, prepare.LOAD_QUESTIONS_SQL),
    (jobs.load_question_tags, prepare.LOAD_QUESTION_TAGS_SQL),
    (jobs.invalid_question_rows, prepare.INVALID_QUESTION_ROWS_SQL),
    (jobs.duplicate_question_records, prepare.DUPLICATE_QUESTION_RECORDS_SQL),
    (jobs.question_profile, profile.QUESTION_PROFILE_SQL),
    (jobs.distinct_years, profile.DISTINCT_YEARS_SQL),
    (jobs.questions_per_year, profile.QUESTIONS_PER_YEAR_SQL),
    (jobs.questions_per_month, profile.QUESTIONS_PER_MONTH_SQL),
    (jobs.questions_per_year_hour, profile.QUESTIONS_PER_YEAR_HOUR_SQL),
    (jobs.hour_histogram, profile.HOUR_HISTOGRAM_SQL),
    (jobs.questions_in_years, profile.QUESTIONS_IN_YEARS_SQL),
    (jobs.score_summary_by_year, profile.SCORE_SUMMARY_BY_YEAR_SQL),
    (jobs.yearly_max_score, profile.YEARLY_MAX_SCORE_SQL),
    (jobs.owner_question_counts, profile.OWNER_QUESTION_COUNTS_SQL),
    (jobs.top_scored_questions, ranking.TOP_SCORED_QUESTIONS_SQL),
    (jobs.best_questions_per_year, ranking.BEST_QUESTIONS_PER_YEAR_SQL),
    (jobs.yearly_max_score_matches, ranking.YEARLY_MAX_SCORE_MATCHES_SQL),
    (jobs.title_tokens, words.TITLE_TOKENS_QUERY_SQL),
    (jobs.tokenize_titles, words.TOKENIZE_TITLES_SQL),
    (jobs.word_occurrences, words.WORD_OCCURRENCES_SQL),
    (jobs.word_frequency, words.WORD_FREQUENCY_SQL),
    (jobs.word_frequency_per_year, words.WORD_FREQUENCY_PER_YEAR_SQL),
    (jobs.yearly_token_totals, words.YEARLY_TOKEN_TOTALS_SQL),
    (jobs.vocabulary_size_per_year, words.VOCABULARY_SIZE_PER_YEAR_SQL),
    (jobs.new_words_per_year, words.NEW_WORDS_PER_YEAR_SQL),
    (jobs.title_length_by_year, words.TITLE_LENGTH_BY_YEAR_SQL),
    (jobs.title_vocabulary, words.TITLE_VOCABULARY_SQL),
    (jobs.language_trends, trends.LANGUAGE_TRENDS_SQL),
    (jobs.editor_trends, trends.EDITOR_TRENDS_SQL),
    (jobs.term_count_in_year, trends.TERM_COUNT_IN_YEAR_SQL),
    (jobs.monthly_language_trends, trends.MONTHLY_LANGUAGE_TRENDS_SQL),
    (jobs.rising_languages, trends.RISING_LANGUAGES_SQL),
    (jobs.term_share_by_year, trends.TERM_SHARE_BY_YEAR_SQL),
    (jobs.tag_popularity, tags.TAG_POPULARITY_SQL),
    (jobs.tag_vocabulary, tags.TAG_VOCABULARY_SQL),
    (jobs.tag_lists, tags.TAG_LISTS_SQL),
    (jobs.questions_with_tags, tags.QUESTIONS_WITH_TAGS_SQL),
    (jobs.untagged_questions, tags.UNTAGGED_QUESTIONS_SQL),
    (jobs.orphan_tag_rows, tags.ORPHAN_TAG_ROWS_SQL),
    (jobs.tag_pair_counts, tags.TAG_PAIR_COUNTS_SQL),
    (jobs.tag_trends_by_year, tags.TAG_TRENDS_BY_YEAR_SQL),
    (jobs.top_tags_per_year, tags.TOP_TAGS_PER_YEAR_SQL),
    (jobs.tags_per_question_histogram, tags.TAGS_PER_QUESTION_HISTOGRAM_SQL),
    (jobs.tag_score_summary, tags.TAG_SCORE_SUMMARY_SQL),
    (jobs.top_questions_per_tag, tags.TOP_QUESTIONS_PER_TAG_SQL),
    (jobs.tag_language_trends, tags.TAG_LANGUAGE_TRENDS_SQL),
    (jobs.keyword_tag_agreement, languages.KEYWORD_TAG_AGREEMENT_SQL),
    (jobs.language_migration, languages.LANGUAGE_MIGRATION_SQL),
    (jobs.title_words_by_tag, tags.TITLE_WORDS_BY_TAG_SQL),
    (jobs.tag_pair_lift, tags.TAG_PAIR_LIFT_SQL),
    (jobs.closed_share_by_year, profile.CLOSED_SHARE_BY_YEAR_SQL),
    (jobs.questions_per_weekday_hour, profile.QUESTIONS_PER_WEEKDAY_HOUR_SQL),
    (jobs.owner_retention_by_cohort, profile.OWNER_RETENTION_BY_COHORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_mid(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_odd(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
