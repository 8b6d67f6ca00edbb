"""Skewed archives: a hot owner, a hot tag and a question with a very long tag list.

The rows are made up for the test. One owner asks a third of the questions,
one tag sits on a third of them, one question carries sixty tags, and there
are repeated records, NULL owners, NULL tags and unreadable dates and scores.
"""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagscope.operators import profile, ranking, tags, words
from tagscope.plans import jobs
from tests.oracle import assert_matches_sql

WORDS = ["python", "java", "list", "sort", "error", "c#", "go", "vim", "spark", "array", "-", "using"]


@pytest.fixture(scope="module")
def skewed_dir(mid_dir):
    rng = random.Random(11)
    folder = tempfile.mkdtemp(prefix="skewed-archive-")
    n = 3000
    rows = []
    for i in range(1, n + 1):
        owner = 7 if i % 3 == 0 else (None if i % 97 == 0 else rng.randint(100, 400))
        year = rng.choice(range(2008, 2017))
        date = f"{year}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}T{rng.randint(0, 23):02d}:10:00Z"
        if i % 211 == 0:
            date = "yesterday"
        score = str(rng.randint(-5, 60)) if i % 173 else "n/a"
        title = " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 8)))
        rows.append((i, owner, date, "NA", score, title))
    rows += rows[:40]  # repeated deliveries, identical copies
    questions = pa.table({
        "id": pa.array([r[0] for r in rows], pa.int64()),
        "owner_user_id": pa.array([r[1] for r in rows], pa.int64()),
        "creation_date": [r[2] for r in rows],
        "closed_date": [r[3] for r in rows],
        "score": [r[4] for r in rows],
        "title": [r[5] for r in rows],
    })
    pq.write_table(questions, os.path.join(folder, "questions.parquet"))
    tag_rows = []
    for i in range(1, n + 1):
        if i % 3 == 0:
            tag_rows.append((i, "hot"))
        for _ in range(rng.randint(0, 2)):
            tag_rows.append((i, rng.choice(["a", "b", "c", "d", None])))
    tag_rows += [(5, f"t{j}") for j in range(60)]
    tag_rows += [(n + 10, "orphan")]
    tag_table = pa.table({
        "question_id": pa.array([r[0] for r in tag_rows], pa.int64()),
        "tag": [r[1] for r in tag_rows],
    })
    pq.write_table(tag_table, os.path.join(folder, "question_tags.parquet"))
    for name in ("term_lists", "embeddings"):
        pq.write_table(pq.read_table(os.path.join(mid_dir, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    return folder


CASES = [
    (jobs.owner_question_counts, profile.OWNER_QUESTION_COUNTS_SQL),
    (jobs.question_profile, profile.QUESTION_PROFILE_SQL),
    (jobs.best_questions_per_year, ranking.BEST_QUESTIONS_PER_YEAR_SQL),
    (jobs.word_frequency_per_year, words.WORD_FREQUENCY_PER_YEAR_SQL),
    (jobs.tag_popularity, tags.TAG_POPULARITY_SQL),
    (jobs.tag_pair_counts, tags.TAG_PAIR_COUNTS_SQL),
    (jobs.top_questions_per_tag, tags.TOP_QUESTIONS_PER_TAG_SQL),
    (jobs.tag_score_summary, tags.TAG_SCORE_SUMMARY_SQL),
    (jobs.title_words_by_tag, tags.TITLE_WORDS_BY_TAG_SQL),
    (jobs.orphan_tag_rows, tags.ORPHAN_TAG_ROWS_SQL),
    (jobs.tags_per_question_histogram, tags.TAGS_PER_QUESTION_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_archive_matches_reference_sql(spark, skewed_dir, job, sql):
    assert_matches_sql(job(spark, skewed_dir), skewed_dir, sql)
