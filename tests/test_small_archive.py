"""Hand-made question and tag files, read as CSV, with results worked out by hand."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagscope.operators import embeddings, prepare, profile, ranking, tags, trends, words
from tagscope.sources import read_question_tags, read_questions

# Invented records; row 30 has two spaces after its first word and row 50 an empty owner.
QUESTIONS_CSV = """Id,OwnerUserId,CreationDate,ClosedDate,Score,Title
10,1,2008-12-31T23:59:59Z,NA,50,How to sort a list in Python?
20,2,2008-08-01T02:10:00Z,NA,7,"Java ""final"", java or C#"
30,NA,2009-01-01T00:00:00Z,2009-02-01T10:00:00Z,9,python  vim - python
40,1,2009-06-15T14:30:00Z,NA,7,Using SQL with PHP
50,,2009-06-16T14:45:00Z,NA,9,The the THE
60,3,2010-03-03T14:00:00Z,NA,7,Visual Studio and C#
70,NA,2010-03-04T09:00:00Z,NA,-3,go go go
"""

TAGS_CSV = """Id,Tag
10,python
10,list
20,java
20,c#
30,python
30,python
60,c#
"""


@pytest.fixture(scope="module")
def small(spark):
    folder = tempfile.mkdtemp(prefix="small-archive-")
    q_path, t_path = os.path.join(folder, "questions.csv"), os.path.join(folder, "tags.csv")
    with open(q_path, "w") as fh:
        fh.write(QUESTIONS_CSV)
    with open(t_path, "w") as fh:
        fh.write(TAGS_CSV)
    raw = read_questions(spark, q_path, escape='"')
    return prepare.load_questions(raw), read_question_tags(spark, t_path)


def test_typed_rows_and_tokens(small):
    questions, _ = small
    got = {r.id: (r.year, r.month, r.hour, r.tokens) for r in words.tokenize_titles(questions)
           .join(questions.select("id", "month", "hour"), "id").collect()}
    assert got == {
        10: (2008, 12, 23, ["sort", "list", "python?"]),
        20: (2008, 8, 2, ["java", '"final",', "java", "c#"]),
        30: (2009, 1, 0, ["python", "", "vim", "-", "python"]),
        40: (2009, 6, 14, ["using", "sql", "php"]),
        50: (2009, 6, 14, []),
        60: (2010, 3, 14, ["visual", "studio", "c#"]),
        70: (2010, 3, 9, ["go", "go", "go"]),
    }


def test_profile_counts_null_and_marker_owners(small):
    questions, _ = small
    row = profile.question_profile(questions).collect()[0]
    # The CSV marker NA is not a number, so it types to NULL together with the empty owner.
    assert (row.questions, row.distinct_ids, row.distinct_owners) == (7, 7, 4)
    assert round(row.score_mean, 6) == 12.285714
    assert round(row.score_stddev, 6) == 17.133926


def test_uncorrelated_yearly_best_differs_from_intent(small):
    questions, _ = small
    matches = sorted(r.id for r in ranking.yearly_max_score_matches(questions).collect())
    best = sorted(r.id for r in ranking.best_questions_per_year(questions).collect())
    assert matches == [10, 20, 30, 40, 50, 60]
    assert best == [10, 30, 50, 60]
    assert set(best) <= set(matches)


def test_token_totals_and_word_frequency(small):
    questions, _ = small
    w = words.title_words(questions)
    totals = {r.year: r.tokens for r in words.yearly_token_totals(w, [2007, 2008, 2009, 2010]).collect()}
    assert totals == {2007: 0, 2008: 7, 2009: 8, 2010: 6}
    top = [(r.word, r.occurrences) for r in words.word_frequency(w, 4).orderBy("rank").collect()]
    assert top == [("go", 3), ("c#", 2), ("java", 2), ("python", 2)]


def test_term_trends_zero_fill_and_list_order_ties(spark, small):
    questions, _ = small
    terms = [("python", 1), ("java", 2), ("c#", 3), ("go", 4)]
    got = trends.term_trends(words.title_words(questions), terms, [2008, 2009, 2010])
    ranked = {}
    for r in got.collect():
        ranked.setdefault(r.year, []).append((r.rank, r.term, r.occurrences))
    assert [(t, n) for _, t, n in sorted(ranked[2008])] == [("java", 2), ("c#", 1), ("python", 0), ("go", 0)]
    assert [(t, n) for _, t, n in sorted(ranked[2009])] == [("python", 2), ("java", 0), ("c#", 0), ("go", 0)]
    assert [(t, n) for _, t, n in sorted(ranked[2010])] == [("go", 3), ("c#", 1), ("python", 0), ("java", 0)]


def test_tag_lists_and_popularity(small):
    _, t = small
    lists = {r.question_id: r.tags for r in tags.tag_lists(t).collect()}
    assert lists == {10: ["list", "python"], 20: ["c#", "java"], 30: ["python", "python"], 60: ["c#"]}
    top = [(r.tag, r.uses) for r in tags.tag_popularity(t, 20).orderBy("rank").collect()]
    assert top == [("python", 3), ("c#", 2), ("java", 1), ("list", 1)]


def test_tag_vectors_fail_without_frequent_tags(small):
    _, t = small
    with pytest.raises(Exception):
        embeddings.tag_vectors(tags.tag_lists(t)).collect()


def test_strict_loading_fails_on_unreadable_values(spark):
    raw = spark.createDataFrame(
        [(1, 5, "2014-01-01T00:00:00Z", "NA", "3", "ok"), (2, 6, "yesterday", "NA", "4", "bad date")],
        "id bigint, owner_user_id bigint, creation_date string, closed_date string, score string, title string",
    )
    assert prepare.load_questions(raw).where(F.col("year").isNull()).count() == 1
    with pytest.raises(Exception, match="unreadable creation_date"):
        prepare.load_questions(raw, strict=True).collect()


def test_generic_building_blocks(spark, small):
    from tagscope.operators import basics

    questions, t = small
    counts = {r.year: r["count"] for r in basics.counts_by(questions, "year").collect()}
    assert counts == {2008: 2, 2009: 3, 2010: 2}
    owners = basics.distinct_counts(questions, ["owner_user_id", "year"]).collect()[0]
    assert (owners.distinct_owner_user_id, owners.distinct_year) == (4, 3)
    stats = basics.describe_numeric(questions, "score").collect()[0]
    assert (stats.score_count, stats.score_min, stats.score_max) == (7, -3.0, 50.0)
    assert sorted(r.id for r in basics.top_per_group(questions, "year", "score").collect()) == [10, 30, 50, 60]
    ordered_lists = tags.tag_lists(t.withColumn("pos", F.length("tag")), order_by="pos")
    assert {r.question_id: r.tags for r in ordered_lists.collect()}[10] == ["list", "python"]
    raw = spark.createDataFrame([("2014-01-01T02:10:00+05:00", "12"), ("junk", "n/a")], "c string, s string")
    parts = basics.with_double(basics.with_calendar_parts(raw, "c"), "s").collect()
    assert [(r.year, r.month, r.hour, r.s) for r in parts] == [(2014, 1, 2, 12.0), (None, None, None, None)]
    with pytest.raises(Exception):
        basics.with_double(raw, "s", strict=True).collect()


def test_tag_pair_lift_by_year_by_hand(spark):
    rows = [(1, 2010, 5, ["a", "b", "a"]), (2, 2010, 1, ["a"]), (3, 2010, 1, ["b", "a"]), (4, 2010, 1, []), (5, 2011, 1, ["b", "c"]), (6, None, 1, ["a", "b"])]
    listed = spark.createDataFrame(rows, "id bigint, year int, score int, tags array<string>")
    got = sorted(tuple(r) for r in tags.tag_pair_lift_by_year(listed).collect())
    assert got == [(2010, "a", "b", 2, 2 * 3 / (3 * 2)), (2011, "b", "c", 1, 1.0)]
