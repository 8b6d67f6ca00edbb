"""Streaming jobs fed in several arrivals, stopped and resumed, against the batch results."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as f

from tagscope import streaming
from tagscope.operators import prepare, profile, tags, trends, words
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def arrivals(mid_dir):
    """The sample questions cut into three arrivals, the last one repeating rows of the first
    and carrying records older than ones already delivered."""
    table = pq.read_table(os.path.join(mid_dir, "questions.parquet"))
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    repeats = table.slice(0, 200)
    tag_table = pq.read_table(os.path.join(mid_dir, "question_tags.parquet"))
    m = tag_table.num_rows
    tag_parts = [tag_table.slice(0, m // 2), tag_table.slice(m // 2)]
    return parts, repeats, tag_parts


def _land(folder: str, name: str, table) -> None:
    pq.write_table(table, os.path.join(folder, name))


def test_loading_resumes_without_losing_or_repeating_rows(spark, mid_dir, arrivals):
    parts, repeats, _ = arrivals
    work = tempfile.mkdtemp(prefix="stream-load-")
    landing, table, checkpoint = (os.path.join(work, d) for d in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    _land(landing, "part-0.parquet", parts[0])
    streaming.load_question_stream(streaming.raw_question_stream(spark, landing), table, checkpoint).awaitTermination()
    _land(landing, "part-1.parquet", parts[2])
    _land(landing, "part-2.parquet", repeats)
    streaming.load_question_stream(streaming.raw_question_stream(spark, landing), table, checkpoint).awaitTermination()
    _land(landing, "part-3.parquet", parts[1])
    streaming.load_question_stream(streaming.raw_question_stream(spark, landing), table, checkpoint).awaitTermination()

    loaded = spark.read.parquet(table)
    batch = prepare.load_questions(spark.read.parquet(os.path.join(mid_dir, "questions.parquet")))
    assert loaded.count() == loaded.select("id").distinct().count()
    assert rows_of(loaded.select(*prepare.TYPED_COLUMNS)) == rows_of(batch.select(*prepare.TYPED_COLUMNS))


KEYS = {"hours": ["year", "hour"], "words": ["word"], "terms": ["year", "term"], "tags": ["tag"]}


def _run_counts(spark, build, landing, table, checkpoint):
    keys = KEYS[os.path.basename(table)]
    streaming.write_count_updates(build(landing), table, checkpoint, keys, snapshot_every=2).awaitTermination()


def test_running_counts_resume_without_double_counting(spark, mid_dir, arrivals):
    parts, repeats, tag_parts = arrivals
    work = tempfile.mkdtemp(prefix="stream-counts-")
    landing, tag_landing = os.path.join(work, "landing"), os.path.join(work, "tag_landing")
    os.makedirs(landing)
    os.makedirs(tag_landing)
    terms = [("javascript", 1), ("html", 2), ("css", 3), ("sql", 4), ("java", 5), ("python", 6), ("c#", 7), ("go", 8)]
    names = [t for t, _ in terms]
    builds = {
        "hours": lambda p: streaming.year_hour_counts(streaming.typed_question_stream(streaming.raw_question_stream(spark, p))),
        "words": lambda p: streaming.word_counts(streaming.typed_question_stream(streaming.raw_question_stream(spark, p))),
        "terms": lambda p: streaming.term_year_counts(
            streaming.typed_question_stream(streaming.raw_question_stream(spark, p)), names, trends.TREND_YEARS),
    }

    def run_all():
        for name, build in builds.items():
            _run_counts(spark, build, landing, os.path.join(work, name), os.path.join(work, f"{name}_ck"))
        _run_counts(spark, lambda p: streaming.tag_counts(streaming.raw_tag_stream(spark, p)), tag_landing,
                    os.path.join(work, "tags"), os.path.join(work, "tags_ck"))

    _land(landing, "part-0.parquet", parts[0])
    _land(tag_landing, "part-0.parquet", tag_parts[0])
    run_all()
    _land(landing, "part-1.parquet", parts[2])
    _land(landing, "part-2.parquet", repeats)
    run_all()
    _land(landing, "part-3.parquet", parts[1])
    _land(tag_landing, "part-1.parquet", tag_parts[1])
    run_all()

    questions = prepare.load_questions(spark.read.parquet(os.path.join(mid_dir, "questions.parquet")))
    raw_tags = spark.read.parquet(os.path.join(mid_dir, "question_tags.parquet"))

    hours = streaming.read_current_counts(spark, os.path.join(work, "hours"), ["year", "hour"], ["questions"], "year int, hour int, questions bigint")
    assert rows_of(hours) == rows_of(profile.questions_per_year_hour(questions))

    word_rows = streaming.read_current_counts(spark, os.path.join(work, "words"), ["word"], ["occurrences"], "word string, occurrences bigint")
    assert rows_of(word_rows) == rows_of(words.title_vocabulary(words.title_words(questions, ("id",)), 1))

    term_rows = streaming.read_current_counts(spark, os.path.join(work, "terms"), ["year", "term"], ["occurrences"], "year int, term string, occurrences bigint")
    ranked = trends.rank_terms(trends.complete_term_counts(term_rows, terms)).select("year", "term", "occurrences", "rank")
    assert rows_of(ranked) == rows_of(trends.term_trends(words.title_words(questions), terms))

    tag_rows = streaming.read_current_counts(spark, os.path.join(work, "tags"), ["tag"], ["uses"], "tag string, uses bigint")
    assert rows_of(tag_rows) == rows_of(tags.tag_vocabulary(raw_tags, 1))


def test_snapshots_replace_earlier_batches(spark):
    """Stopped after every arrival and resumed: reading needs the last snapshot and later batches only, and a batch may run again."""
    work = tempfile.mkdtemp(prefix="stream-snapshots-")
    landing, table, checkpoint = (os.path.join(work, d) for d in ("landing", "tags", "checkpoint"))
    os.makedirs(landing)

    def arrive(n: int) -> dict[str, int]:
        _land(landing, f"part-{n}.parquet", pa.table({"question_id": pa.array([n, n], pa.int64()), "tag": ["all", f"tag{n % 3}"]}))
        counts = streaming.tag_counts(streaming.raw_tag_stream(spark, landing))
        streaming.write_count_updates(counts, table, checkpoint, ["tag"], snapshot_every=3).awaitTermination()
        return current()

    def current() -> dict[str, int]:
        return {r.tag: r.uses for r in streaming.read_current_counts(spark, table, ["tag"], ["uses"], "tag string, uses bigint").collect()}

    for n in range(6):
        assert arrive(n) == Counter(["all"] * (n + 1) + [f"tag{i % 3}" for i in range(n + 1)])
    assert sorted(os.listdir(os.path.join(table, "snapshots"))) == ["2", "5"]
    # As if the stream had died once batch 5 was written: it runs again and writes its snapshot anew.
    for name in ("5", ".5.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    assert arrive(6) == Counter(["all"] * 7 + [f"tag{i % 3}" for i in range(7)])
    read = streaming.read_current_counts(spark, table, ["tag"], ["uses"], "tag string, uses bigint").inputFiles()
    assert not [f for f in read if any(f"/batches/{n}/" in f for n in range(6))]


def test_streams_read_csv_exports(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-csv-")
    raw = spark.read.parquet(os.path.join(mid_dir, "questions.parquet")).limit(500)
    path = os.path.join(work, "questions.csv")
    raw.selectExpr("id Id", "owner_user_id OwnerUserId", "creation_date CreationDate", "closed_date ClosedDate", "score Score", "title Title").write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    table = os.path.join(work, "table")
    streaming.load_question_stream(streaming.raw_question_stream(spark, path), table, os.path.join(work, "checkpoint")).awaitTermination()
    expected = prepare.load_questions(spark.read.options(header=True, escape='"', multiLine=True).csv(path).select(
        *[f.col(a).cast(t).alias(b) for a, b, t in (("Id", "id", "long"), ("OwnerUserId", "owner_user_id", "long"), ("CreationDate", "creation_date", "string"), ("ClosedDate", "closed_date", "string"), ("Score", "score", "string"), ("Title", "title", "string"))]))
    assert spark.read.parquet(table).count() == expected.count() > 400
