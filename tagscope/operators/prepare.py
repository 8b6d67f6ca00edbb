"""Typing the raw archive: one clean row per question, and the records that fail.

Raw question records may be delivered more than once (the copies are
identical) and arrive out of creation order. ``load_questions`` keeps one row
per id, cuts year, month and hour from the written creation instant and reads
the score as a number. Typing runs before de-duplication so that the shuffle
on ``id`` carries three small integers instead of the date text, and
de-duplication is planned as a two-phase aggregate, so copies that share a
partition are dropped before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.calendar import creation_parts
from tagscope.functions.numbers import is_number, parse_number

TYPED_COLUMNS = ("id", "owner_user_id", "title", "score", "year", "month", "hour")


def _fail_unless(ok: Column, value: Column, message: Column) -> Column:
    return F.when(ok, value).otherwise(F.raise_error(message))


def type_questions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed question records, repeats still in: id, owner_user_id, title, score, year, month, hour.

    id, owner and title are copied unchanged; the closed date is dropped. An
    unreadable creation instant gives NULL year, month and hour; unreadable
    score text gives a NULL score. With ``strict=True`` the job fails on the
    first unreadable creation date or score instead.
    """
    staged = raw.select(
        "id",
        "owner_user_id",
        "title",
        F.col("creation_date"),
        F.col("score").alias("score_text"),
        creation_parts("creation_date").alias("created"),
    )
    year, month, hour = F.col("created.year"), F.col("created.month"), F.col("created.hour")
    score = parse_number("score_text")
    if strict:
        where = F.concat(F.lit(" in question "), F.col("id").cast("string"), F.lit(": "))
        valid = F.col("created.valid")
        bad_date = F.concat(F.lit("unreadable creation_date"), where, F.coalesce(F.col("creation_date"), F.lit("NULL")))
        bad_score = F.concat(F.lit("unreadable score"), where, F.coalesce(F.col("score_text"), F.lit("NULL")))
        year = _fail_unless(valid, year, bad_date)
        month = _fail_unless(valid, month, bad_date)
        hour = _fail_unless(valid, hour, bad_date)
        score = _fail_unless(is_number("score_text"), score, bad_score)
    typed = staged.select(
        "id",
        "owner_user_id",
        "title",
        score.alias("score"),
        year.alias("year"),
        month.alias("month"),
        hour.alias("hour"),
    )
    return typed


def load_questions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed questions, one row per id: id, owner_user_id, title, score (double), year, month, hour (int).

    De-duplicates on ``id`` alone, so Catalyst prunes every column a later
    step does not read. Typing rules are those of :func:`type_questions`.
    """
    return type_questions(raw, strict).dropDuplicates(["id"])


def distinct_questions(raw: DataFrame, columns: tuple[str, ...] = TYPED_COLUMNS[1:], strict: bool = False) -> DataFrame:
    """Typed questions restricted to ``id`` and ``columns``, one row per id.

    Repeated deliveries of a record are identical copies, so dropping equal
    rows of any projection that keeps ``id`` leaves one row per id. Unlike
    de-duplicating on ``id`` alone this stays a hash aggregate when text
    columns such as the title are kept (``first`` over strings would force a
    sort-based aggregate), and the key-hashed scan spread still serves as its
    shuffle.
    """
    cols = ["id"] + [c for c in columns if c != "id"]
    return type_questions(raw, strict).select(*cols).distinct()


def load_question_tags(raw: DataFrame) -> DataFrame:
    """Tag assignments exactly as delivered: question_id, tag.

    Repeats, NULL tags, untrimmed or capitalised tags and ids without a
    question record all stay: tag analyses count assignments as given.
    """
    return raw.select("question_id", "tag")


def invalid_question_rows(raw: DataFrame) -> DataFrame:
    """Records whose creation date or score cannot be read, once per id.

    Columns: id, creation_date and score as raw text, bad_date, bad_score.
    These are exactly the ids that ``load_questions`` types with a NULL year
    or a NULL score.
    """
    flagged = raw.select(
        "id",
        "creation_date",
        "score",
        (~creation_parts("creation_date").getField("valid")).alias("bad_date"),
        (~is_number("score")).alias("bad_score"),
    )
    return flagged.where(F.col("bad_date") | F.col("bad_score")).dropDuplicates(["id"])


def duplicate_question_records(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once, with the number of rows carrying each: id, copies."""
    return (
        raw.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# Reference SQL (DuckDB, over the raw tables registered under their own names)
# for the typed question table. Other queries build on the ``typed_questions``
# relation it defines. White space is Java's \s set; chr(11) is the vertical tab.
TYPED_QUESTIONS_SQL = r"""
WITH records AS (
    SELECT DISTINCT ON (id) id, owner_user_id, creation_date, score AS score_text, title
    FROM questions
),
trimmed AS (
    SELECT *, trim(creation_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM records
),
checked AS (
    SELECT *,
        coalesce(
            regexp_full_match(t, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}))?')
            AND try_strptime(substr(t, 1, 10) || ' ' ||
                             CASE WHEN length(t) > 10 THEN substr(t, 12, 8) ELSE '00:00:00' END,
                             '%Y-%m-%d %H:%M:%S') IS NOT NULL,
            false) AS date_ok,
        coalesce(regexp_full_match(score_text,
            '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*'), false) AS score_ok
    FROM trimmed
),
typed_questions AS (
    SELECT id, owner_user_id, title,
        CASE WHEN score_ok THEN CAST(trim(score_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS score,
        CASE WHEN date_ok THEN CAST(substr(t, 1, 4) AS INTEGER) END AS year,
        CASE WHEN date_ok THEN CAST(substr(t, 6, 2) AS INTEGER) END AS month,
        CASE WHEN date_ok THEN CASE WHEN length(t) > 10 THEN CAST(substr(t, 12, 2) AS INTEGER) ELSE 0 END END AS hour,
        date_ok, score_ok, creation_date, score_text
    FROM checked
)
"""

LOAD_QUESTIONS_SQL = TYPED_QUESTIONS_SQL + """
SELECT id, owner_user_id, title, score, year, month, hour FROM typed_questions
"""

INVALID_QUESTION_ROWS_SQL = TYPED_QUESTIONS_SQL + """
SELECT id, creation_date, score_text AS score, NOT date_ok AS bad_date, NOT score_ok AS bad_score
FROM typed_questions WHERE NOT date_ok OR NOT score_ok
"""

DUPLICATE_QUESTION_RECORDS_SQL = """
SELECT id, count(*) AS copies FROM questions GROUP BY id HAVING count(*) > 1
"""

LOAD_QUESTION_TAGS_SQL = """
SELECT question_id, tag FROM question_tags
"""
