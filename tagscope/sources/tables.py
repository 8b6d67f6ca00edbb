"""Readers for the archive's raw tables.

Raw records are read by column name, never by position: the delivered files
may order or add columns freely. Parquet is the default format; headed CSV
(every column a string, options passed through) is read the same way, and ids
are then cast to bigint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Canonical raw column -> (type, accepted source names). Names are matched
# case-insensitively; the camel-case names are those of CSV exports.
QUESTION_COLUMNS: dict[str, tuple[str, tuple[str, ...]]] = {
    "id": ("bigint", ("id",)),
    "owner_user_id": ("bigint", ("owner_user_id", "OwnerUserId")),
    "creation_date": ("string", ("creation_date", "CreationDate")),
    "closed_date": ("string", ("closed_date", "ClosedDate")),
    "score": ("string", ("score",)),
    "title": ("string", ("title",)),
}

TAG_COLUMNS: dict[str, tuple[str, tuple[str, ...]]] = {
    "question_id": ("bigint", ("question_id", "id")),
    "tag": ("string", ("tag",)),
}

TERM_COLUMNS: dict[str, tuple[str, tuple[str, ...]]] = {
    "list_name": ("string", ("list_name",)),
    "position": ("int", ("position",)),
    "term": ("string", ("term",)),
}


#: How exports write fields: inner quotes doubled, line breaks inside quotes, NULL as an empty
#: field and the empty text as "". The control characters only tell the last two apart.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\x01null\x01"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _load(spark: SparkSession, path: str, fmt: str | None, options: dict) -> DataFrame:
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        options = CSV_OPTIONS | options
    return reader.options(**options).load(path)


def select_by_name(df: DataFrame, columns: dict[str, tuple[str, tuple[str, ...]]], lenient: tuple[str, ...] = ()) -> DataFrame:
    """Pick and type the wanted columns by (case-insensitive) name.

    Columns named in ``lenient`` are cast with ``try_cast``, so a missing-value
    marker such as ``NA`` in a CSV id column becomes NULL; the others are cast
    strictly and a malformed value fails the job.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for name, (dtype, candidates) in columns.items():
        source = next((present[c.lower()] for c in candidates if c.lower() in present), None)
        if source is None:
            raise ValueError(f"column {name!r} not found; expected one of {candidates}, got {df.columns}")
        col = F.col(f"`{source}`")
        if dict(df.dtypes)[source] != dtype:
            col = col.try_cast(dtype) if name in lenient else col.cast(dtype)
        out.append(col.alias(name))
    return df.select(*out)


def read_questions(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Raw question records: id, owner_user_id (bigint), creation_date, closed_date, score, title (text)."""
    return select_by_name(_load(spark, path, fmt, options), QUESTION_COLUMNS, lenient=("owner_user_id",))


def read_question_tags(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Raw tag assignments: question_id (bigint), tag (text), one row per assignment."""
    return select_by_name(_load(spark, path, fmt, options), TAG_COLUMNS)


def read_term_lists(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Keyword lists: list_name, position (1-based, breaks ranking ties), term."""
    return select_by_name(_load(spark, path, fmt, options), TERM_COLUMNS)


def read_embeddings(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Stored vectors: vec_id (bigint), embedding (array of floats)."""
    df = _load(spark, path, fmt, options)
    return df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding"))
