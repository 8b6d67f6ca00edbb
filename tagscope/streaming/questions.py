"""Structured Streaming jobs over arriving question and tag records.

Loading
    ``load_question_stream`` types each arriving raw record by the batch rules
    and drops records whose id was already seen, in the same or any earlier
    micro-batch, using Spark's de-duplication state keyed by id. Late records
    (older than ones already loaded) are typed and appended like any other.
    The file sink and the checkpoint together make each micro-batch land
    exactly once, across stops and restarts.

Running counts
    Aggregates run in ``update`` mode: each micro-batch emits only the counts
    that changed. ``write_count_updates`` writes them to a folder of the
    micro-batch's own, so a batch replayed after a failure rewrites the same
    files instead of adding duplicates. Every few batches it also writes a
    snapshot of all current counts, made from the snapshot before and the
    batches since. ``read_current_counts`` reads the latest snapshot and what
    came after it, however long the stream has run. Older folders are never
    read again and never deleted here; remove them by a storage rule.
    Counting state lives in the state store (point
    ``spark.sql.streaming.stateStore.providerClass`` at the RocksDB provider
    for large key sets), and de-duplication state grows with the number of
    distinct ids.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagscope.operators.prepare import load_questions
from tagscope.operators.words import title_words
from tagscope.sources.tables import CSV_OPTIONS, QUESTION_COLUMNS, TAG_COLUMNS, select_by_name

RAW_QUESTION_SCHEMA = ", ".join(f"{name} {dtype}" for name, (dtype, _) in QUESTION_COLUMNS.items())
RAW_TAG_SCHEMA = ", ".join(f"{name} {dtype}" for name, (dtype, _) in TAG_COLUMNS.items())


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source needs a folder or a glob; a single file becomes a glob matching only it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hadoop_path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def read_stream(spark: SparkSession, path: str, schema: str, fmt: str | None = None, max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Stream the files arriving under ``path`` (a folder, a glob or one file).

    Parquet has a fixed schema. For CSV, which is assumed where the path ends in
    ``.csv``, the files there already tell the columns, all read as text.
    """
    fmt = fmt or ("csv" if path.lower().rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        options = CSV_OPTIONS | options
        schema = spark.read.options(**options).csv(path).schema
    path = _stream_path(spark, path)
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return reader.options(**options).load(path)


def raw_question_stream(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Arriving raw question records, read by column name."""
    return select_by_name(read_stream(spark, path, RAW_QUESTION_SCHEMA, fmt, **options), QUESTION_COLUMNS, lenient=("owner_user_id",))


def raw_tag_stream(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Arriving raw tag assignments, read by column name."""
    return select_by_name(read_stream(spark, path, RAW_TAG_SCHEMA, fmt, **options), TAG_COLUMNS)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def load_question_stream(
    raw: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append typed, de-duplicated questions to the Parquet table at ``table_path``."""
    typed = load_questions(raw)
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", table_path)
    )
    return _trigger(writer, available_now, interval).start()


def write_count_updates(
    counts: DataFrame,
    table_path: str,
    checkpoint_path: str,
    keys: Iterable[str],
    available_now: bool = True,
    interval: str | None = None,
    snapshot_every: int = 20,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, keeping its current rows, one for each of ``keys``, as a count table."""
    keys = list(keys)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batches/{batch_id}")
        if batch_id % snapshot_every == snapshot_every - 1:
            # Only earlier snapshots count, so a replayed batch writes the same snapshot again.
            current = _current_counts(batch.sparkSession, table_path, keys, batch.columns, batch_id)
            current.write.mode("overwrite").parquet(f"{table_path}/snapshots/{batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(land)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, interval).start()


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the completely written tables in ``folder``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName()) for status in found or [])


def _current_counts(spark: SparkSession, table_path: str, keys: list[str], columns: list[str], before: int | None = None) -> DataFrame | None:
    """The latest row of each key from the last snapshot (older than ``before``) and the batches after it; None without any."""
    snapshot = max((n for n in _complete(spark, f"{table_path}/snapshots") if before is None or n < before), default=-1)
    parts = [(n, f"{table_path}/batches/{n}") for n in _complete(spark, f"{table_path}/batches") if n > snapshot]
    if snapshot >= 0:
        parts.append((-1, f"{table_path}/snapshots/{snapshot}"))
    if not parts:
        return None
    values = [c for c in columns if c not in keys]
    log = reduce(DataFrame.union, [spark.read.parquet(path).select(*columns, F.lit(n).alias("nth")) for n, path in parts])
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "nth").alias("v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"v.{c}").alias(c) for c in columns])


def read_current_counts(spark: SparkSession, table_path: str, keys: Iterable[str], values: Iterable[str], schema: str) -> DataFrame:
    """The latest value of every key in a count table written by ``write_count_updates``."""
    keys = list(keys)
    current = _current_counts(spark, table_path, keys, [*keys, *values])
    return spark.createDataFrame([], schema) if current is None else current


def typed_question_stream(raw: DataFrame) -> DataFrame:
    """Typed arriving questions, each id counted once over the life of the query."""
    return load_questions(raw)


def year_hour_counts(typed: DataFrame) -> DataFrame:
    """Running questions per (year, hour), both known: year, hour, questions."""
    return (
        typed.where(F.col("year").isNotNull() & F.col("hour").isNotNull())
        .groupBy("year", "hour")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def word_counts(typed: DataFrame) -> DataFrame:
    """Running occurrences of every title word: word, occurrences."""
    return title_words(typed, ("id",)).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Running rows per non-null tag, repeats included: tag, uses."""
    return tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))


def term_year_counts(typed: DataFrame, terms: list[str], years: Iterable[int]) -> DataFrame:
    """Running occurrences of the listed terms per listed year: year, term, occurrences."""
    years = [int(y) for y in years]
    return (
        title_words(typed.where(F.col("year").isin(years)), ("id", "year"))
        .where(F.col("word").isin(terms))
        .groupBy("year", F.col("word").alias("term"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
