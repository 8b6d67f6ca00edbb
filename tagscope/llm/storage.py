"""Intermediate tables under the cluster's shared folder.

A table that is written and read again cuts the lineage: if an executor is
lost, later steps read files instead of repeating all earlier work.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tagscope.sources import fresh_path, write_table


#: Settings for writing a table. Nothing reads a query's shuffle files once its table is written, so they go at once;
#: and texts can be long, so Python workers take fewer rows at a time than Spark gives them by default.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Runs what is inside under the settings of WRITING."""
    conf = spark.conf
    before = {k: conf.get(k) for k in WRITING}
    for k, v in WRITING.items():
        conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            conf.set(k, v)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the session's ``spark.checkpoint.dir``, and read back."""
    with writing(df.sparkSession):
        return write_table(df, fresh_path(df.sparkSession, name))


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
