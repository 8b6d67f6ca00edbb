"""Writing result tables, and the shared folder that holds them.

Written tables double as lineage cuts: a job that reuses an expensive
intermediate (typed questions, title tokens, trained vectors) writes it once
and reads it back, so a lost executor re-reads files instead of recomputing
the whole chain.

Output and checkpoint folders live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``). Only when the session names none (a local
run or a test) is a fresh local folder made and registered as the checkpoint
folder, so later calls in the same session agree on it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local-mode session without one gets a fresh local folder; on a
    cluster a machine-local folder would not be visible to the executors, so
    the setting is required there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    local = tempfile.mkdtemp(prefix="tagscope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one result table under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
