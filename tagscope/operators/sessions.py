"""Askers' questions grouped into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def owner_sessions(times: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Each owner's sessions: owner_user_id, started, ended, questions.

    ``times`` has owner_user_id and ``asked``, a time without zone; rows with a
    null in either don't count. A question belongs to the session of the one
    before it unless more than ``gap_hours`` lie between them.

    Questions are first counted by owner and second, so the sort of the busiest
    owner holds each second once.
    """
    known = times.where(F.col("owner_user_id").isNotNull() & F.col("asked").isNotNull())
    moments = known.groupBy("owner_user_id", "asked").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("owner_user_id").orderBy("asked")
    later = F.col("asked") > F.lag("asked").over(order) + F.make_dt_interval(hours=F.lit(gap_hours))
    begun = moments.withColumn("new", F.when(later, 1).otherwise(0))
    grouped = begun.withColumn("session", F.sum("new").over(order)).groupBy("owner_user_id", "session")
    return grouped.agg(F.min("asked").alias("started"), F.max("asked").alias("ended"), F.sum("n").alias("questions")).drop("session")
