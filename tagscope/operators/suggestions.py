"""Tags suggested from title words.

Learning is counting: how often each tag comes with each title word. A title's
words then vote for tags with the share of their questions that carry the tag,
and a word's vote weighs by what the word tells about tags, squared: ``python``
much, ``using`` next to nothing. The model is a table of words, tags and weights that
Spark joins like any other, whatever the number of tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.words import top_k, top_k_per_group
from tagscope.sources.sinks import fresh_path, write_table

#: Share of a word's questions below which a tag isn't among the word's tags. It bounds a word's rows by this and the tags a question has.
LEAST_SHARE = 0.002


def _distinct_words(tokens: DataFrame) -> DataFrame:
    return tokens.select("id", F.explode(F.array_distinct("tokens")).alias("word")).where("word <> ''")


def tag_weights(tokens: DataFrame, tags: DataFrame) -> DataFrame:
    """What title words tell about tags: word, tag, weight. A row without a tag marks every known word.

    ``tokens`` is the output of ``tokenize_titles``; questions with a non-null
    tag teach, each (question, tag) once.
    """
    spark = tokens.sparkSession
    pairs = tags.where(F.col("tag").isNotNull()).select(F.col("question_id").alias("id"), "tag").distinct()
    known = tokens.join(pairs.select("id").distinct(), "id", "left_semi")
    words = write_table(_distinct_words(known), fresh_path(spark, "tagged_title_words"))
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    total = known.count()
    per_tag = pairs.join(known.select("id"), "id").groupBy("tag").agg((F.count(F.lit(1)) / F.lit(float(max(total, 1)))).alias("overall"))
    both = words.join(pairs, "id").groupBy("word", "tag").agg(F.count(F.lit(1)).alias("both")).join(per_word, "word")
    # One more title, without any tag, keeps rare words from being too sure.
    share = (F.col("both") / (F.col("titles") + 1)).alias("share")
    shares = both.select("word", "tag", share).where(F.col("share") >= LEAST_SHARE).join(per_tag, "tag")
    shares = write_table(shares, fresh_path(spark, "tag_shares"))
    telling = shares.groupBy("word").agg(F.greatest(F.lit(0.0), F.sum(F.col("share") * F.log(F.col("share") / F.col("overall")))).alias("telling"))
    weights = shares.join(telling, "word").select("word", "tag", (F.col("share") * F.pow("telling", F.lit(2))).alias("weight"))
    return weights.union(per_word.select("word", F.lit(None), F.lit(0.0)))


def suggest_tags(tokens: DataFrame, tags: DataFrame, weights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best tags for each question of ``tokens`` with a known word: id, rank, tag.

    ``weights`` comes from :func:`tag_weights`. Where the words name fewer than
    ``k`` tags, the most used ones of ``tags`` follow.
    """
    votes = _distinct_words(tokens).join(weights, "word").groupBy("id", "tag").agg(F.sum("weight").alias("votes"))
    uses = tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count_distinct("question_id").alias("uses"))
    usual = top_k(uses, [F.desc("uses"), F.asc("tag")], k).agg(F.collect_list(F.struct("tag", (-F.col("rank").cast("double")).alias("votes"))).alias("usual"))
    # The row without a tag is there once for each question with a known word.
    rest = votes.where("tag is null").select("id").join(F.broadcast(usual)).select("id", F.inline("usual"))  # k tags
    every = votes.where("tag is not null").union(rest).groupBy("id", "tag").agg(F.max("votes").alias("votes"))
    return top_k_per_group(every, ["id"], [F.desc("votes"), F.asc("tag")], k).select("id", "rank", "tag")
