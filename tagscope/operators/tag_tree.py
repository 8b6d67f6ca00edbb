"""Tags arranged in trees, from broad subjects to special ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.tags import tag_pair_counts
from tagscope.sources.sinks import fresh_path, write_table


def tag_sizes(tags: DataFrame) -> DataFrame:
    """Each non-null tag with the number of distinct question ids that carry it: tag, questions."""
    distinct = tags.where(F.col("tag").isNotNull()).select("question_id", "tag").distinct()
    return distinct.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))


def tag_parents(tags: DataFrame) -> DataFrame:
    """Each tag's parent: tag, questions, parent (null for none).

    A tag is broader than another if it has more questions or, with as many,
    comes first in code-point order. The parent is the broader tag that shares
    the most questions, at least half of the tag's own; ties go to the broadest.
    """
    sizes = write_table(tag_sizes(tags), fresh_path(tags.sparkSession, "tag_sizes"))
    pairs = tag_pair_counts(tags).withColumnRenamed("questions", "shared")
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("tag").alias(f"tag_{side}"), F.col("questions").alias(f"questions_{side}")), f"tag_{side}")
    # tag_a comes first in code-point order, so it wins where both are as large.
    broader, narrower = (F.when(F.col("questions_a") >= F.col("questions_b"), F.struct(*_side(x))).otherwise(F.struct(*_side(y))) for x, y in ("ab", "ba"))
    links = pairs.select("shared", broader.alias("up"), narrower.alias("down")).where(2 * F.col("shared") >= F.col("down.questions"))
    # The smallest such row has the most shared questions, then the broadest tag.
    choice = F.min(F.struct(-F.col("shared"), -F.col("up.questions"), F.col("up.tag").alias("tag")))
    parents = links.groupBy(F.col("down.tag").alias("tag")).agg(choice["tag"].alias("parent"))
    return sizes.join(parents, "tag", "left").select("tag", "questions", "parent")


def _side(x: str) -> list:
    return [F.col(f"tag_{x}").alias("tag"), F.col(f"questions_{x}").alias("questions")]


def tag_tree(tags: DataFrame) -> DataFrame:
    """Every tag with its place in the trees: tag, questions, parent, root, depth.

    ``root`` is where following the parents ends and ``depth`` the steps to it.
    Each round doubles the steps that all tags have looked ahead, so the number
    of rounds is the logarithm of the deepest tree.
    """
    spark = tags.sparkSession
    parents = write_table(tag_parents(tags), fresh_path(spark, "tag_parents"))
    seen = parents.select("tag", F.coalesce("parent", "tag").alias("root"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"))
    while True:
        ahead = seen.select(F.col("tag").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        looked = seen.join(ahead, "root").select("tag", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "more")
        looked = write_table(looked, fresh_path(spark, "tag_roots"))
        seen = looked.drop("more")
        if looked.where(F.col("more") > 0).isEmpty():
            return parents.join(seen, "tag").select("tag", "questions", "parent", "root", "depth")
