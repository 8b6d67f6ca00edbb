"""Communities of tags that are used together.

Tags are linked by the questions they share. A good split has far more link
weight inside its communities than chance would give (high modularity). Each
round, a random half of the tags may move to the neighbouring community that
gains most; the other half stays, so two tags can't swap places for ever. When
moves no longer help, every community becomes one node and the rounds go on
with fewer, larger nodes. All steps are joins and grouped sums over the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.tag_tree import tag_sizes
from tagscope.operators.tags import tag_pair_counts
from tagscope.sources.sinks import fresh_path, write_table

#: Gains in modularity below this are noise.
LEAST_GAIN = 1e-6
#: Rounds without a gain after which the moves of a level end.
PATIENCE = 3


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, fresh_path(df.sparkSession, name))


def modularity(links: DataFrame, nodes: DataFrame) -> float:
    """How much more link weight lies inside communities than by chance.

    ``links`` holds every link in both directions (a, b, weight), ``nodes``
    each node's community (node, community).
    """
    ends = links.join(nodes.select(F.col("node").alias("a"), F.col("community").alias("one")), "a")
    ends = ends.join(nodes.select(F.col("node").alias("b"), F.col("community").alias("other")), "b")
    inside = F.sum(F.when(F.col("one") == F.col("other"), F.col("weight")).otherwise(0))
    sums = ends.groupBy("one").agg(F.sum("weight").cast("double").alias("all"), inside.cast("double").alias("inside"))
    row = sums.agg(F.sum("all").alias("all"), F.sum("inside").alias("inside"), F.sum(F.col("all") * F.col("all")).alias("squares")).first()
    return row["inside"] / row["all"] - row["squares"] / row["all"] ** 2 if row["all"] else 0.0


def _moves(links: DataFrame, nodes: DataFrame, total: float, seed: int) -> DataFrame:
    """Each node's community after the best moves of one level: node, strength, community.

    ``nodes`` has node and strength (the summed weight of its links, those inside it included).
    """
    current = nodes.withColumn("community", F.col("node"))
    best, best_value, idle, turn = current, None, 0, 0
    while idle < PATIENCE:
        sizes = current.groupBy("community").agg(F.sum("strength").alias("size"))
        to = links.join(current.select(F.col("node").alias("b"), "community"), "b").groupBy(F.col("a").alias("node"), "community").agg(F.sum("weight").alias("weight"))
        own = current.select("node", "community", F.lit(0).cast("double").alias("weight"))  # staying is a choice, too
        choices = to.union(own).groupBy("node", "community").agg(F.sum("weight").alias("weight"))
        mine = current.select("node", "strength", F.col("community").alias("home"))
        stays = F.col("community") == F.col("home")
        others = F.col("size") - F.when(stays, F.col("strength")).otherwise(0)
        scored = choices.join(mine, "node").join(sizes, "community").withColumn("gain", F.col("weight") - F.col("strength") * others / total)
        picked = scored.groupBy("node").agg(
            F.first("strength").alias("strength"),
            F.first("home").alias("home"),
            F.max(F.when(stays, F.col("gain"))).alias("staying"),
            F.max(F.when(stays, F.col("weight"))).alias("inside"),
            F.max(F.struct("gain", "community")).alias("top"),
        )
        wants = F.col("top.gain") > F.col("staying") + LEAST_GAIN
        free = F.xxhash64("node", F.lit(seed), F.lit(turn)) % 2 == 0
        state = _stored(picked.select("node", "strength", "home", "inside", wants.alias("wants"), F.when(wants & free, F.col("top.community")).otherwise(F.col("home")).alias("community")), "tag_moves")

        # The value of the communities that this round began with.
        sums = state.groupBy("home").agg(F.sum("strength").alias("size"), F.sum("inside").alias("inside"), F.count_if("wants").alias("wants"))
        row = sums.agg(F.sum("inside").alias("inside"), F.sum(F.col("size") * F.col("size")).alias("squares"), F.sum("wants").alias("wants")).first()
        value = row["inside"] / total - row["squares"] / total**2
        if best_value is None or value > best_value + LEAST_GAIN:
            best, best_value, idle = state.select("node", "strength", F.col("home").alias("community")), value, 0
        else:
            idle += 1
        if not row["wants"]:
            break
        current, turn = state.select("node", "strength", "community"), turn + 1
    return best


def communities(links: DataFrame, seed: int = 1) -> DataFrame:
    """Every linked node with its community, named by one of its nodes: node, community.

    ``links`` holds every link in both directions: a, b, weight.
    """
    links = _stored(links.select("a", "b", F.col("weight").cast("double").alias("weight")), "tag_links")
    nodes = _stored(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength")), "tag_nodes")
    found = nodes.select("node", F.col("node").alias("community"))
    total = nodes.agg(F.sum("strength")).first()[0]
    while total:
        moved = _moves(links, nodes, total, seed)
        if moved.where(F.col("node") != F.col("community")).isEmpty():
            break
        step = moved.select(F.col("node").alias("community"), F.col("community").alias("next"))
        found = _stored(found.join(step, "community").select("node", F.col("next").alias("community")), "tag_communities")
        nodes = _stored(moved.groupBy(F.col("community").alias("node")).agg(F.sum("strength").alias("strength")), "tag_nodes")
        ends = links.join(step.select(F.col("community").alias("a"), F.col("next").alias("one")), "a").join(step.select(F.col("community").alias("b"), F.col("next").alias("other")), "b")
        links = _stored(ends.where(F.col("one") != F.col("other")).groupBy(F.col("one").alias("a"), F.col("other").alias("b")).agg(F.sum("weight").alias("weight")), "tag_links")
    return found


def tag_links(tags: DataFrame) -> DataFrame:
    """Two tags are linked by the questions they share; every link in both directions: a, b, weight."""
    pairs = _stored(tag_pair_counts(tags), "tag_pairs")
    return pairs.select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"), F.col("questions").alias("weight")).union(pairs.select("tag_b", "tag_a", "questions"))


def tag_communities(tags: DataFrame, seed: int = 1) -> DataFrame:
    """Every tag with its community: tag, questions, community.

    A community has the name of its tag with the most questions, on a tie of
    the first in code-point order. A tag that shares no question is alone.
    """
    found = communities(tag_links(tags), seed).withColumnRenamed("node", "tag")
    sized = _stored(tag_sizes(tags).join(found, "tag", "left").withColumn("community", F.coalesce("community", "tag")), "tag_communities")
    names = sized.groupBy("community").agg(F.min(F.struct(-F.col("questions"), F.col("tag").alias("tag")))["tag"].alias("name"))
    return sized.join(names, "community").select("tag", "questions", F.col("name").alias("community"))
