"""Title words that belong together, such as ``visual studio``, joined to single terms.

A title is a list of units, at first its tokens. Each round counts how often
two units meet, joins the pairs that meet far more often than by chance, and
leaves titles in which a phrase is one unit, so the next round can make it
longer. Only neighbouring pairs that pass the test are joined back to the
titles, a table as small as the vocabulary of phrases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.sources.sinks import fresh_path, write_table


def belonging_pairs(places: DataFrame, units: DataFrame, meetings: int, factor: int) -> DataFrame:
    """The pairs (first, second) of ``places`` that meet at least ``meetings`` times, and ``factor`` times as often as by chance."""
    uses = write_table(units.groupBy("unit").agg(F.count(F.lit(1)).alias("uses")), fresh_path(units.sparkSession, "unit_uses"))
    total = uses.agg(F.sum("uses")).first()[0] or 0
    pairs = places.groupBy("first", "second").agg(F.count(F.lit(1)).alias("met")).where(F.col("met") >= meetings)
    for side in ("first", "second"):
        pairs = pairs.join(uses.select(F.col("unit").alias(side), F.col("uses").cast("decimal(19,0)").alias(f"{side}_uses")), side)
    # Decimals: the products pass 64 bits in large archives.
    by_chance = F.col("first_uses") * F.col("second_uses")
    good = pairs.where(F.col("met").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)") >= by_chance * factor).select("first", "second")
    # Written, the pairs have a known size, and Spark sends a small table to the places instead of shuffling all places.
    return write_table(good, fresh_path(units.sparkSession, "belonging_pairs"))


def join_phrases(tokens: DataFrame, rounds: int = 3, meetings: int = 20, factor: int = 20) -> DataFrame:
    """Each title's units after all rounds, as a written table: id, year, units, formed.

    ``tokens`` has a row for each title: id, year, tokens; empty tokens don't
    count. Titles are joined from left to right, so of three units that would
    pair either way the first two become one. ``formed`` lists the phrases that
    were made on the way, those that a longer one took up included.
    """
    spark = tokens.sparkSession
    start = tokens.select("id", "year", F.expr("filter(coalesce(tokens, array()), t -> t <> '')").alias("units"), F.expr("cast(array() as array<string>)").alias("formed"))
    titles = write_table(start, fresh_path(spark, "title_units"))
    for _ in range(rounds):
        neighbours = F.expr("zip_with(slice(units, 1, size(units) - 1), slice(units, 2, size(units) - 1), (a, b) -> struct(a as first, b as second))")
        places = titles.where(F.size("units") > 1).select("id", F.posexplode(neighbours).alias("at", "pair")).select("id", "at", "pair.first", "pair.second")
        pairs = belonging_pairs(places, titles.select(F.explode("units").alias("unit")), meetings, factor)
        met = places.join(pairs, ["first", "second"], "left_semi").groupBy("id").agg(F.array_sort(F.collect_list("at")).alias("met"))
        # A place right behind a joined one is used up.
        joined = F.expr("aggregate(met, cast(array() as array<int>), (done, i) -> if(array_contains(done, i - 1), done, array_append(done, i)))")
        titles = titles.join(met, "id", "left").select("id", "year", "units", "formed", F.coalesce(joined, F.expr("cast(array() as array<int>)")).alias("joined"))
        phrase = "concat(units[i], ' ', units[i + 1])"
        merged = F.expr(f"filter(transform(units, (u, i) -> case when array_contains(joined, i) then {phrase} when not array_contains(joined, i - 1) then u end), u -> u is not null)")
        formed = F.expr(f"concat(formed, transform(joined, i -> {phrase}))")
        titles = write_table(titles.select("id", "year", merged.alias("units"), formed.alias("formed")), fresh_path(spark, "title_units"))
    return titles


def phrases_per_year(titles: DataFrame) -> DataFrame:
    """How often each phrase was formed in each known year: year, phrase, occurrences."""
    formed = titles.where(F.col("year").isNotNull()).select("year", F.explode("formed").alias("phrase"))
    return formed.groupBy("year", "phrase").agg(F.count(F.lit(1)).alias("occurrences"))
