"""Tag communities and title phrases: planted groups, and a plain recomputation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagscope.operators import communities, title_phrases
from tagscope.operators.tag_tree import tag_tree
from tagscope.plans import jobs
from tagscope.plans.archive import Archive


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_planted_groups_become_communities(spark, seed):
    """12 groups of 15 tags, and one tag that every third question has besides."""
    rng = random.Random(seed)
    rows = []
    for q in range(6000):
        group = rng.randrange(12)
        rows += [(q, f"g{group:02}-{t:02}") for t in rng.sample(range(15), 3)] + [(q, "common")] * (q % 3 == 0)
    rows += [(9000, "alone"), (9001, None)]
    got = {r.tag: r.community for r in communities.tag_communities(spark.createDataFrame(rows, "question_id long, tag string")).collect()}
    assert got.pop("alone") == "alone" and got.pop("common")
    groups = {}
    for tag, community in got.items():
        groups.setdefault(tag[:3], set()).add(community)
    assert len(groups) == 12 and all(len(c) == 1 for c in groups.values())
    assert len(set.union(*groups.values())) == 12


def test_communities_beat_the_tag_trees(spark, mid_dir):
    tags = Archive(spark, mid_dir).tags
    links = communities.tag_links(tags)
    found = jobs.tag_communities(spark, mid_dir)
    assert {r.tag for r in tags.where("tag is not null").distinct().collect()} == {r.tag for r in found.collect()}
    largest = {}
    for r in found.collect():
        largest[r.community] = min(largest.get(r.community, (0, "")), (-r.questions, r.tag))
    assert all(name == tag for name, (_, tag) in largest.items())
    own = communities.modularity(links, found.select(F.col("tag").alias("node"), "community"))
    trees = communities.modularity(links, tag_tree(tags).select(F.col("tag").alias("node"), F.col("root").alias("community")))
    assert own >= trees and own > 0


def test_no_tags(spark):
    assert communities.tag_communities(spark.createDataFrame([], "question_id long, tag string")).count() == 0


def _phrases(titles, meetings, factor):
    titles, formed = [(year, [t for t in tokens or [] if t]) for year, tokens in titles], Counter()
    for _ in range(3):
        uses = Counter(u for _, units in titles for u in units)
        met = Counter(p for _, units in titles for p in zip(units, units[1:]))
        good = {p for p, c in met.items() if c >= meetings and c * uses.total() >= factor * uses[p[0]] * uses[p[1]]}
        after = []
        for year, units in titles:
            out, i = [], 0
            while i < len(units):
                if tuple(units[i : i + 2]) in good:
                    out.append(" ".join(units[i : i + 2]))
                    formed[year, out[-1]] += 1
                    i += 2
                else:
                    out.append(units[i])
                    i += 1
            after.append((year, out))
        titles = after
    return {k: n for k, n in formed.items() if k[0] is not None}, titles


def test_phrases_with_repeats_and_overlaps(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([2014, 2015, None]), [rng.choice(["a", "a", "b", "c", "", "d e", "e", "f"]) for _ in range(rng.randrange(9))]) for i in range(400)]
    rows += [(1000, 2015, None), (1001, 2015, []), (1002, 2015, ["a"] * 7)]
    titles = title_phrases.join_phrases(spark.createDataFrame(rows, "id long, year int, tokens array<string>"), meetings=5, factor=1)
    formed, units = _phrases([r[1:] for r in rows], 5, 1)
    assert {(r.year, r.phrase): r.occurrences for r in title_phrases.phrases_per_year(titles).collect()} == formed and formed
    assert [r.units for r in titles.orderBy("id").collect()] == [u for _, u in units]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_phrases_of_an_archive(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tokens = [(r.year, r.tokens) for r in Archive(spark, folder).tokens.collect()]
    got = {(r.year, r.phrase): r.occurrences for r in jobs.title_phrases(spark, folder).collect()}
    assert got == _phrases(tokens, 20, 20)[0]
