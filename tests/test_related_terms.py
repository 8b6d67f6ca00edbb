"""Related questions, tag trees, suggested tags, topics and saved word vectors against plain recomputation and planted groups."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.operators import embeddings, neighbours, suggestions, title_phrases, topics
from tagscope.operators import tag_tree as trees
from tagscope.plans import jobs
from tagscope.plans.archive import Archive


WORDS = [f"w{i}" for i in range(60)]


def _related(rows, k=5, floor=0.5):
    """All pairs that share a word, compared one by one."""
    sets = {i: frozenset(w for w in words or [] if w) for i, words in rows}
    holders = defaultdict(list)
    for i, words in sets.items():
        for w in words:
            holders[w].append(i)
    out = []
    for i, words in sets.items():
        shared = Counter(j for w in words for j in holders[w] if j != i)
        near = sorted((-n / (len(words) + len(sets[j]) - n), j) for j, n in shared.items())
        out += [(i, r, j, -s) for r, (s, j) in enumerate([x for x in near if -x[0] >= floor][:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_related_questions_of_an_archive(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in jobs.related_questions(spark, folder).collect())
    expected = _related([tuple(r) for r in Archive(spark, folder).tokens.select("id", "tokens").collect()])
    # These titles have few words, so nothing is missed.
    assert got == expected and len(got) > 10_000


def _tree(rows):
    carriers = defaultdict(set)
    for i, tag in rows:
        if tag is not None:
            carriers[tag].add(i)
    breadth = {t: (-len(q), t) for t, q in carriers.items()}
    parent = {}
    for t, q in carriers.items():
        above = [(-len(q & carriers[p]), breadth[p], p) for p in carriers if breadth[p] < breadth[t] and 2 * len(q & carriers[p]) >= len(q)]
        parent[t] = min(above)[2] if above else None
    out = []
    for t, q in carriers.items():
        root, depth = t, 0
        while parent[root] is not None:
            root, depth = parent[root], depth + 1
        out.append((t, len(q), parent[t], root, depth))
    return sorted(out)


def test_tag_tree(spark, odd_dir):
    got = sorted(tuple(r) for r in jobs.tag_tree(spark, odd_dir).collect())
    assert got == _tree([tuple(r) for r in Archive(spark, odd_dir).tags.select("question_id", "tag").collect()])


def test_tag_tree_with_ties_and_a_deep_chain(spark):
    chain = [(q, f"t{n:02}") for n in range(20) for q in range(2 * (20 - n))]  # each tag lies within the one before
    ties = [(q, t) for q in range(100, 110) for t in ("b", "a", "c", "B")] + [(100, None), (200, "alone"), (200, "alone")]
    rows = chain + ties
    got = sorted(tuple(r) for r in trees.tag_tree(spark.createDataFrame(rows, "question_id long, tag string")).collect())
    assert got == _tree(rows) and trees.tag_tree(spark.createDataFrame([], "question_id long, tag string")).count() == 0


def test_suggested_tags_follow_the_deciding_word(spark):
    rng = random.Random(3)
    rows = [(i, ["how", "to", "use", f"key{k}"], f"tag{k}") for i in range(1200) for k in [rng.randrange(20)]]
    df = spark.createDataFrame(rows, "id long, tokens array<string>, tag string")
    known = df.where("id < 1000")
    tags = known.select(F.col("id").alias("question_id"), "tag")
    weights = suggestions.tag_weights(known.select("id", "tokens"), tags)
    first = suggestions.suggest_tags(df.where("id >= 1000"), tags, weights).where("rank = 1").collect()
    assert sum(r.tag == rows[r.id][2] for r in first) >= 190 and len(first) == 200
    odd = spark.createDataFrame([(1, ["new", "words"]), (2, None), (3, [""]), (4, ["use", "new"])], "id long, tokens array<string>")
    assert [(r.id, r["rank"]) for r in suggestions.suggest_tags(odd, tags, weights).orderBy("rank").collect()] == [(4, n) for n in range(1, 6)]
    few = tags.where("tag = 'tag1'")
    weights = suggestions.tag_weights(known.select("id", "tokens"), few)
    assert [tuple(r) for r in suggestions.suggest_tags(odd, few, weights).collect()] == [(4, 1, "tag1")]


def test_suggested_tags_beat_the_most_used_one(spark, mid_dir):
    archive = Archive(spark, mid_dir)
    held = F.col("id") % 10 == 3
    tokens = archive.tokens
    truth = archive.tags.where("tag is not null").select(F.col("question_id").alias("id"), "tag").distinct()
    taught = archive.tags.where(F.col("question_id") % 10 != 3)
    asked = tokens.where(held).join(truth.select("id").distinct(), "id", "left_semi")
    found = suggestions.suggest_tags(asked, taught, suggestions.tag_weights(tokens.where(~held), taught)).where("rank = 1")
    usual = jobs.tag_popularity(spark, mid_dir).first().tag
    assert found.join(truth, ["id", "tag"]).count() > truth.where(F.col("tag") == usual).join(asked, "id").count()


def test_suggestions_for_untagged_questions(spark, odd_dir):
    got = jobs.suggest_tags(spark, odd_dir).collect()
    untagged = {r.id for r in jobs.untagged_questions(spark, odd_dir).collect()}
    stored = {r.tag for r in Archive(spark, odd_dir).tags.collect()}
    assert {r.id for r in got} <= untagged and {r.tag for r in got} <= stored
    assert Counter(r.id for r in got) == {r.id: 5 for r in got} and len({(r.id, r.tag) for r in got}) == len(got) > 0


def test_topics_recover_groups_of_words(spark):
    groups = [[f"g{a}w{b}" for b in range(6)] for a in range(3)]
    vocabulary = spark.createDataFrame([(w,) for g in groups for w in g], "word string")
    right = 0
    for seed in range(3):
        rng = random.Random(seed)
        titles = spark.createDataFrame([(i, rng.choices(rng.choice(groups), k=4)) for i in range(3000)], "id long, tokens array<string>").coalesce(2)
        rows = topics.title_topics(titles, vocabulary, topics=3, k=6, seed=seed).collect()
        right += sorted(sorted(r.word for r in rows if r.topic == t) for t in (1, 2, 3)) == groups
    assert right >= 2


def test_topics_of_an_archive(spark, small_dir):
    rows = sorted(jobs.title_topics(spark, small_dir).collect())
    known = {r.word for r in jobs.title_vocabulary(spark, small_dir).collect()}
    for t in range(1, 11):
        own = [r for r in rows if r.topic == t]
        assert [r["rank"] for r in own] == list(range(1, 11)) and len({r.word for r in own} & known) == 10
        weights = [r.weight for r in own]
        assert weights == sorted(weights, reverse=True) and min(weights) > 0 and sum(weights) <= 1 + 1e-9
    nothing = spark.createDataFrame([], "word string")
    assert topics.title_topics(Archive(spark, small_dir).tokens, nothing).count() == 0


def test_saved_words_are_looked_up_without_training(spark, small_dir, monkeypatch):
    folder = jobs.save_word_vectors(spark, small_dir)
    monkeypatch.setattr(embeddings, "train_vectors", lambda *a, **k: pytest.fail("trained again"))
    rows = jobs.look_up_saved_words(spark, small_dir, vectors=folder).collect()
    saved = spark.read.parquet(folder)
    known = {m: {r.word for r in saved.where(F.col("model") == m).collect()} for m in ("titles", "tags")}
    assert known["titles"] == {r.word for r in jobs.title_vocabulary(spark, small_dir).collect()}
    assert known["tags"] == {r.tag for r in jobs.tag_vocabulary(spark, small_dir).collect()}
    terms = {r.term for r in Archive(spark, small_dir).terms.collect()}
    assert {(r.model, r.word) for r in rows} == {("titles", t.lower()) for t in terms if t.lower() in known["titles"]} | {("tags", t) for t in terms if t in known["tags"]}
    one = next(r.word for r in rows if r.model == "titles")
    chosen = jobs.look_up_saved_words(spark, small_dir, vectors=folder, chosen=[one.upper(), "no-such-word"]).where("model = 'titles'").collect()
    assert [(r["rank"], r.neighbour) for r in sorted(chosen)] == [(r["rank"], r.neighbour) for r in sorted(rows) if r.model == "titles" and r.word == one]
    assert len(chosen) == 10


def _shuffle_files(spark):
    """Name and bytes of the files that this session's tasks keep for each other."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName(): files.apply(i).length() for i in range(files.size())}


@pytest.fixture
def no_broadcasts(spark):
    """Joins as large tables have them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _moved(spark, before):
    """Bytes of such files that are new."""
    return sum(n for name, n in _shuffle_files(spark).items() if name not in before)


def test_topics_move_little_data(spark):
    """However often the titles are read, what a round leaves behind is as small as the vocabulary."""
    groups = [[f"g{a}w{b}" for b in range(6)] for a in range(3)]
    titles = spark.createDataFrame([(i, groups[i % 3][i % 4 : i % 4 + 3]) for i in range(30_000)], "id long, tokens array<string>").coalesce(2)
    vocabulary = spark.createDataFrame([(w,) for g in groups for w in g], "word string")
    before = _shuffle_files(spark)
    assert topics.title_topics(titles, vocabulary, topics=3, k=6, rounds=5).count() == 18
    assert _moved(spark, before) < 100_000


def test_phrases_move_little_data(spark):
    """The places where two words meet stay where they are; only their counts and the titles with phrases move."""
    rng = random.Random(5)
    rows = [(i, 2015, ["visual", "studio", *rng.choices(WORDS, k=12)] if i % 50 == 0 else rng.choices(WORDS, k=14)) for i in range(20_000)]
    titles = spark.createDataFrame(rows, "id long, year int, tokens array<string>").coalesce(2)
    before = _shuffle_files(spark)
    formed = title_phrases.phrases_per_year(title_phrases.join_phrases(titles, rounds=1)).collect()
    assert [tuple(r) for r in formed] == [(2015, "visual studio", 400)]
    assert _moved(spark, before) < 1_500_000


def test_exact_neighbours_copy_no_vectors(spark, no_broadcasts):
    """However many blocks there are, a vector is shuffled once as a query and once as a candidate."""
    values = np.random.default_rng(8).standard_normal((4000, 64))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], "vec_id long, embedding array<double>").coalesce(2)
    before = _shuffle_files(spark)
    rows = neighbours.embedding_neighbours(vectors, 3, block_rows=200).collect()
    moved = _moved(spark, before)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    scores = unit @ unit.T - 2 * np.eye(len(unit))
    best = np.argsort(-scores, axis=1)[:, :3]
    assert sorted((r.vec_id, r["rank"], r.neighbour_id) for r in rows) == [(i, n + 1, j) for i, found in enumerate(best.tolist()) for n, j in enumerate(found)]
    assert moved < 4 * values.nbytes
