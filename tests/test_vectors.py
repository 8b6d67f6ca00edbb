"""Embeddings on planted clusters, and exact / approximate neighbours against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.operators import embeddings, neighbours
from tagscope.plans import jobs
from tests.oracle import assert_matches_sql


def _planted(spark):
    groups = [[f"{g}{i}" for i in range(6)] for g in "abc"]
    rng = random.Random(7)
    rows = [(i, [rng.choice(groups[i % 3]) for _ in range(4)]) for i in range(3000)]
    return groups, spark.createDataFrame(rows, "id bigint, tokens array<string>")


def test_planted_clusters_are_recovered(spark):
    groups, sentences = _planted(spark)
    vectors = embeddings.title_word_vectors(sentences, **embeddings.DEFAULTS)
    assert sorted(r.word for r in vectors.collect()) == sorted(w for g in groups for w in g)
    found = embeddings.all_neighbours(vectors, 5, key="word").collect()
    assert len(found) == 90
    for r in found:
        assert r.neighbour[0] == r.word[0], (r.word, r.neighbour)


def test_vocabularies_are_those_of_the_vocabulary_jobs(spark, mid_dir):
    words = {r.word for r in jobs.title_word_vectors(spark, mid_dir).select("word").collect()}
    assert words == {r.word for r in jobs.title_vocabulary(spark, mid_dir).select("word").collect()}
    tags = {r.tag for r in jobs.tag_vectors(spark, mid_dir).select("tag").collect()}
    assert tags == {r.tag for r in jobs.tag_vocabulary(spark, mid_dir).select("tag").collect()}


def test_equal_vectors_keep_few_rows(spark):
    ids = np.arange(3000)
    kept = neighbours._best(ids, np.ones((3000, 4)), ids, np.ones((3000, 4)), 10, True)
    assert kept.groupby("qid").size().max() <= 11
    assert set(kept[kept["qid"] == 2999]["cid"]) >= set(range(10))


def test_probe_rows_agree_with_all_neighbours(spark):
    _, sentences = _planted(spark)
    vectors = embeddings.title_word_vectors(sentences, **embeddings.DEFAULTS).cache()
    probes = embeddings.probe_neighbours(vectors, ["A0", "b3", "unknown"], 10, key="word", lower=True)
    all_rows = embeddings.all_neighbours(vectors, 10, key="word")
    got = {(r.probe, r.rank): (r.word, round(r.similarity, 9)) for r in probes.collect()}
    expected = {(r.word, r.rank): (r.neighbour, round(r.similarity, 9))
                for r in all_rows.where("word IN ('a0', 'b3')").collect()}
    assert got == expected
    assert {p for p, _ in got} == {"a0", "b3"}


def _brute_force(ids, mat, k):
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    sims = unit @ unit.T
    out = {}
    for i, qid in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-sims[i, j], ids[j]))[:k]
        out[qid] = [(ids[j], sims[i, j]) for j in order]
    return out


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_cosine_top_k_matches_brute_force_with_ties(spark, block_rows):
    rng = np.random.default_rng(3)
    mat = rng.standard_normal((60, 8))
    mat[10] = mat[11] = mat[12] = mat[3]  # repeated vectors give exact ties
    ids = list(range(100, 160))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, mat)], "id bigint, vector array<double>")
    got = {}
    for r in neighbours.cosine_top_k(df, df, 5, block_rows=block_rows).orderBy("qid", "rank").collect():
        got.setdefault(r.qid, []).append((r.cid, r.similarity))
    expected = _brute_force(ids, mat, 5)
    assert got.keys() == expected.keys()
    for qid in ids:
        assert [c for c, _ in got[qid]] == [c for c, _ in expected[qid]], qid
        assert np.allclose([s for _, s in got[qid]], [s for _, s in expected[qid]], atol=1e-12)


def test_string_ids_and_tiny_vocabulary(spark):
    df = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [0.0, 1.0]), ("z", [1.0, 1.0])], "id string, vector array<double>")
    got = neighbours.cosine_top_k(df, df, 10).collect()
    assert sorted((r.qid, r.rank, r.cid) for r in got) == [
        ("x", 1, "z"), ("x", 2, "y"), ("y", 1, "z"), ("y", 2, "x"), ("z", 1, "x"), ("z", 2, "y")]


def test_invalid_stored_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0]), (6, [0.5, 0.5]),
            (7, [None, 1.0]), (8, [float("inf"), 0.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    kept = sorted(r.vec_id for r in neighbours.valid_vectors(df, "embedding", 2).collect())
    assert kept == [1, 6]
    got = neighbours.embedding_neighbours(df, 10, dim=2).collect()
    assert sorted((r.vec_id, r.neighbour_id) for r in got) == [(1, 6), (6, 1)]


def test_embedding_neighbours_match_reference_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(jobs.embedding_neighbours(spark, folder), folder, neighbours.EMBEDDING_NEIGHBOURS_SQL)


def test_hashed_neighbours_recall_on_clusters(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    mat = np.array([centres[i % 40] + 0.15 * rng.standard_normal(16) for i in range(4000)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(mat)], "id bigint, vector array<double>")
    exact = {(r.qid, r.cid) for r in neighbours.cosine_top_k(df, df, 10).collect()}
    approx = neighbours.lsh_cosine_top_k(df, 10).collect()
    assert len({(r.qid, r.cid) for r in approx} & exact) / len(exact) >= 0.9
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    for r in approx[:200]:
        assert abs(r.similarity - float(unit[r.qid] @ unit[r.cid])) < 1e-9


def test_hashed_neighbours_recall_in_one_dense_cluster(spark):
    rng = np.random.default_rng(5)
    mat = 5 + 0.2 * rng.standard_normal((20_000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(mat)], "id bigint, vector array<double>")
    approx = neighbours.lsh_cosine_top_k(df, 10).where("qid % 50 = 0").collect()
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    exact = {(q, int(c)) for q in range(0, 20_000, 50) for c in np.argsort(-np.where(np.arange(20_000) == q, -2, unit @ unit[q]))[:10]}
    assert len({(r.qid, r.cid) for r in approx} & exact) / len(exact) >= 0.9


def test_stored_vector_job_recall(spark, mid_dir):
    exact = {(r.vec_id, r.neighbour_id) for r in jobs.embedding_neighbours(spark, mid_dir).collect()}
    approx = {(r.vec_id, r.neighbour_id) for r in jobs.approx_embedding_neighbours(spark, mid_dir).collect()}
    assert exact and len(approx & exact) / len(exact) >= 0.9


def test_hash_table_plan_always_hashes():
    assert neighbours.plan_hash_tables(np.full(100, 0.1), 10_000)[0] >= 1
    bits, tables = neighbours.plan_hash_tables(np.full(100, 0.95), 1_000_000)
    assert bits > 0 and tables >= 1


def test_probe_neighbours_match_spark_synonyms(spark):
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    _, sentences = _planted(spark)
    corpus = sentences.orderBy("id").select(F.col("tokens").alias("sentence")).coalesce(1)
    model = Word2Vec(vectorSize=100, windowSize=5, minCount=5, stepSize=0.025, maxIter=1, seed=42,
                     numPartitions=1, inputCol="sentence", outputCol="v").fit(corpus)
    vectors = model.getVectors().select("word", vector_to_array("vector", "float64").alias("vector"))
    ours = embeddings.probe_neighbours(vectors, ["a0", "c5"], 10, key="word").orderBy("probe", "rank").collect()
    for probe in ("a0", "c5"):
        got = [(r.word, r.similarity) for r in ours if r.probe == probe]
        expected = list(model.findSynonymsArray(probe, 10))
        assert [w for w, _ in got] == [w for w, _ in expected]
        assert all(abs(s - e) < 1e-6 for (_, s), (_, e) in zip(got, expected))
