"""Nearest neighbours by cosine similarity, exact and approximate.

Exact (``cosine_top_k``)
    Queries and candidates are hashed into blocks of about ``block_rows``
    vectors each. Every task pairs some query blocks with some candidate
    blocks, which it reads from where they were shuffled once, multiplies two
    normalised blocks at a time and keeps each query's ``k`` best. The
    final per-query ranking is a ``row_number() <= k`` window, which Spark
    pre-limits before the shuffle. No pair of vectors is ever a row of its
    own, and every block (hence every task) has a bounded size whatever the
    data looks like, because ids are unique and hashing spreads them evenly.

Approximate (``lsh_cosine_top_k``)
    Random-hyperplane hashing (SimHash): each of ``tables`` hash tables puts a
    vector in the bucket named by the signs of its dot products with a few
    random hyperplanes, so vectors at a small angle usually share a bucket.
    Hyperplanes go through the mean of a sample, so that one dense cluster
    spreads over many buckets. Neighbours are searched only inside buckets,
    with the exact cosine, and the best hits over all tables are kept. A
    bucket larger than ``max_bucket`` is cut into slices, and every pair of its
    slices is searched in a task of its own: no task holds an unbounded group,
    and no pair of a bucket is lost. The number of bits and tables is tuned
    from the exact neighbours of a small random sample so that the expected
    recall meets a target.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The block scorers run in Python workers. Shipping this module's functions by
# value means executors need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalise(mat: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(mat, axis=1, keepdims=True)
    return mat / norms


def _best(q_ids, q_mat, c_ids, c_mat, k: int, exclude_self: bool, chunk: int = 512) -> pd.DataFrame:
    """Per query, its ``k`` best candidates (one more with ``exclude_self``, before the query itself is dropped).

    Ties go to the smaller candidate id, so however many vectors are equal, a
    query keeps no more rows than that.
    """
    keep = min(k + (1 if exclude_self else 0), len(c_ids))
    if keep == 0 or len(q_ids) == 0:
        return pd.DataFrame({"qid": [], "cid": [], "similarity": []})
    order = np.argsort(c_ids, kind="stable")
    c_ids, c_norm = c_ids[order], _normalise(c_mat[order])
    out_q, out_c, out_s = [], [], []
    for start in range(0, len(q_ids), chunk):
        q_part = _normalise(q_mat[start:start + chunk])
        sims = np.round(q_part @ c_norm.T, 14)  # equal vectors stay equal whatever the order of summing
        threshold = np.partition(sims, -keep, axis=1)[:, -keep]
        rows, cols = np.nonzero(sims >= threshold[:, None])
        best = np.lexsort((cols, -sims[rows, cols], rows))
        rows, cols = rows[best], cols[best]
        nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, cols = rows[nth < keep], cols[nth < keep]
        out_q.append(q_ids[start + rows])
        out_c.append(c_ids[cols])
        out_s.append(sims[rows, cols])
    result = pd.DataFrame({"qid": np.concatenate(out_q), "cid": np.concatenate(out_c), "similarity": np.concatenate(out_s)})
    if exclude_self:
        result = result[result["qid"] != result["cid"]]
    return result


def _blocks(df: DataFrame, id_col: str, vec_col: str, n_blocks: int, prefix: str) -> DataFrame:
    keyed = df.select(
        F.pmod(F.xxhash64(id_col), F.lit(n_blocks)).alias(f"{prefix}_block"),
        F.col(id_col).alias("_id"),
        F.col(vec_col).alias("_vec"),
    )
    return keyed.groupBy(f"{prefix}_block").agg(
        F.collect_list("_id").alias(f"{prefix}_ids"),
        F.flatten(F.collect_list("_vec")).alias(f"{prefix}_vecs"),
    )


def cosine_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_id: str = "id",
    candidate_id: str = "id",
    vector: str = "vector",
    exclude_self: bool = True,
    block_rows: int = 2048,
) -> DataFrame:
    """Exact top-``k`` candidates per query by cosine: qid, rank, cid, similarity.

    Vectors must be non-null, finite, of one length and non-zero. With
    ``exclude_self`` a candidate whose id equals the query id is skipped.
    Ties in similarity are broken by the smaller candidate id.
    """
    spark = queries.sparkSession
    dims = queries.select(F.size(vector).alias("d")).limit(1).collect()
    if not dims:
        id_type = dict(queries.dtypes)[query_id]
        cid_type = dict(candidates.dtypes)[candidate_id]
        return spark.createDataFrame([], f"qid {id_type}, rank int, cid {cid_type}, similarity double")
    dim = int(dims[0]["d"])
    n_q = queries.count()
    n_c = candidates.count()
    q_blocks = max(1, math.ceil(n_q / block_rows))
    c_blocks = max(1, math.ceil(n_c / block_rows))
    qid_type = dict(queries.dtypes)[query_id]
    cid_type = dict(candidates.dtypes)[candidate_id]

    # A task takes a part of the queries and a part of the candidates, some
    # blocks each, and reads both where they are: no block is copied to meet
    # the others, and a query leaves the task with its best candidates only.
    q_parts = max(min(q_blocks, 32), math.ceil(q_blocks / 16))
    qb = _blocks(queries, query_id, vector, q_blocks, "q").repartitionByRange(q_parts, "q_block")
    cb = _blocks(candidates, candidate_id, vector, c_blocks, "c").repartitionByRange(math.ceil(c_blocks / 64), "c_block")
    pairs = qb.hint("shuffle_replicate_nl").crossJoin(cb)

    def score(batches):
        block, best = None, None  # all pairs of a query block come in a row
        for pdf in batches:
            for q_block, q_ids, q_vecs, c_ids, c_vecs in zip(pdf["q_block"], pdf["q_ids"], pdf["q_vecs"], pdf["c_ids"], pdf["c_vecs"]):
                q_mat = np.asarray(q_vecs, dtype=np.float64).reshape(-1, dim)
                c_mat = np.asarray(c_vecs, dtype=np.float64).reshape(-1, dim)
                found = _best(np.asarray(q_ids), q_mat, np.asarray(c_ids), c_mat, k, exclude_self)
                if q_block == block:
                    found = pd.concat([best, found]).sort_values(["qid", "similarity", "cid"], ascending=[True, False, True]).groupby("qid").head(k)
                elif best is not None:
                    yield best
                block, best = q_block, found
        if best is not None:
            yield best

    hits = pairs.select("q_block", "q_ids", "q_vecs", "c_ids", "c_vecs").mapInPandas(
        score, f"qid {qid_type}, cid {cid_type}, similarity double"
    )
    window = Window.partitionBy("qid").orderBy(F.desc("similarity"), F.asc("cid"))
    ranked = hits.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("qid", F.col("rank").cast("int").alias("rank"), "cid", "similarity")


def valid_vectors(df: DataFrame, vector: str, dim: int) -> DataFrame:
    """Rows whose vector is non-null, has ``dim`` non-null finite elements and a non-zero norm."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    nonzero = F.exists(v, lambda x: x != 0)
    return df.where(v.isNotNull() & (F.size(v) == dim) & finite & nonzero)


def plan_hash_tables(similarities: np.ndarray, n: int, target_recall: float = 0.95, group_cost: float = 1e5) -> tuple[int, int]:
    """Choose (bits, tables) for SimHash from sample neighbour similarities; at least one bit.

    Two vectors at angle t share a one-bit bucket with probability
    p = 1 - t / pi, a b-bit bucket with p**b and at least one of L buckets
    with 1 - (1 - p**b)**L. For each number of bits up to the table's size the
    fewest tables whose mean recall over the sampled true neighbours reaches
    ``target_recall`` are found, and the cheapest choice is returned, costed as
    the expected pair comparisons L * n * n / 2**b plus ``group_cost``
    comparisons' worth of fixed work for each of the L * 2**b bucket searches.
    """
    sims = np.clip(np.asarray(similarities, dtype=np.float64), -1.0, 1.0)
    if sims.size == 0:
        sims = np.zeros(1)
    p = 1.0 - np.arccos(sims) / np.pi
    best, least = (1, 1), math.inf
    for bits in range(1, max(1, n.bit_length()) + 1):
        tables, missed = 1, 1.0 - p ** bits
        miss = missed.copy()
        while np.mean(1.0 - miss) < target_recall:
            tables += 1
            miss *= missed
            if tables * float(n) * n / 2 ** bits >= least:
                break
        cost = tables * float(n) * n / 2 ** bits + group_cost * tables * 2 ** bits
        if cost < least:
            best, least = (bits, tables), cost
    return best


def lsh_cosine_top_k(
    vectors: DataFrame,
    k: int = 10,
    id_col: str = "id",
    vector: str = "vector",
    target_recall: float = 0.95,
    sample_rows: int = 256,
    max_bucket: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """Approximate top-``k`` neighbours of every vector among the others: qid, rank, cid, similarity.

    Similarities are exact cosines; only the candidate set is approximate.
    The number of hash bits and tables is tuned on the exact neighbours of a
    random sample of about ``sample_rows`` vectors, so that the expected share
    of true neighbour pairs found is ``target_recall``.
    """
    spark = vectors.sparkSession
    id_type = dict(vectors.dtypes)[id_col]
    n = vectors.count()
    if n == 0:
        return spark.createDataFrame([], f"qid {id_type}, rank int, cid {id_type}, similarity double")
    base = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vec"))
    # Ordering by a hash of the id makes the sample the same in every run.
    probe = base.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample_rows)
    own = {r["id"]: np.array(r["vec"], dtype=np.float64) for r in probe.collect()}
    hits = cosine_top_k(probe, base, k, "id", "id", "vec", True).join(base, F.col("cid") == F.col("id")).select("qid", "vec").collect()
    centre = np.mean(list(own.values()), axis=0)
    dim = len(centre)

    def angle(a, b):
        a, b = a - centre, np.array(b, dtype=np.float64) - centre
        return float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-300))

    bits, tables = plan_hash_tables(np.array([angle(own[r["qid"]], r["vec"]) for r in hits]), n, target_recall)
    planes = np.random.default_rng(seed).standard_normal((tables, bits, dim))
    weights = (1 << np.arange(bits)).astype(np.int64)
    vec_type = dict(base.dtypes)["vec"]

    def signatures(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            mat = np.stack(pdf["vec"].to_numpy()).astype(np.float64) - centre
            signs = np.einsum("nd,tbd->ntb", mat, planes) > 0
            yield pd.DataFrame({"id": pdf["id"], "vec": pdf["vec"], "buckets": list((signs.astype(np.int64) * weights).sum(axis=2))})

    hashed = base.mapInPandas(signatures, f"id {id_type}, vec {vec_type}, buckets array<bigint>").select("id", "vec", F.posexplode("buckets").alias("tbl", "bucket"))
    large = hashed.groupBy("tbl", "bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > max_bucket)
    slices = large.select("tbl", "bucket", F.ceil(F.col("size") / F.lit(max_bucket)).cast("int").alias("slices"))
    placed = hashed.join(slices, ["tbl", "bucket"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own_slice = F.pmod(F.xxhash64("id", "tbl"), F.col("slices")).cast("int")
    # A vector goes to every pair of slices that its own slice is part of.
    pairs = placed.withColumn("own", own_slice).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    keyed = pairs.select("tbl", "bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id", "vec")

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["id"].to_numpy()
        mat = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
        return _best(ids, mat, ids, mat, k, True)

    found = keyed.groupBy("tbl", "bucket", "one", "two").applyInPandas(search, f"qid {id_type}, cid {id_type}, similarity double")
    unique = found.groupBy("qid", "cid").agg(F.max("similarity").alias("similarity"))
    window = Window.partitionBy("qid").orderBy(F.desc("similarity"), F.asc("cid"))
    ranked = unique.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("qid", F.col("rank").cast("int").alias("rank"), "cid", "similarity")


def embedding_neighbours(embeddings: DataFrame, k: int = 10, dim: int = 64, block_rows: int = 2048) -> DataFrame:
    """Exact ``k`` nearest stored vectors of every valid vector: vec_id, rank, neighbour_id, similarity."""
    valid = valid_vectors(embeddings, "embedding", dim)
    found = cosine_top_k(valid, valid, k, "vec_id", "vec_id", "embedding", True, block_rows)
    return found.select(
        F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("neighbour_id"), "similarity"
    )


def approx_embedding_neighbours(embeddings: DataFrame, k: int = 10, dim: int = 64, target_recall: float = 0.95, seed: int = 7) -> DataFrame:
    """Approximate ``k`` nearest stored vectors by SimHash buckets: vec_id, rank, neighbour_id, similarity."""
    valid = valid_vectors(embeddings, "embedding", dim)
    found = lsh_cosine_top_k(valid, k, "vec_id", "embedding", target_recall=target_recall, seed=seed)
    return found.select(
        F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("neighbour_id"), "similarity"
    )


# Reference SQL (DuckDB): exact neighbours of the valid stored vectors.
EMBEDDING_NEIGHBOURS_SQL = """
WITH valid AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
scored AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id,
        list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS similarity
    FROM valid a JOIN valid b ON a.vec_id <> b.vec_id
)
SELECT vec_id, rank, neighbour_id, similarity FROM (
    SELECT vec_id, neighbour_id, similarity,
        CAST(row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbour_id) AS INTEGER) AS rank
    FROM scored
) WHERE rank <= 10
"""
