"""Exact top-k search by inner product over sorted lists, without random access.

Vectors are cut into blocks.  A block keeps one sorted list per dimension.  All queries of a
query block read these lists from their best end, level by level; what has been read bounds
every vector's score from below and above.  Reading stops when few vectors can still reach
the k-th best lower bound, and only those get their final score.  The best of each block
are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pictor.session import ensure_workers_import
from pictor.tables import read_table

VECTORS_PER_BLOCK = 4_096
QUERIES_PER_BLOCK = 1_024
# Shares of each list that are read before the bounds are looked at again.
LEVELS = (0.25, 0.5, 0.75, 1.0)
# Reading stops when this share of the vectors, or less, may still qualify.
FEW = 0.1
RESULT = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int = 256) -> Column:
    """Integer components floor(scale * x); null if any component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < F.lit(float("inf"))))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; missing components are 0."""
    vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    result = np.zeros((len(vectors), width))
    result[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return result


def _kth_best(values: np.ndarray, k: int) -> np.ndarray:
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, -k, axis=1)[:, -k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 vector_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and vectors, and scores, of all that reach a query's k-th best.

    With weights of either sign, a query reads a dimension's list from the top (positive
    weight) or from the bottom, so each list has two frontiers.
    """
    lists = np.sort(vectors, axis=0)
    n = len(vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == vector_ids
    for level in LEVELS:
        read = min(n, max(1, int(np.ceil(level * n))))
        top, bottom = lists[n - read], lists[read - 1]
        upper = up @ np.maximum(vectors, top).T + down @ np.minimum(vectors, bottom).T
        lower = (up @ np.where(vectors >= top, vectors, lists[0]).T
                 + down @ np.where(vectors <= bottom, vectors, lists[-1]).T)
        upper[own] = lower[own] = -np.inf
        open_ = (upper >= _kth_best(lower, k)[:, None]) & ~own
        if read == n or open_.sum() <= FEW * open_.size:
            break
    query, vector = np.nonzero(open_)
    scores = np.concatenate([np.zeros(0)] + [
        np.einsum("ij,ij->i", queries[query[at:at + 65_536]], vectors[vector[at:at + 65_536]])
        for at in range(0, len(query), 65_536)])
    return query, vector, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best (query_id, rank, vec_id, score) for each query, ties to smaller ids.

    ``vectors`` has ``vec_id`` and an integer array ``vector``.  A query is not its own
    result.  Rows with a null id or vector take no part; of several vectors with one id the
    smallest counts; missing components count as 0.
    """
    ensure_workers_import(vectors.sparkSession)
    clean = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(
        F.min("vector").alias("vector"))
    size = clean.agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries"),
                     F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    blocks = -(-size["n"] // VECTORS_PER_BLOCK) or 1
    query_blocks = -(-size["queries"] // QUERIES_PER_BLOCK) or 1

    def spread(frame: DataFrame, own: str, own_blocks: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, vector_ids = (np.asarray(t["vec_id"]) for t in (queries, candidates))
        if len(ids) and len(vector_ids):
            query, vector, scores = search_block(
                _matrix(queries["vector"], width), ids,
                _matrix(candidates["vector"], width), vector_ids, k)
            order = np.lexsort((vector_ids[vector], -scores, query))
            query, vector, scores = query[order], vector[order], scores[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            query, vector, scores = (x[place < k] for x in (query, vector, scores))
            ids, vector_ids = ids[query], vector_ids[vector]
        else:
            ids = vector_ids = scores = np.zeros(0)
        return pa.table({"query_id": ids.astype("i8"), "vec_id": vector_ids.astype("i8"),
                         "score": scores.astype("i8")})

    queries = spread(clean.where(is_query), "q", query_blocks, "b", blocks)
    candidates = spread(clean, "b", blocks, "q", query_blocks)
    found = queries.groupBy("b", "q").cogroup(candidates.groupBy("b", "q")).applyInArrow(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every 50th one, by integer inner product."""
    rows = read_table(spark, folder, "embeddings")
    return top_k(rows.select("vec_id", quantized(F.col("embedding")).alias("vector")),
                 F.col("vec_id") % 50 == 0)
