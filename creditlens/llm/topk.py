"""Exact top-k search by inner product without random access.

The dimensions are split among a few sources.  For a query each source ranks a
block of vectors by its own part of the score, and the lists are read from the top.
A vector's upper bound takes a list's next entry for what is unread, its lower bound
the list's last one.  Reading stops when no unseen vector can reach the k-th best
lower bound; then only the vectors that still can have their scores completed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.storage import saved

SCALE = 256
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
SOURCES = 2
FIRST_READ = 256
QUERIES_AT_ONCE = 64


def whole_vector(vector: Column, dimensions: int) -> Column:
    """The vector as whole numbers, floor(256 * x), with zeros up to ``dimensions``."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size(vector)))


def usable(vector: Column) -> Column:
    """Neither null nor holding a component that is null or not finite."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def may_qualify(lists: list[np.ndarray], k: int) -> np.ndarray:
    """Rows that can be among the k best by the sum of their entries in all lists."""
    n, read = len(lists[0]), FIRST_READ
    while read < n and k < n:
        seen = [np.argpartition(v, n - read)[n - read:] for v in lists]
        following = [v[rows].min() for v, rows in zip(lists, seen)]
        rows = np.unique(np.concatenate(seen))
        upper, lower = np.zeros(len(rows)), np.zeros(len(rows))
        for v, own, limit in zip(lists, seen, following):
            known = np.isin(rows, own, assume_unique=True)
            upper += np.where(known, v[rows], limit)
            lower += np.where(known, v[rows], v.min())
        least = np.partition(lower, len(rows) - k)[len(rows) - k] if len(rows) >= k else -np.inf
        if sum(following) < least:
            return rows[upper >= least]
        read *= 4
    return np.arange(n)


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> np.ndarray:
    """``(query id, vector id, score)`` columns of each query's k best; ties to earlier rows."""
    out = [np.zeros((3, 0), dtype=np.int64)]
    parts = [p for p in np.array_split(np.arange(vectors.shape[1]), SOURCES) if len(p)]
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        group = queries[start:start + QUERIES_AT_ONCE]
        # Whole numbers of this size are exact as doubles.
        ranked = [group[:, p].astype(float) @ vectors[:, p].T.astype(float) for p in parts]
        for i, query_id in enumerate(query_ids[start:start + QUERIES_AT_ONCE]):
            wanted = k + np.count_nonzero(ids == query_id)
            rows = may_qualify([r[i] for r in ranked], wanted) if parts else np.arange(len(ids))
            rows = rows[ids[rows] != query_id]
            scores = vectors[rows] @ group[i]
            order = np.lexsort((rows, -scores))[:k]
            out.append(np.stack([np.full(len(order), query_id), ids[rows[order]], scores[order]]))
    return np.concatenate(out, axis=1)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table, by rising id."""
    ids = table.column("vec_id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each vector that ``is_query`` selects the ``k`` others with the highest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller vec_id, and a small table gives
    fewer ranks.  Vectors that are null or hold null or non-finite components take no
    part.  Missing components of shorter vectors count as zero, repeated rows as one.
    """
    valid = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows, queries, dimensions = valid.agg(
        F.count("*"), F.count_if(is_query), F.max(F.size("embedding"))).first()
    blocks, query_blocks = max(1, -(-rows // BLOCK_VECTORS)), max(1, -(-queries // BLOCK_QUERIES))
    kept = saved(valid.select(F.col("vec_id").cast("long").alias("vec_id"),
                              whole_vector(F.col("embedding"), dimensions or 0).alias("vector"),
                              is_query.alias("is_query")).distinct())
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    # Every block of candidates meets every block of queries once.
    candidates = (kept.select("vec_id", "vector", block(blocks).alias("block"))
                  .withColumn("query_block", numbers(query_blocks)))
    asked = (kept.where("is_query").select("vec_id", "vector", block(query_blocks).alias("query_block"))
             .withColumn("block", numbers(blocks)))
    schema = pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")])

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(candidates) or not len(asked):
            return schema.empty_table()
        found = best_in_block(*_matrix(candidates), *_matrix(asked), k)
        return pa.Table.from_arrays([pa.array(c) for c in found], schema=schema)

    keys = ["block", "query_block"]
    found = (candidates.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
