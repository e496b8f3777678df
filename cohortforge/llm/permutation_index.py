"""Approximate nearest neighbours by inner product with a permutation index.

A vector is represented by its nearest pivots, nearest first. Vectors that list the same pivots in similar order lie close
together. The index is cut into blocks. In each, an inverted file holds, for every pivot, the pivot's place in the lists of the
block's vectors. A query adds up how far its own list differs from theirs (Spearman's footrule), and a fixed share of the
block with the smallest distances is ranked again by the exact inner product.

Equal vectors are indexed once, with the smallest of their ids, so copies take no room in that share or among the pivots.

The share is a proportion, so recall does not fall as the table grows. Blocks of vectors meet blocks of queries in tasks of
bounded size, which pass on only each query's best few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortforge.session import shared_root

NEIGHBOURS = 20
PIVOTS = 128
LISTED = 32
RERANKED = 0.2
LEAST_RERANKED = 2_000
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, vector, dims) without null or zero vectors or ones with null or non-finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("dims"))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """Each distinct vector with its smallest ids, in order and at most ``ids`` of them: (vector, dims, vec_ids).

    Ids are first gathered in bounded groups, so that no task holds all copies of one vector.
    """
    smallest = lambda found: F.slice(F.sort_array(found), 1, ids).alias("vec_ids")
    group = F.pmod(F.xxhash64("vec_id"), F.lit(rows.count() // BLOCK_VECTORS + 1)).alias("group")
    some = rows.groupBy("vector", "dims", group).agg(smallest(F.collect_list("vec_id")))
    return some.groupBy("vector", "dims").agg(smallest(F.flatten(F.collect_list("vec_ids"))))


def pivot_places(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """For each pivot (row) and vector (column), the pivot's place in the vector's list; ``listed`` if it is not there."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]
    places = np.full((len(pivots), len(vectors)), listed, np.int16)
    places[order, np.arange(len(vectors))[:, None]] = np.arange(order.shape[1], dtype=np.int16)
    return places


def footrule(query: np.ndarray, places: np.ndarray, listed: int) -> np.ndarray:
    """Footrule distance, up to a constant, between a query's places (one per pivot) and every column of ``places``.

    With missing pivots placed at ``listed``, a pivot that the query lists at k and a vector at r adds 2 max(k, r) and a part
    that depends on k alone. Pivots that the query does not list need not be read.
    """
    total = np.zeros(places.shape[1], np.int32)
    for pivot in np.nonzero(query < listed)[0]:
        total += np.maximum(places[pivot], query[pivot])
    return total


def nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, neighbours: int, share: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and exact inner products of its best vectors in this block, without the query itself."""
    places, own = pivot_places(vectors, pivots, LISTED), pivot_places(queries, pivots, LISTED)
    keep, out = max(int(np.ceil(share * len(ids))), LEAST_RERANKED, neighbours + 1), []
    for k, query in enumerate(queries):
        found = np.arange(len(ids))
        if keep < len(ids):
            found = np.argpartition(footrule(own[:, k], places, LISTED), keep)[:keep]
        found = found[ids[found] != query_ids[k]]
        # Row by row, so that equal vectors get equal scores.
        score = np.einsum("ij,j->i", vectors[found], query)
        best = np.lexsort((ids[found], -score))[:neighbours]
        out.append((ids[found][best], score[best]))
    return out


def with_copies(query_id: int, copies: list[np.ndarray], places: np.ndarray, scores: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best rows, without the query itself, from the places of distinct vectors in ``copies``."""
    ids, scores = np.concatenate([copies[p] for p in places]), np.repeat(scores, [len(copies[p]) for p in places])
    ids, scores = ids[ids != query_id], scores[ids != query_id]
    best = np.lexsort((ids, -scores))[:neighbours]
    return ids[best], scores[best]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, share: float = RERANKED) -> DataFrame:
    """The nearest vectors found for each query: (query_id, rank, vec_id, score).

    ``rows`` and ``queries`` have columns vec_id (unique) and embedding. The score is the inner product in double precision, ranks
    start at 1, and equal scores go by the smaller vec_id. A query is never its own neighbour. Vectors that are null, zero or
    hold a null or non-finite component take no part, and only vectors of equal length are compared. Other columns are not read.
    ``share`` is the part of each block ranked exactly, at least ``LEAST_RERANKED`` rows of it; 1 makes the search exact.
    """
    rows, queries = usable_vectors(rows), usable_vectors(queries).withColumnRenamed("vec_id", "query_id")
    shared_root(rows.sparkSession)
    # One id more than asked for, as a query may be among them.
    rows = distinct_vectors(rows, neighbours + 1).withColumn("vec_id", F.col("vec_ids")[0]).checkpoint()
    # The pivots are a bounded sample, the first in hash order.
    pivots = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()]
    blocks, query_blocks = rows.count() // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1

    def search(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        dims = key[0].as_py()
        matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
        own = np.array([p for p in pivots if len(p) == dims]).reshape(-1, dims)
        asked_ids = asked.column("query_id").to_numpy()
        exact = share if len(own) else 1.0
        held = held.sort_by("vec_id")  # so that places in the table break ties as ids do
        copies = [np.array(ids) for ids in held.column("vec_ids").to_pylist()]
        nobody = np.full(len(asked), -1)
        best = nearest(nobody, matrix(asked), np.arange(len(held)), matrix(held), own, neighbours + 1, exact)
        found = [with_copies(query, copies, *places, neighbours) for query, places in zip(asked_ids, best)]
        return pa.table(
            {
                "query_id": np.repeat(asked_ids, [len(i) for i, _ in found]),
                "vec_id": np.concatenate([i for i, _ in found]),
                "score": np.concatenate([s for _, s in found]),
            }
        )

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("query_block", every(query_blocks))
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))
    unit = ("dims", "block", "query_block")
    found = queries.groupBy(*unit).cogroup(rows.groupBy(*unit)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth row of ``embeddings`` (vec_id divisible by 20) among all other rows."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
