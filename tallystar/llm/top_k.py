"""Exact top-k inner-product search by distributed histogram selection."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.storage import materialise
from tallystar.llm.vectors import matrix, usable_vectors

BINS = 256
CHUNK = 2048


def exact_type(queries: np.ndarray, largest: float) -> type:
    """Doubles multiply faster and are exact while sums stay below 2^53."""
    return np.float64 if queries.shape[1] * largest * largest < 2 ** 53 else np.int64


def kth_scores(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, largest: float) -> np.ndarray:
    """For each query its k-th best score, or its lowest if it has fewer candidates.

    Each round scores everything, counts the scores of every query in ``BINS``
    equal ranges between its bounds, and narrows the bounds to the range that
    holds the k-th. It ends when all ranges are one score wide.
    """
    spark, n = candidates.sparkSession, len(ids)
    kind = exact_type(queries, largest)
    reach = np.abs(queries).sum(axis=1) * int(largest) + 1
    low, high = -reach.astype(np.int64), reach.astype(np.int64)  # the k-th score lies in [low, high)
    above = np.zeros(n, np.int64)  # scores of at least ``high``
    while (high - low > 1).any():
        width = -((low - high) // BINS)
        shared = spark.sparkContext.broadcast((ids, queries.astype(kind), low, high, width))

        def count(batches):
            own, block, start, stop, step = shared.value
            counts = np.zeros(n * BINS, np.int64)
            row = np.arange(n)[:, None] * BINS
            for whole in batches:
                for at in range(0, len(whole), CHUNK):
                    batch = whole.slice(at, CHUNK)
                    scores = (block @ matrix(batch["vector"]).astype(kind).T).astype(np.int64)
                    bins = (scores - start[:, None]) // step[:, None]
                    use = (bins >= 0) & (scores < stop[:, None]) & (own[:, None] != batch["id"].to_numpy()[None, :])
                    counts += np.bincount((bins + row)[use], minlength=n * BINS)
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bin", "n"])

        found = candidates.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(n * BINS, np.int64)
        counts[found["bin"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
        # from the highest range down, the first at which k scores are reached
        reached = above[:, None] + np.cumsum(counts.reshape(n, BINS)[:, ::-1], axis=1)
        place = np.where(reached[:, -1] >= k, (reached >= k).argmax(axis=1), BINS - 1)
        above = np.where(place > 0, reached[np.arange(n), np.maximum(place - 1, 0)], above)
        low = low + (BINS - 1 - place) * width
        high = np.minimum(high, low + width)
        shared.unpersist()
    return low


def best_rows(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, largest: float) -> DataFrame:
    """``(query_id, vec_id, score)`` of all candidates above each query's k-th score, and of the first that equal it."""
    kind = exact_type(queries, largest)
    shared = candidates.sparkSession.sparkContext.broadcast(
        (ids, queries.astype(kind), kth_scores(candidates, ids, queries, k, largest)))

    def pick(batches):
        own, block, least = shared.value
        tied = np.zeros((0, 2), np.int64)  # (query, id) of scores that equal the k-th: each task keeps the k smallest ids
        for whole in batches:
            for at in range(0, len(whole), CHUNK):
                batch = whole.slice(at, CHUNK)
                vec_ids = batch["id"].to_numpy()
                scores = (block @ matrix(batch["vector"]).astype(kind).T).astype(np.int64)
                scores[own[:, None] == vec_ids[None, :]] = np.iinfo(np.int64).min
                q, v = np.nonzero(scores > least[:, None])
                yield rows(own[q], vec_ids[v], scores[q, v])
                q, v = np.nonzero(scores == least[:, None])
                tied = np.concatenate([tied, np.stack([q, vec_ids[v]], axis=1)])
                tied = tied[np.lexsort((tied[:, 1], tied[:, 0]))]
                rank = np.arange(len(tied)) - np.searchsorted(tied[:, 0], tied[:, 0])
                tied = tied[rank < k]
        yield rows(own[tied[:, 0]], tied[:, 1], least[tied[:, 0]])

    def rows(*columns):
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

    return candidates.mapInArrow(pick, "query_id long, vec_id long, score long")


def top_k(rows: DataFrame, is_query: Callable[[Column], Column], k: int = 5, scale: int = 256, query_block: int = 4096) -> DataFrame:
    """The ``k`` best other rows by inner product for each row of ``rows(vec_id, embedding)`` whose id ``is_query``.

    Components are ``floor(scale * x)``, so scores are whole numbers and exact.
    Returns ``query_id, rank, vec_id, score``; equal scores go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates gets them all.
    Rows that repeat a ``vec_id`` are never each other's candidates. Vectors that
    are null, of another length than most, or hold null or non-finite components
    take no part. Queries are taken in blocks of about ``query_block``, the most
    that is broadcast; no block gives an empty result.
    """
    whole = usable_vectors(rows, "vec_id", "embedding").select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"), is_query(F.col("id")).alias("asks"))
    candidates = materialise(whole, "vectors")
    largest, asking = candidates.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.count_if("asks")).first()
    blocks = -(-asking // query_block)
    found = []
    for i in range(blocks):
        block = candidates.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == i)).select("id", "vector")
        block = block.dropDuplicates(["id"]).toArrow().combine_chunks()
        if len(block):
            queries = matrix(block["vector"].combine_chunks()).astype(np.int64)
            found.append(materialise(best_rows(candidates.select("id", "vector"), block["id"].to_numpy(), queries, k, largest), "best"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    schema = "query_id long, vec_id long, score long"
    every = reduce(DataFrame.union, found) if found else rows.sparkSession.createDataFrame([], schema)
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all embeddings for each one whose id is divisible by 50."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), lambda vec_id: vec_id % 50 == 0)
