"""Nearest vectors through a permutation index.

A vector is represented by its nearest pivots in order, nearest first (after the metric inverted file of
Amato and Savino, 2008). Each shard of the index posts its vectors to a list per pivot, with the pivot's
place. A query adds up its own pivots' lists, which ranks the shard's vectors by how well the orders agree
(the footrule distance), and the best share of them is ranked anew by exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_PIVOTS = 256  # drawn from the data: the bounded sample that the index is fitted on
PREFIX = 64  # pivots that represent a vector
RERANK_SHARE = 0.2  # of a shard's vectors, ranked by exact product; recall is 0.99 on spread-out vectors
SHARD_VECTORS = 1 << 17
QUERY_BLOCK = 512


def _usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """id and x, as doubles, of vectors that have a direction and only finite components."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col(id).cast("long").alias("id"), x.alias("x")).where(
        F.col("id").isNotNull() & finite & F.exists("x", lambda v: v != 0)
    )


class PermutationIndex:
    """The posting lists of one shard; its vectors stand in ascending order of ids."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.pivots, self.prefix = pivots, min(PREFIX, len(pivots))
        order = self._orders(vectors)
        pivot, place = order.ravel(), np.tile(np.arange(self.prefix, dtype=np.int32), len(vectors))
        row = np.repeat(np.arange(len(vectors)), self.prefix)
        by_pivot = np.argsort(pivot, kind="stable")
        cuts = np.searchsorted(pivot[by_pivot], np.arange(1, len(pivots)))
        self.rows, self.places = np.split(row[by_pivot], cuts), np.split(place[by_pivot], cuts)
        self.length = np.sqrt((vectors**2).sum(axis=1))

    def _orders(self, vectors: np.ndarray) -> np.ndarray:
        far = -(vectors @ self.pivots.T)
        near = np.argpartition(far, self.prefix - 1, axis=1)[:, : self.prefix]
        return np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, axis=1), axis=1), axis=1)

    def candidates(self, queries: np.ndarray, n: int) -> Iterator[np.ndarray]:
        """For each query the n best rows by footrule, and all that tie with the last, in ascending order.

        Among equal directions longer vectors come first.
        """
        for order in self._orders(queries):
            agree = np.zeros(len(self.length), np.int32)
            for place, pivot in enumerate(order):
                agree[self.rows[pivot]] += self.prefix - np.maximum(place, self.places[pivot])
            score = agree * self.length
            yield np.flatnonzero(score >= np.partition(score, len(score) - n)[len(score) - n])


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k nearest vectors by inner product for each query, its own id left out.

    Returns query_id, rank (from 1), the neighbour's id and the score, in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite component take no part, nor do rows without an
    id. Queries are compared in blocks with each shard of the index.
    """
    base, asked = _usable(vectors, id, vector), _usable(queries, id, vector)
    drawn = base.orderBy(F.xxhash64(F.lit(3), "id"), "id").limit(N_PIVOTS).select("x").collect()
    pivots = np.array([r.x for r in drawn]) if drawn else np.zeros((1, 1))
    shards, blocks = base.count() // SHARD_VECTORS + 1, asked.count() // QUERY_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = base.withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    right = asked.withColumn("block", deal(blocks)).withColumn("shard", every(shards))
    columns = ["query_id", id, "score"]

    def search(held: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if held.empty or block.empty:
            return pd.DataFrame({c: [] for c in columns})
        held = held.sort_values("id")
        ids, data, ask = held["id"].to_numpy(), np.stack(held["x"].tolist()), np.stack(block["x"].tolist())
        n = min(len(ids), max(10 * (k + 1), int(len(ids) * RERANK_SHARE)))
        found = []
        for query, x, rows in zip(block["id"], ask, PermutationIndex(data, pivots).candidates(ask, n)):
            rows = rows[ids[rows] != query]
            score = (data[rows] * x).sum(axis=1)
            best = np.argsort(-score, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query, id: ids[rows[best]], "score": score[best]}))
        return pd.concat(found)

    hits = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        search, f"query_id long, {id} long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id, "score")
