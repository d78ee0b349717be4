"""Exact top-k search by inner product with MaxScore pruning.

Vectors are seen as documents whose terms are the vector's positions. Contributions are measured from
the lowest value that a position has in the block searched, so they are never negative and each query
term has a tight upper bound. Terms are ordered by that bound. The weakest ones, which together cannot
lift a vector to the current k-th score, are non-essential: only the essential postings are traversed,
and the others are probed for the vectors that can still win.

The corpus and the queries are both cut into blocks of bounded size; every pair of blocks is searched on
its own and the blocks' winners are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

CORPUS_BLOCK = 8192
QUERY_BLOCK = 1024
QUANTUM = 256
QUERY_STEP = 50


class Postings:
    """One block of integer vectors, held per term."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, weights = ids[order], weights[order]
        self.low, self.high = weights.min(axis=0), weights.max(axis=0)
        self.above = np.ascontiguousarray((weights - self.low).T)
        self.below = np.ascontiguousarray((self.high - weights).T)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own; ties go to smaller ids."""
        size = np.abs(query)
        bound = size * (self.high - self.low)
        base = int(np.minimum(query * self.low, query * self.high).sum())
        terms = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)
        alive = np.flatnonzero(self.ids != query_id)
        score = np.zeros(len(alive), dtype=np.int64)
        threshold = -1
        for i, term in enumerate(terms):
            gains = self.above[term] if query[term] > 0 else self.below[term]
            score += size[term] * gains[alive]
            # A sum so far is a lower bound of the final score, so the k-th best sum is a safe threshold.
            if len(alive) > k and (i % 8 == 7 or rest[i + 1] < threshold):
                threshold = max(threshold, int(np.partition(score, len(score) - k)[len(score) - k]))
                winning = score + rest[i + 1] >= threshold
                alive, score = alive[winning], score[winning]
        best = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive][best], score[best] + base


def top_k(corpus: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query (all, if there are fewer).

    Both inputs hold ``vec_id`` (bigint) and ``weights`` (array<bigint>, no nulls, one length). A vector with the
    query's id is the query itself and is left out; ties go to the smaller id. Repeated rows count once and
    rows without an id or weights are ignored. Returns query_id, rank (from 1), vec_id, score.
    """
    corpus, queries = (df.select("vec_id", "weights").where("vec_id IS NOT NULL AND size(weights) > 0").distinct()
                       for df in (corpus, queries))
    down = max(1, math.ceil(corpus.count() / CORPUS_BLOCK))
    across = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    left = dealt(queries, "across", across, "down", down)
    right = dealt(corpus, "down", down, "across", across)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            block = Postings(held["vec_id"].to_numpy(), np.stack(held["weights"].to_list()).astype(np.int64))
            for query_id, query in zip(asked["vec_id"], asked["weights"]):
                ids, scores = block.top(query_id, np.asarray(query, dtype=np.int64), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    shards = left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (shards.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantize(vectors: DataFrame) -> DataFrame:
    """Each vector's components as whole 256ths; vectors with a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * QUANTUM).cast("bigint")).alias("weights"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by integer inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), 5)
