"""Approximate nearest neighbours with an index of pivot permutations.

Every vector is represented by its nearest pivots in order of distance.  Close
vectors see the pivots in a similar order.  For each block of vectors, inverted
files list per pivot which vectors hold it and at which rank; a query adds up the
lists of its own pivots, which ranks the block by Spearman's footrule distance
between the orders.  The best of each block are measured exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gnssflow.llm.common import read_table, stored

PIVOTS = 256
PREFIX = 64
BLOCK_ROWS = 8192
#: Share of a block that is measured exactly after ranking, and the fewest vectors of it.
RERANKED, LEAST_RERANKED = 0.08, 256


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    distance = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :PREFIX]


def rank_by_footrule(orders: np.ndarray, query_orders: np.ndarray, pivots: int,
                     keep: int) -> np.ndarray:
    """For each query order, the ``keep`` rows whose order has the smallest footrule distance.

    A pivot outside an order counts as standing right after its end.  The distance
    is then a constant minus twice the sum, over shared pivots, of how far the later of
    the two ranks is from the end; only the lists of the query's pivots are read.
    """
    n, prefix = orders.shape
    if keep >= n:
        return np.tile(np.arange(n), (len(query_orders), 1))
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    rows, ranks = by_pivot // prefix, by_pivot % prefix
    ends = np.cumsum(np.bincount(orders.ravel(), minlength=pivots))
    best = np.empty((len(query_orders), keep), dtype=np.int64)
    for i, order in enumerate(query_orders):
        shared = np.zeros(n, dtype=np.int32)
        for rank, pivot in enumerate(order):
            at = slice(ends[pivot - 1] if pivot else 0, ends[pivot])
            shared[rows[at]] += (prefix - np.maximum(ranks[at], rank)).astype(np.int32)
        best[i] = np.argpartition(-shared, keep - 1)[:keep]
    return best


def nearest(vectors: DataFrame, queries: Column, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest vectors found for each query among ``vectors`` (vec_id, embedding).

    ``queries`` is a condition that selects the query rows.  Returns query_id, rank
    from 1, vec_id and score, the Euclidean distance in double precision; ties go
    to the smaller vec_id, and a query's own row is no candidate.  Null, zero and
    non-finite vectors, and those of another length than the most common one, take no part.
    Of equal vectors only the first ``k + 1`` ids can be results, so no more are indexed.
    """
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("asked")) \
        .where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    sizes = found.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), "size").limit(1).collect()
    size, n = (sizes[0]["size"], sizes[0]["n"]) if sizes else (0, 0)
    found = stored(found.where(F.size("vector") == size), "vectors")
    chosen = found.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    pivots = np.array([r.vector for r in chosen]).reshape(len(chosen), size)
    same = Window.partitionBy("vector").orderBy("vec_id")
    blocks, query_blocks = (max(1, math.ceil(x / block_rows)) for x in (n, n / 100))
    index = found.select("vec_id", "vector").withColumn("copy", F.row_number().over(same)) \
        .where(F.col("copy") <= k + 1) \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))) \
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = found.where("asked").select("vec_id", "vector") \
        .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(block: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(block) or not len(batch):
            return pd.DataFrame(columns=columns).astype({"query_id": "int64", "vec_id": "int64",
                                                         "score": "float64"})
        ids, points = block["vec_id"].to_numpy(), np.stack(block["vector"])
        asked_ids, asked_points = batch["vec_id"].to_numpy(), np.stack(batch["vector"])
        keep = min(len(ids), max(LEAST_RERANKED, k + 1, math.ceil(RERANKED * len(ids))))
        chosen = rank_by_footrule(pivot_ranks(points, pivots), pivot_ranks(asked_points, pivots),
                                  len(pivots), keep)
        rows = []
        for query, point, candidates in zip(asked_ids, asked_points, chosen):
            candidates = candidates[ids[candidates] != query]
            score = np.sqrt(((points[candidates] - point) ** 2).sum(axis=1))
            first = np.lexsort((ids[candidates], score))[:k]
            rows.append(pd.DataFrame({"query_id": query, "vec_id": ids[candidates][first],
                                      "score": score[first]}))
        return pd.concat(rows)

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return asked.groupBy("block", "query_block").cogroup(index.groupBy("block", "query_block")) \
        .applyInPandas(lambda batch, block: search(block, batch),
                       "query_id long, vec_id long, score double") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth vector id."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
