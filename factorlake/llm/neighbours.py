"""Nearest neighbours by inner product with collision-counting hashing.

A hash function projects vectors onto one random direction; a block of vectors
keeps the projections of each function in a sorted array.  A query opens a window
around its own projection in every array and counts in how many windows each
vector lies.  Vectors over a threshold are compared exactly.  While they are too
few, all windows grow, which takes the place of building indexes for larger radii.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns

K = 20
#: Sorted arrays per block, and the share of them in which a vector must collide with the query.
PROJECTIONS, THRESHOLD = 48, 0.85
#: First half-width of the windows in standard deviations of the projections, and its growth.
WIDTH, GROWTH = 1.3, 1.12
#: Vectors to compare exactly before a query is done: this many, and this share of the block.
VERIFIED, VERIFIED_SHARE = 200, 0.2
#: Vectors, and queries, that meet in one task.
BLOCK = 16384


class Projections:
    """An index of one block of vectors.

    Largest inner product becomes smallest distance with one more coordinate
    that gives all vectors the length of the longest (and queries a zero there).
    """

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        lifted = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        self.directions = np.random.default_rng(seed).standard_normal((lifted.shape[1], PROJECTIONS))
        hashes = lifted @ self.directions
        self.longest, self.spread = np.sqrt(squares.max()), hashes.std(axis=0) + 1e-12
        self.order = np.argsort(hashes, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(hashes, self.order.T, axis=0).T.copy()

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Positions of at least ``wanted`` vectors (all, if fewer) that collide often with ``query``."""
        # only the query's direction matters for the order of inner products
        at = (query * (self.longest / np.sqrt((query**2).sum()))) @ self.directions[:-1]
        counts, width = np.zeros(len(self.vectors), np.int64), WIDTH
        middle = [int(np.searchsorted(s, x)) for s, x in zip(self.sorted, at)]
        low, high = middle, middle
        while True:
            wider_low = [int(np.searchsorted(s, x)) for s, x in zip(self.sorted, at - width * self.spread)]
            wider_high = [int(np.searchsorted(s, x, "right")) for s, x in zip(self.sorted, at + width * self.spread)]
            new = [o[a:b] for o, a, b in zip(self.order, wider_low, low)] + [o[a:b] for o, a, b in zip(self.order, high, wider_high)]
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            found = np.flatnonzero(counts >= THRESHOLD * PROJECTIONS)
            if len(found) >= min(wanted, len(counts)):
                return found
            low, high, width = wider_low, wider_high, width * GROWTH


def _searchable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: not null or zero, and every component a finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims")
    )


def nearest(vectors: DataFrame, is_query, k: int = K, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them.  A query is not its own neighbour; ties go to the smaller ``vec_id``.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, and only vectors of equal length are compared.  Repeated rows appear as
    often as they occur; an empty table gives an empty result.
    """
    rows = _searchable(vectors)
    queries = rows.where(is_query)
    counts = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = (-(-max(1, n) // block) for n in counts)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    data = rows.withColumn("b", own(blocks, 1)).withColumn("q", every(query_blocks))
    asked = queries.withColumn("q", own(query_blocks, 2)).withColumn("b", every(blocks))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        queries, near, scores = [], [], []
        if len(found) and len(asked):
            ids, index = found["vec_id"].to_numpy(), Projections(np.stack(found["embedding"].to_numpy()))
            wanted = k + 1 + VERIFIED + int(VERIFIED_SHARE * len(ids))
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                at = index.candidates(query, wanted)
                at = at[ids[at] != query_id]
                products = np.einsum("ij,j->i", index.vectors[at], query)
                best = np.lexsort((ids[at], -products))[:k]
                queries += [query_id] * len(best)
                near += ids[at[best]].tolist()
                scores += products[best].tolist()
        return pd.DataFrame({"query_id": queries, "vec_id": near, "score": scores})

    keys = ["dims", "b", "q"]
    found = data.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose ``vec_id`` is divisible by 20."""
    return nearest(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
