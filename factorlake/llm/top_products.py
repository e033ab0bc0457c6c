"""Exact search for the largest inner products.

Vectors are searched in blocks from the longest to the shortest, because a short vector
cannot have a large product.  Both sides are rotated onto the singular vectors of the
data, which gathers most of a product in its first terms.  The sum of the first terms and
the lengths of the two remainders bound a product from above (Cauchy-Schwarz).  Terms are
added in a few steps; what cannot reach the query's current ``k``-th best product drops out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns, saved
from factorlake.llm.vectors import matrix, product_sums, whole_vectors

K = 20
SCALE = 64
#: Components of the vectors, and of the queries, that meet in one task.
BLOCK_VALUES = 1 << 20
#: Shares of the rotated components after which products are bounded.
STEPS = (0.3, 0.6, 1)
#: Pairs of query and vector that are bounded at a time.
PAIRS = 1 << 20
#: Lengths by which queries decide how many blocks to visit.
LEVELS = 64

FOUND = "asked_row long, query_id long, vec_id long, score long"


def best_products(rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray,
                  floors: np.ndarray, basis: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query position, vec_id, score)`` of the ``k`` largest products of each query that reach its floor.

    ``rows`` and ``asked`` number the rows of both sides; a query does not meet itself.
    Ties go to the smaller of ``ids``.
    """
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    order = np.argsort(-squares, kind="stable")
    rows, ids, vectors, lengths = rows[order], ids[order], vectors[order], np.sqrt(squares[order])
    turned, turned_queries = vectors @ basis, queries @ basis
    query_lengths = np.sqrt((turned_queries**2).sum(axis=1))
    ends = [math.ceil(share * basis.shape[1]) for share in STEPS]
    terms = [slice(*pair) for pair in zip([0, *ends], ends)]
    rest, query_rest = ([np.sqrt((x[:, end:] ** 2).sum(axis=1)) for end in ends] for x in (turned, turned_queries))
    least = floors.astype(float)  # products below this are of no use
    query, at, score = (np.empty(0, np.int64) for _ in range(3))
    # Without products yet every vector counts, so few are looked at first.
    start, step = 0, 2 * k
    while start < len(vectors):
        part = slice(start, start + step)
        # scores are whole numbers, so half of one is room for rounding
        slack = 0.5 + 1e-12 * query_lengths * lengths[start]
        q, v = np.flatnonzero(query_lengths * lengths[start] + slack >= least), np.arange(len(vectors))[part]
        if not len(q):
            break
        sums = np.zeros((len(q), len(v)))
        for own, left, query_left in zip(terms, rest, query_rest):
            sums += turned_queries[q, own] @ turned[v, own].T
            hit = sums + np.outer(query_left[q], left[v]) >= (least - slack)[q, None]
            some_q, some_v = hit.any(axis=1), hit.any(axis=0)
            if not (some_q.all() and some_v.all()):
                q, v, sums, hit = q[some_q], v[some_v], sums[some_q][:, some_v], hit[some_q][:, some_v]
        i, j = np.nonzero(hit)
        q, v = q[i], v[j]
        other = asked[q] != rows[v]
        q, v = q[other], v[other]
        products = np.einsum("ij,ij->i", queries[q], vectors[v])
        good = products >= least[q]
        query, at, score = np.r_[query, q[good]], np.r_[at, v[good]], np.r_[score, products[good]]
        order = np.lexsort((ids[at], -score, query))
        query, at, score = query[order], at[order], score[order]
        first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]][: len(query)])
        rank = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
        full = rank == k - 1
        least[query[full]] = score[full]
        query, at, score = query[rank < k], at[rank < k], score[rank < k]
        start, step = start + step, min(2 * step, max(1, PAIRS // len(queries)))
    return query, ids[at], score


def largest_products(vectors: DataFrame, is_query, k: int = K, block_values: int = BLOCK_VALUES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``v``, an array of whole numbers; ``is_query`` is a
    condition on ``vec_id``.  The result is exact as long as products fit a long; ties go
    to the smaller ``vec_id``.  Shorter vectors count as if they ended in zeros.  A
    repeated row is a row of its own: it is found by the others, and has its own result
    if it is a query.  An empty table gives an empty result.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    sized = vectors.select("vec_id", "v", length.alias("length"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    n, n_asked, width = sized.agg(F.count("*"), F.count_if("asked"), F.max(F.size("v"))).first()
    blocks, groups = (-(-max(1, rows * (width or 1)) // block_values) for rows in (n, n_asked))
    placed = sized.repartitionByRange(blocks, F.desc("length"), "vec_id").select(
        F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("row"), "*"
    )
    placed = saved(placed, "vectors-by-length")
    _, _, products = product_sums(placed, width or 0, [0] * (width or 0))
    basis = np.linalg.eigh(products.astype(float))[1][:, ::-1]  # right singular vectors, the strongest first

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        own, queries = matrix(found["v"], len(basis)), matrix(asked["query"], len(basis))
        query, vec_id, score = best_products(
            found["row"].to_numpy(), found["vec_id"].to_numpy(), own, asked["asked_row"].to_numpy(), queries,
            asked["floor"].to_numpy(), basis, k,
        )
        return asked.iloc[query][["asked_row", "query_id"]].assign(vec_id=vec_id, score=score)

    def searched(data: DataFrame, queries: DataFrame) -> DataFrame:
        """Every block of ``data`` against the queries that visit it, one group of queries at a time."""
        data = data.select("block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "row", "vec_id", "v")
        keys = ["block", "group"]
        return data.groupBy(keys).cogroup(queries.groupBy(keys)).applyInPandas(search, FOUND)

    group = F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group")
    named = {"row": "asked_row", "vec_id": "query_id", "v": "query", "length": "size"}
    queries = placed.where("asked").select(group, *[F.col(c).alias(name) for c, name in named.items()])
    longest = saved(
        searched(placed.where("block = 0"), queries.select("*", F.lit(0).alias("block"), F.lit(-math.inf).alias("floor"))), "products"
    )
    # What a query found among the longest vectors tells how long another vector must be to matter.
    floors = longest.groupBy("asked_row").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))
    last = placed.agg(F.max("block")).first()[0] or 0
    step = last // LEVELS + 1
    levels = placed.where(F.col("block") % step == 0).groupBy("block").agg(F.max("length")).orderBy("block").collect()
    reached = F.size(F.filter(F.array(*[F.lit(r[1]) for r in levels]), lambda x: x * F.col("size") * (1 + 1e-9) >= F.col("floor") - 1))
    visits = F.least(reached * step - 1, F.lit(last))
    others = (
        queries.join(floors, "asked_row", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
        .withColumn("visits", visits)
        .where("visits > 0")
        .select("group", "asked_row", "query_id", "query", "floor", F.explode(F.sequence(F.lit(1), F.col("visits"))).alias("block"))
    )
    found = longest.unionAll(searched(placed.where("block > 0"), others)) if last else longest
    order = Window.partitionBy("asked_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest products of every embedding whose ``vec_id`` is divisible by 20, in 64ths rounded down."""
    embeddings = read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return largest_products(whole_vectors(embeddings, SCALE, "vec_id"), F.col("vec_id") % 20 == 0)
