"""Whitening of embeddings: uncorrelated components of variance one.

The covariance matrix comes from exact sums of centred vectors.  A Cholesky
factorisation with pivoting writes it as ``L @ L.T``; rotating pairs of columns of ``L``
until all are orthogonal gives the eigenvalues, as squared lengths of the columns, and
the components, as their directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.storage import read_columns, saved
from factorlake.llm.vectors import matrix, product_sums, whole_vectors

COMPONENTS = 4
SCALE = 256
#: Passes over all pairs of columns; they become orthogonal in far fewer.
SWEEPS = 60


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """Columns ``L`` with ``L @ L.T == covariance``, as many as its rank.

    Each step eliminates the row with the largest variance left.  ``L`` is triangular
    once its rows are put in the order of elimination.
    """
    left, columns = covariance.copy(), []
    least = len(left) * np.finfo(float).eps * left.diagonal().max(initial=0)
    for _ in left:
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        columns.append(left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(columns[-1], columns[-1])
        left[pivot] = left[:, pivot] = 0
    return np.array(columns).reshape(len(columns), len(left)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until every two are orthogonal (one-sided Jacobi)."""
    columns = factor.T.copy()  # one column of the factor in each row
    n = len(columns)
    players = np.arange(n + n % 2)
    for _ in range(SWEEPS):
        turned = False
        for _ in players[1:]:  # as in a tournament, everyone meets everyone in rounds of disjoint pairs
            p, q = players[: len(players) // 2], players[: len(players) // 2 - 1 : -1]
            players = np.r_[players[0], players[-1], players[1:-1]]
            p, q = p[(p < n) & (q < n)], q[(p < n) & (q < n)]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            skew = np.abs(ab) > len(factor) * np.finfo(float).eps * np.sqrt(aa * bb)
            if not skew.any():
                continue
            turned = True
            p, q, a, b, aa, bb, ab = (x[skew] for x in (p, q, a, b, aa, bb, ab))
            slope = (bb - aa) / (2 * ab)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[p] = cosine[:, None] * a - sine[:, None] * b
            columns[q] = sine[:, None] * a + cosine[:, None] * b
        if not turned:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest to the smallest, and unit eigenvectors as columns; zeros beyond the rank."""
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    values, vectors = np.zeros(len(covariance)), np.zeros(covariance.shape)
    lengths = np.sqrt((rotated**2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    values[: len(order)] = lengths[order] ** 2
    vectors[:, : len(order)] = rotated[:, order] / lengths[order]
    return values, vectors


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened values of ``vectors(vec_id, v)``, whose components are whole numbers.

    One row per vector and component, numbered from the one with the largest variance:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.  Means and
    covariance are those of the ``n`` different vectors.  ``deviation`` is the squared
    distance from their mean times ``n`` squared, or null beyond the range of a long.
    ``explained`` is the component's share of the variance.  ``identity_error`` is how
    far the covariance of the whitened vectors is from the identity matrix.

    Shorter vectors count as if they ended in zeros.  Components without variance have
    null ``whitened`` values, and take no part in ``identity_error``.  Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    distinct = saved(vectors.select("v").distinct(), "distinct-vectors")
    width = distinct.agg(F.max(F.size("v"))).first()[0] or 0
    entries = [F.sum(F.get("v", F.lit(i)).cast("decimal(19,0)")) for i in range(width)]
    n, *sums = (int(x or 0) for x in distinct.agg(F.count("*"), *entries).first())
    middle = [round(s / n) for s in sums]
    # The whole numbers nearest to the means are taken away before multiplying; what is left of the means, after.
    _, rest, products = product_sums(distinct, width, middle)
    covariance = np.array([[(n * products[i, j] - rest[i] * rest[j]) / n**2 for j in range(width)] for i in range(width)], float)
    values, directions = principal_components(covariance.reshape(width, width))
    used = min(components, width)
    present = int((values[:used] > 0).sum())
    scaled = directions[:, :present] / np.sqrt(values[:present])
    means_left = np.array([r / n for r in rest])

    def transformed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centred = matrix(batch["v"], width) - np.array(middle, np.int64)
            white = (centred - means_left) @ scaled
            far = float(n) * (np.abs(centred).max(initial=0) + 1)
            whole = np.int64 if width * far**2 < 2**62 else object
            apart = ((centred.astype(whole) * n - np.array(rest, whole)) ** 2).sum(axis=1)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"],
                "deviation": pd.array([x if x < 2**63 else None for x in apart.tolist()], "Int64"),
                "w": [[*row, *[None] * (used - present)] for row in white.tolist()],
            })

    schema = "vec_id long, deviation long, w array<double>"
    pairs = [(i, j) for i in range(present) for j in range(i, present)]
    fitted = distinct.select(F.lit(0).cast("long").alias("vec_id"), "v").mapInPandas(transformed, schema)
    covariances = fitted.agg(F.count("*"), *[F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs)), default=None)
    trace = covariance.trace() if width else 0
    shares = F.array(*[F.lit(float(v / trace) if trace else None).cast("double") for v in values[:used]])
    white = vectors.select("vec_id", "v").mapInPandas(transformed, schema)
    return white.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four largest components of all ``embeddings``."""
    return whiten(saved(whole_vectors(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding"), SCALE, "vec_id"), "vectors"))
