"""Vectors of whole numbers: selection, and sums of products without rounding."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to here every whole number is a double.
EXACT = 1 << 53


def whole_vectors(vectors: DataFrame, scale: int, *others: Column | str) -> DataFrame:
    """``others`` and ``v``, each component times ``scale`` and rounded down, for rows of ``vectors`` with an ``embedding``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite).select(*others, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    sizes = vectors.str.len().to_numpy()
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        if size:
            out[own, :size] = np.stack(vectors.to_numpy()[own])
    return out


def _products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns, as Python's unbounded integers."""
    largest = max(1, int(np.abs(rows).max(initial=0)))
    total = np.zeros((rows.shape[1],) * 2, object)
    together = EXACT // largest**2
    if not together:
        return total + rows.astype(object).T @ rows.astype(object)
    for start in range(0, len(rows), together):
        some = rows[start : start + together].astype(np.float64)
        total += (some.T @ some).astype(np.int64)
    return total


def product_sums(vectors: DataFrame, width: int, shift: list[int]) -> tuple[int, list[int], np.ndarray]:
    """How many rows ``vectors(v)`` has, their sum, and the sums of products of every two components.

    ``shift`` is taken from each vector first.  Every task adds up its own rows; only
    one number for each pair of components, whatever the number of rows, leaves Spark.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1,) * 2, object)
        for batch in batches:  # a leading 1 in every row makes the count and the sums products as well
            rows = matrix(batch["v"], width) - np.array(shift, np.int64)
            total += _products(np.column_stack([np.ones(len(rows), np.int64), rows]))
        i, j = np.triu_indices(width + 1)
        yield pd.DataFrame({"i": i, "j": j, "value": [Decimal(int(x)) for x in total[i, j]]})

    parts = vectors.select("v").mapInPandas(add_up, "i int, j int, value decimal(38,0)")
    total = np.zeros((width + 1,) * 2, object)
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["value"])
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:]
