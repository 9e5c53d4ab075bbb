"""Helpers for vector columns and for keeping the best matches of each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have components, all of them present and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(F.col(vector), lambda x: finite(x.cast("double"))), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_of(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int,
            least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products of each query row, ties to the smaller id, as
    (query row, vector row, score). A query's own id is left out, and so are scores
    below ``least``. Scores near the k-th are summed again one by one, so
    equal vectors get equal scores."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    slack = 1e-9 * (1 + np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0))
    floor = np.full(len(queries), -np.inf) if least is None else least
    if len(ids) > k:
        floor = np.maximum(floor, np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k])
    row, col = np.nonzero((rough >= (floor - slack)[:, None]) & (rough > -np.inf))
    score = np.concatenate([np.zeros(0), *((queries[row[i:i + 50_000]] * vectors[col[i:i + 50_000]]).sum(axis=1) for i in range(0, len(row), 50_000))])
    order = np.lexsort((ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    first = np.searchsorted(row, row, "left")
    keep = np.arange(len(row)) - first < k
    return row[keep], col[keep], score[keep]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each ``query_id``; the same pair may have been found repeatedly."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
