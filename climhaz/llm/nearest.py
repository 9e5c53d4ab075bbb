"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns a unit vector by a pseudo-random rotation (three rounds of random
signs and a fast Hadamard transform) and files it under its nearest signed axis. A
query looks into the buckets of its nearest few axes in every table; all
vectors found there are compared exactly.

Inner products order vectors like angles only if all have one length. So vectors
are classed by the magnitude of their norms, and one more coordinate brings each up to the
largest norm of its class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climhaz.llm import arrays
from climhaz.llm.storage import stored, table
from climhaz.llm.vectors import best_of, matrix, ranked, usable

TABLES = 16
PROBES = 12  # buckets that a query visits in each table
BUCKET_ROWS = 4000  # vectors, and queries, of a bucket compared in one block
ALL_AXES = 1 << 30


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and Hadamard transforms; the width is a power of 2."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for flip in signs:
        x = x * flip
        half = 1
        while half < x.shape[1]:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
        x /= np.sqrt(x.shape[1])
    return x


def nearest_axes(x: np.ndarray, seed: int, count: int) -> np.ndarray:
    """Each row's nearest signed axes after rotation, the nearest first."""
    turned = rotate(x, seed)
    signed = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _buckets(classes: dict[tuple[int, int], float], tables: int, probes: int):
    """Adds to each vector the buckets in which it is filed or, for a query, looked for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                asks = batch.column("asks").to_numpy(zero_copy_only=False)
                kinds = list(zip(batch.column("size").to_pylist(), batch.column("magnitude").to_pylist()))
                found: list[list[int]] = [[] for _ in kinds]
                for size in {size for size, _ in kinds}:
                    rows = np.array([i for i, kind in enumerate(kinds) if kind[0] == size])
                    x = matrix(batch.column("vector").take(pa.array(rows)))
                    norm = np.sqrt((x * x).sum(axis=1))
                    width = 1 << int(size).bit_length()
                    unit = np.zeros((len(x), width))
                    if asks[rows[0]]:
                        unit[:, :size] = x / norm[:, None]
                        into = [[number for number, kind in enumerate(sorted(classes)) if kind[0] == size]] * len(rows)
                    else:
                        top = np.array([classes[kinds[i]] for i in rows])
                        unit[:, :size] = x / top[:, None]
                        unit[:, size] = np.sqrt(np.maximum(0, 1 - (norm / top) ** 2))
                        into = [[sorted(classes).index(kinds[i])] for i in rows]
                    for t in range(tables):
                        axes = nearest_axes(unit, t, probes if asks[rows[0]] else 1)
                        for i, own, numbers in zip(rows.tolist(), axes.tolist(), into):
                            found[i] += [((number * tables + t) << 32) + axis for number in numbers for axis in own]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("asks"), batch.column("vector"), pa.array(found, pa.list_(pa.int64()))],
                    ["vec_id", "asks", "vector", "buckets"])

    return run


def _compare(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.complete_groups(batches, "block"):
            starts = arrays.group_starts(rows["block"].to_numpy())
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                group = rows.slice(start, end - start)
                asks, ids = group["asks"].to_numpy(), group["vec_id"].to_numpy()
                if asks.all() or not asks.any():
                    continue
                x = matrix(group["vector"])
                queries, query_ids, vectors, vector_ids = x[asks], ids[asks], x[~asks], ids[~asks]
                for i in range(0, len(queries), 500):
                    row, col, score = best_of(queries[i:i + 500], vectors, query_ids[i:i + 500], vector_ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[i:i + 500][row]), pa.array(vector_ids[col]), pa.array(score)], ["query_id", "vec_id", "score"])

    return run


def _search(rows: DataFrame, classes: dict[tuple[int, int], float], k: int, tables: int, probes: int) -> DataFrame:
    """The k best candidates that each query finds in its buckets. Vectors and queries of a crowded bucket are both
    dealt to blocks, and every pair of blocks is compared in a place of its own."""
    columns = ["vec_id", "asks", "vector", "size", "magnitude"]
    schema = rows.select("vec_id", F.col("is_query").alias("asks"), "vector", F.array(F.lit(0).cast("long")).alias("buckets")).schema

    def placed(df: DataFrame, asks: bool) -> DataFrame:
        found = df.withColumn("asks", F.lit(asks)).select(columns).mapInArrow(_buckets(classes, tables, probes), schema)
        return found.select("vec_id", "asks", "vector", F.explode("buckets").alias("bucket"))

    both = placed(rows, False).unionByName(placed(rows.where("is_query"), True))
    size = lambda asks: F.ceil(F.count_if(F.col("asks") == asks) / BUCKET_ROWS)
    crowded = both.groupBy("bucket").agg(size(False).alias("blocks"), size(True).alias("query_blocks")).where("blocks > 1 OR query_blocks > 1")
    both = both.join(F.broadcast(crowded), "bucket", "left")  # at most one row per axis, table and class

    def block(count: str, own: Column) -> Column:
        """The row's own block, or all blocks of the other kind."""
        n = F.coalesce(count, F.lit(1).cast("long"))
        n = F.greatest(n, F.lit(1).cast("long"))
        return F.when(own, F.array(F.pmod(F.xxhash64("vec_id"), n))).otherwise(F.sequence(F.lit(0).cast("long"), n - 1))

    both = both.withColumn("block", F.explode(block("blocks", ~F.col("asks")))).withColumn("query_block", F.explode(block("query_blocks", F.col("asks"))))
    both = both.select("vec_id", "asks", "vector", F.xxhash64("bucket", "block", "query_block").alias("block"))
    found = both.repartition("block").sortWithinPartitions("block").mapInArrow(_compare(k), "query_id long, vec_id long, score double")
    return ranked(found, k)


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``asks`` holds, its k nearest
    others by inner product among the candidates, ties to the smaller id. A query whose buckets hold fewer than k
    others looks into all buckets of one table, which hold every vector; so it gets k rows, or all there are.

    ``vectors`` needs a unique ``vec_id`` and ``vector``. Vectors that are NULL, empty, zero or hold NULL
    or non-finite components take no part; only vectors of equal length are compared.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(asks, F.lit(False)).alias("is_query"), "vector")
    rows = rows.where(usable("vector") & F.col("vec_id").isNotNull()).withColumn("size", F.size("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = rows.withColumn("norm", norm).where((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    rows = rows.withColumn("magnitude", F.round(F.log2("norm")).cast("int"))
    largest = rows.groupBy("size", "magnitude").agg(F.max("norm").alias("norm")).collect()  # a row per length and power of 2
    classes = {(row["size"], row.magnitude): row.norm for row in largest}

    found = stored(_search(rows, classes, k, tables, probes), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = rows.where("is_query").join(full, "vec_id", "left_anti").select("vec_id")
    short = stored(short, "short-queries")
    if short.isEmpty():
        return found
    again = rows.join(short.withColumn("short", F.lit(True)), "vec_id", "left").withColumn("is_query", F.coalesce("short", F.lit(False))).drop("short")
    whole = _search(again, classes, k, 1, ALL_AXES)
    return found.join(short, found.query_id == short.vec_id, "left_anti").unionByName(whole)


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
