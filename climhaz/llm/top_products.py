"""Exact top-k inner products by dual-tree search over cover trees.

A bounded sample gives the pivots of the cover tree's upper level. Every vector belongs to
its nearest pivot; large pivots are dealt out in blocks, and each block builds its own cover
tree. Queries are grouped by the same pivots. For a query group with centre a and radius r, and a
node with centre b and radius s, no inner product exceeds ab + r|b| + s|a| + rs.

First each query searches a block near it, which gives it a k-th score to beat. Then
every query group visits all blocks whose bound reaches the group's worst k-th
score, and descends both trees, pruning node pairs by the same bound.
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

PIVOT_SAMPLE = 2000  # vectors from which the pivots are chosen
PIVOTS = 32
BLOCK_ROWS = 4000  # vectors in one cover tree
LANE_QUERIES = 4000  # queries that visit a block in one task, about
LEAF = 200


def cover(x: np.ndarray, most: int) -> np.ndarray:
    """Rows chosen as centres, each the one farthest from those before, until all
    rows lie within half the first radius or ``most`` are chosen."""
    distance = ((x - x[0]) ** 2).sum(axis=1)
    chosen, goal = [0], distance.max() / 4
    while len(chosen) < most and distance.max() > goal:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
    return np.array(chosen)


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1)[None, :] - 2 * x @ centres.T, axis=1)


class Node:
    """A cover-tree node: its rows, centre and covering radius, and its children."""

    def __init__(self, x: np.ndarray, rows: np.ndarray):
        self.rows, own = rows, x[rows]
        self.centre = own[0]
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(axis=1).max()))
        self.norm = float(np.sqrt((self.centre ** 2).sum()))
        self.children: list[Node] = []
        if len(rows) > LEAF and self.radius > 0:
            centres = own[cover(own, 8)]
            part = nearest_centre(own, centres)
            parts = [rows[part == i] for i in range(len(centres)) if (part == i).any()]
            if len(parts) > 1:
                self.children = [Node(x, rows) for rows in parts]


def highest_product(a: Node, b: Node) -> float:
    """No inner product of a row of one node with a row of the other is larger."""
    return float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius


class DualTreeSearch:
    """Top-k search of all queries in a block of vectors at once."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.least, self.x, self.ids, self.k = queries, query_ids, least.copy(), x, ids, k
        self.found = [np.zeros((0, 2)) for _ in queries]

    def run(self) -> list[np.ndarray]:
        """For each query, rows (score, id) of its best vectors here."""
        self._visit(Node(self.queries, np.arange(len(self.queries))), Node(self.x, np.arange(len(self.x))))
        return self.found

    def _visit(self, a: Node, b: Node) -> None:
        if highest_product(a, b) < self.least[a.rows].min() - 1e-6:
            return
        if a.children and (len(a.rows) >= len(b.rows) or not b.children):
            for child in a.children:
                self._visit(child, b)
        elif b.children:
            for child in sorted(b.children, key=lambda child: -highest_product(a, child)):
                self._visit(a, child)
        else:
            row, col, score = best_of(self.queries[a.rows], self.x[b.rows], self.query_ids[a.rows], self.ids[b.rows], self.k, self.least[a.rows])
            cuts = np.searchsorted(row, np.arange(len(a.rows) + 1))
            for i, q in enumerate(a.rows.tolist()):
                if cuts[i] == cuts[i + 1]:
                    continue
                here = slice(cuts[i], cuts[i + 1])
                both = np.concatenate([self.found[q], np.stack([score[here], self.ids[b.rows[col[here]]].astype(np.float64)], axis=1)])
                both = both[np.lexsort((both[:, 1], -both[:, 0]))][:self.k]
                self.found[q] = both
                if len(both) == self.k:
                    self.least[q] = max(self.least[q], both[-1, 0])


def _assign(pivots: dict[int, np.ndarray]):
    """Adds each vector's nearest pivot of its length and the distance to it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            near, far = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = matrix(batch.column("vector").take(pa.array(rows)))
                centres = pivots.get(int(size), np.zeros((1, int(size))))
                own = nearest_centre(x, centres)
                near[rows] = (int(size) << 32) + own
                far[rows] = np.sqrt(((x - centres[own]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(far)], [*batch.schema.names, "pivot", "distance"])

    return run


def _search(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.complete_groups(batches, "block"):
            starts = arrays.group_starts(rows["block"].to_numpy())
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                group = rows.slice(start, end - start)
                asks, ids, least = group["asks"].to_numpy(), group["vec_id"].to_numpy(), group["least"].to_numpy()
                if asks.all() or not asks.any():
                    continue
                x = matrix(group["vector"])
                found = DualTreeSearch(x[asks], ids[asks], least[asks], x[~asks], ids[~asks], k).run()
                owner = np.repeat(ids[asks], [len(one) for one in found])
                best = np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), pa.array(best[:, 1].astype(np.int64)), pa.array(best[:, 0])], ["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``asks`` holds, the k others
    with the highest inner products, exactly; ties go to the smaller id.

    ``vectors`` needs a unique ``vec_id`` (below 2**53) and ``vector``. Vectors that are NULL, empty or hold
    NULL or non-finite components take no part; only vectors of equal length are compared.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(asks, F.lit(False)).alias("is_query"),
                          F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(usable("vector") & F.col("vec_id").isNotNull())
    sample: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").collect():
        sample.setdefault(len(row.vector), []).append(row.vector)
    pivots = {size: np.array(own)[cover(np.array(own), PIVOTS)] for size, own in sample.items()}
    schema = "vec_id long, is_query boolean, vector array<double>, pivot long, distance double"
    rows = stored(rows.mapInArrow(_assign(pivots), schema), "vectors-by-pivot")

    summary = rows.groupBy("pivot").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()  # a row per pivot
    blocks = {row.pivot: -(-row.n // BLOCK_ROWS) for row in summary}
    radius = {row.pivot: row.radius for row in summary}
    centre = {pivot: pivots[pivot >> 32][pivot % 2**32] if pivot >> 32 in pivots else np.zeros(pivot >> 32) for pivot in blocks}
    named = F.broadcast(spark.createDataFrame(sorted(blocks.items()) or [(0, 1)], "pivot long, blocks long"))
    block = lambda: F.xxhash64("pivot", "part", "lane").alias("block")
    filed = rows.join(named, "pivot").withColumn("part", F.pmod(F.xxhash64("vec_id"), "blocks"))
    filed = filed.select("vec_id", "vector", F.lit(False).alias("asks"), F.lit(0.0).alias("least"), "pivot", "part")
    queries = rows.where("is_query").select("vec_id", "vector", F.col("pivot").alias("group"), "distance")

    def search(asked: DataFrame, visitors: dict[int, int]) -> DataFrame:
        """Many queries of one block are dealt to lanes, each with its own copy of the block."""
        lanes = [(pivot, -(-n // LANE_QUERIES)) for pivot, n in visitors.items() if n]
        lanes = F.broadcast(spark.createDataFrame(lanes or [(-1, 1)], "pivot long, lanes long"))
        copies = filed.join(lanes, "pivot").withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)))
        asked = asked.join(lanes, "pivot").withColumn("lane", F.pmod(F.xxhash64("vec_id", F.lit(1)), "lanes"))
        columns = ["vec_id", "vector", "asks", "least", block()]
        both = copies.select(*columns).unionByName(asked.withColumn("asks", F.lit(True)).select(*columns))
        return both.repartition("block").sortWithinPartitions("block").mapInArrow(_search(k), "query_id long, vec_id long, score double")

    own = queries.join(named, queries.group == named.pivot).withColumn("part", F.pmod(F.xxhash64("vec_id"), "blocks"))
    # A block's own queries are among its rows, so one lane holds them.
    first = stored(search(own.withColumn("least", F.lit(float("-inf"))), dict.fromkeys(blocks, 1)), "first-scores")
    beat = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)
    queries = queries.join(beat.select(F.col("query_id").alias("vec_id"), "least"), "vec_id", "left")
    queries = stored(queries.withColumn("least", F.coalesce("least", F.lit(float("-inf")))), "queries")

    groups = queries.groupBy("group").agg(F.min("least").alias("least"), F.max("distance").alias("distance"), F.count("*").alias("n")).collect()  # a row per pivot
    visits, visitors = [], dict.fromkeys(blocks, 0)
    for group in groups:
        a, r = centre[group.group], group.distance
        for pivot, b in centre.items():
            if pivot >> 32 == group.group >> 32:
                s = radius[pivot]
                if a @ b + r * np.linalg.norm(b) + s * np.linalg.norm(a) + r * s >= group.least - 1e-6:
                    visits.append((group.group, pivot, blocks[pivot]))
                    visitors[pivot] += group.n
    visits = F.broadcast(spark.createDataFrame(visits or [(-1, -1, 1)], "group long, pivot long, blocks long"))
    asked = queries.join(visits, "group").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return ranked(search(asked, visitors), k)


def top_embedding_products(spark, sf_dir: str) -> DataFrame:
    """The 20 highest integer products of every twentieth embedding, whose components
    are counted in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.when(usable("embedding"), steps)
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", finite.alias("vector"))
    return top_products(vectors, F.col("vec_id") % 20 == 0).withColumn("score", F.col("score").cast("long"))
