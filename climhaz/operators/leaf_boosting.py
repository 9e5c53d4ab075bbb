"""Gradient-boosted trees for two classes, grown leaf by leaf.

A tree always splits the leaf that gains most, until it has the wanted number of leaves, so it may
go deep where the data ask for it; a limit of its depth may hold it back. Features are cut into bins
once. A pass over the rows then adds up gradients by leaf, feature and bin, and the sums of all tasks are
merged by leaf. Of two sides of a split only the one with fewer rows is added up: the other has the
rest of their parent's sums.

The splits of different leaves do not depend on each other. So a pass covers every leaf that may be
split next, and a tree takes about as many passes as it has levels, not one for each leaf. Models of
several tables and settings, such as those of a search, share these passes.

A table of one block (``TASK_ROWS``) needs no passes: each of its models learns within a task, where the block stays in memory.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climhaz.operators.parallel import run_all

BINS = 64
LEAST_ROWS = 20  # in a leaf
LEAST_CURVATURE = 1e-3  # summed over a leaf
BLOCK_ROWS = 50_000
TASK_ROWS = 8 * BLOCK_ROWS  # in a block of arrays; models of larger tables learn from several
PAIR_ROWS = 10_000  # from which on two features are added up at once
DRIVER_TASKS = 32  # whose sums the driver merges; those of more tasks are shuffled
POINTS = 2_000  # of a feature that a task passes on to find the bins


@dataclass
class Tree:
    """Nodes in arrays. A node without ``feature`` (-1) is a leaf; rows in bins up to ``cut`` go left. ``rows`` counts
    the training rows of each node."""
    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    right: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    rows: list[float] = field(default_factory=lambda: [0.0])

    def split(self, node: int, feature: int, cut: int, values: tuple[float, float], rows: tuple[float, float]) -> tuple[int, int]:
        self.feature[node], self.cut[node] = feature, cut
        self.left[node], self.right[node] = len(self.feature), len(self.feature) + 1
        self.rows[node] = sum(rows)
        for value, n in zip(values, rows):
            self.feature.append(-1), self.cut.append(0), self.left.append(0), self.right.append(0)
            self.value.append(value), self.rows.append(n)
        return self.left[node], self.right[node]

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        feature, cut, left, right = map(np.array, (self.feature, self.cut, self.left, self.right))
        node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while len(rows := rows[feature[node[rows]] >= 0]):
            at = node[rows]
            node[rows] = np.where(bins[rows, feature[at]] <= cut[at], left[at], right[at])
        return node


@dataclass
class LeafBoosted:
    """A fitted model: the bins' upper ends by feature, the log-odds to start from, and the trees."""
    ends: list[list[float]]
    start: float
    trees: list[Tree] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(ends, x[:, i], "left") for i, ends in enumerate(self.ends)], axis=1).astype(np.uint8)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        return self.start + sum((np.array(tree.value)[tree.leaves(bins)] for tree in self.trees), np.zeros(len(bins)))

    def probability(self, features: Column) -> Column:
        """The positive class's probability, from a vector column."""
        @F.pandas_udf("double")
        def score(x: pd.Series) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-self.log_odds(self.bins(np.stack(x))))) if len(x) else [], dtype=float)

        return score(vector_to_array(features))

    def to_json(self) -> str:
        return json.dumps({"ends": self.ends, "start": self.start, "trees": [vars(tree) for tree in self.trees]})

    @staticmethod
    def from_json(text: str) -> LeafBoosted:
        stored = json.loads(text)
        return LeafBoosted(stored["ends"], stored["start"], [Tree(**tree) for tree in stored["trees"]])


@dataclass
class _Split:
    """The best split of a node, and what it leaves on both sides: gradient, curvature and rows."""
    gain: float
    feature: int = -1
    cut: int = 0
    sides: tuple = ()


def best_split(sums: np.ndarray, least_rows: int = LEAST_ROWS, least_curvature: float = LEAST_CURVATURE) -> _Split:
    """``sums`` holds gradients, curvatures and rows by feature and bin."""
    left = np.cumsum(sums, axis=2)[:, :, :-1]
    total = sums[:, :1].sum(axis=2, keepdims=True)
    right = total - left
    ok = (np.minimum(left[2], right[2]) >= least_rows) & (np.minimum(left[1], right[1]) >= least_curvature)
    if not ok.any():
        return _Split(0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(ok, left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - total[0] ** 2 / total[1], 0.0)
    feature, cut = np.unravel_index(gain.argmax(), gain.shape)
    sides = tuple(tuple(side[:, feature, cut].tolist()) for side in (left, right))
    return _Split(float(gain[feature, cut]), int(feature), int(cut), sides)


def _coded(bins: np.ndarray) -> np.ndarray:
    """Two features in each column: adding up a column by its code serves both."""
    odd = np.zeros((len(bins), bins.shape[1] % 2), np.uint8)
    pairs = np.concatenate([bins, odd], axis=1).astype(np.uint16)
    return np.asfortranarray(pairs[:, ::2] * BINS + pairs[:, 1::2])


def _divide(tree: Tree, codes: np.ndarray, held: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Hands rows of nodes that were split on to their children, until leaves hold all."""
    waiting = list(held)
    while waiting:
        node = waiting.pop()
        feature = tree.feature[node]
        if feature >= 0:
            rows = held.pop(node)
            code = codes[:, feature // 2].take(rows)
            left = (code % BINS if feature % 2 else code // BINS) <= tree.cut[node]
            held[tree.left[node]], held[tree.right[node]] = rows[left], rows[~left]
            waiting += tree.left[node], tree.right[node]
    return held


def _add_tree(tree: Tree, codes: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The log-odds with a new tree."""
    score = score.copy()
    for leaf, rows in _divide(tree, codes, {0: np.arange(len(codes))}).items():
        score[rows] += tree.value[leaf]
    return score


def _slopes(y: np.ndarray, w: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of each row's loss."""
    p = 1 / (1 + np.exp(-score))
    return w * (p - y), w * p * (1 - p)


def _histogram(codes: np.ndarray, rows: np.ndarray, slopes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Gradients, curvatures and rows by feature and bin."""
    weights = (*(part.take(rows) for part in slopes), None)
    sums = np.empty((3, 2 * codes.shape[1], BINS))
    for i in range(codes.shape[1]):
        code = codes[:, i].take(rows).astype(np.intp)
        if len(rows) >= PAIR_ROWS:
            for part, weight in enumerate(weights):
                both = np.bincount(code, weight, BINS * BINS).reshape(BINS, BINS)
                sums[part, 2 * i], sums[part, 2 * i + 1] = both.sum(axis=1), both.sum(axis=0)
        else:
            for feature, bins in ((2 * i, code // BINS), (2 * i + 1, code % BINS)):
                for part, weight in enumerate(weights):
                    sums[part, feature] = np.bincount(bins, weight, BINS)
    return sums


def _sums(block: tuple, wanted: dict[tuple[int, int], tuple[Tree, list[int]]]) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
    """Sums of a block for the wanted nodes of every model that learns from it, by table, setting and node."""
    table, codes, y, w, scores = block
    for setting, score in enumerate(scores):
        if (table, setting) in wanted:
            tree, nodes = wanted[table, setting]
            held, slopes = _divide(tree, codes, {0: np.arange(len(y))}), _slopes(y, w, score)
            for node in nodes:
                if len(held[node]):
                    yield (table, setting, node), _histogram(codes, held[node], slopes)


def _merged(parts: Iterable[tuple[tuple, np.ndarray]]) -> dict[tuple, np.ndarray]:
    totals: dict[tuple, np.ndarray] = {}
    for node, sums in parts:
        totals[node] = totals[node] + sums if node in totals else sums
    return totals


def _node_sums(blocks, wanted: dict[tuple[int, int], tuple[Tree, list[int]]]) -> dict[tuple[int, int], dict[int, np.ndarray]]:
    """The sums of the wanted nodes of all models, in one pass. They are merged within tasks first. Those of few tasks need no
    shuffle: hundreds of passes would leave more on disk than the rows take."""
    sums = blocks.mapPartitions(lambda part: _merged(s for block in part for s in _sums(block, wanted)).items())
    if blocks.getNumPartitions() > DRIVER_TASKS:
        nodes = sum(len(nodes) for _, nodes in wanted.values())
        sums = sums.reduceByKey(np.add, min(1 + nodes // 16, blocks.getNumPartitions()))
    found: dict[tuple[int, int], dict[int, np.ndarray]] = {model: {} for model in wanted}
    for (table, setting, node), total in _merged(sums.collect()).items():
        found[table, setting][node] = total
    return found


def _rest(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """What a part leaves of the sums; bins without rows are exactly 0."""
    rest = whole - part
    return np.where(rest[2] > 0, rest, 0.0)


def _growth(setting: dict) -> Generator[tuple[Tree, list[int]], dict[int, np.ndarray], Tree]:
    """One more tree: the widest known tree is grown until the best-first choice meets no leaf without a known split.
    Yields the tree with the nodes whose sums it needs next, and is sent these."""
    leaves, rate, least = setting["leaves"], setting["rate"], (setting["least_rows"], setting["least_curvature"])
    tree, known, sums = Tree(), {}, {}
    above, level = {}, {0: 0}  # a node's parent, and its distance from the root

    def value(side: tuple) -> float:
        return -rate * side[0] / side[1]

    def choose() -> tuple[list[int], list[int]]:
        """Nodes to split, best first, and leaves met on the way whose split is not known."""
        queue, chosen, unknown = [], [], []

        def meet(node: int) -> None:
            if node not in known:
                unknown.append(node)
            elif known[node].gain > 0:
                heapq.heappush(queue, (-known[node].gain, node))

        meet(0)
        while queue and len(chosen) < leaves - 1:
            node = heapq.heappop(queue)[1]
            chosen.append(node)
            if tree.feature[node] < 0:
                split = known[node]
                children = tree.split(node, split.feature, split.cut, tuple(map(value, split.sides)), tuple(side[2] for side in split.sides))
                for child, side in zip(children, split.sides):
                    above[child], level[child] = node, level[node] + 1
                    if side[2] < 2 * least[0] or level[child] >= setting["depth"]:
                        known[child] = _Split(0.0)
            meet(tree.left[node]), meet(tree.right[node])
        return chosen, unknown

    def sides(node: int) -> tuple[int, int]:
        """A node and its sibling, the one with fewer rows first."""
        return tuple(sorted((tree.left[above[node]], tree.right[above[node]]), key=lambda side: tree.rows[side]))

    while True:
        chosen, unknown = choose()
        if not unknown or len(chosen) >= leaves - 1 and _settled(chosen, unknown, tree):
            break
        sums.update((yield tree, sorted({sides(node)[0] if node else 0 for node in unknown})))
        for node in unknown:
            if node not in sums:
                sums[node] = _rest(sums[above[node]], sums[sides(node)[0]])
            known[node] = best_split(sums[node], *least)
    return _pruned(tree, set(chosen))


def _settled(chosen: list[int], unknown: list[int], tree: Tree) -> bool:
    """True if only children of the last chosen node are unknown: they come too late to be split."""
    last = chosen[-1]
    return set(unknown) <= {tree.left[last], tree.right[last]}


def _pruned(tree: Tree, inner: set[int]) -> Tree:
    """The tree with the given nodes split and no others."""
    result, waiting = Tree(value=[tree.value[0]], rows=[tree.rows[0]]), [(0, 0)]
    while waiting:
        old, new = waiting.pop()
        if old in inner:
            sides = tree.left[old], tree.right[old]
            values, rows = (tuple(column[i] for i in sides) for column in (tree.value, tree.rows))
            waiting += zip(sides, result.split(new, tree.feature[old], tree.cut[old], values, rows))
    return result


def _grow_together(blocks, settings: dict[tuple[int, int], dict]) -> dict[tuple[int, int], Tree]:
    """One more tree for each model. A pass over the rows serves all of them."""
    growing = {model: _growth(s) for model, s in settings.items()}
    trees, found = {}, dict.fromkeys(growing)
    while growing:
        wanted = {}
        for model in list(growing):
            try:
                wanted[model] = growing[model].send(found[model])
            except StopIteration as end:
                trees[model] = end.value
                del growing[model]
        if wanted:
            found = _node_sums(blocks, wanted)
    return trees


def _learn(block: tuple, setting: dict) -> list[Tree]:
    """All trees of a model whose rows are in one block."""
    _, codes, y, w, (score,) = block
    trees: list[Tree] = []
    while len(trees) < setting["rounds"]:
        slopes, held = _slopes(y, w, score), {0: np.arange(len(y))}
        growing, found = _growth(setting), None
        while True:
            try:
                tree, nodes = growing.send(found)
            except StopIteration as end:
                tree = end.value
                break
            _divide(tree, codes, held)
            found = {node: _histogram(codes, held[node], slopes) for node in nodes}
        if len(tree.feature) == 1:
            break
        trees.append(tree)
        score = _add_tree(tree, codes, score)
    return trees


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _thinned(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``POINTS`` of the values, evenly spaced by weight, that stand for all of them."""
    if len(values) <= POINTS:
        return values, weights
    order = np.argsort(values)
    upto = np.cumsum(weights[order])
    at = np.searchsorted(upto, (np.arange(POINTS) + 0.5) * (upto[-1] / POINTS))
    return values[order][at], np.full(POINTS, upto[-1] / POINTS)


def _summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's rows as few values of each feature with their weights. Feature -1 holds the sums that a model starts from:
    positive weight, all weight and rows."""
    kept: list[list[tuple]] = []
    waiting, sums = [], np.zeros(3)

    def thin() -> None:
        for i, column in enumerate(np.ascontiguousarray(np.concatenate(waiting).T)):
            column = column[~np.isnan(column)]
            if i == len(kept):
                kept.append([])
            kept[i].append(_thinned(column, np.ones(len(column))))
            if len(kept[i]) == 64:
                kept[i] = [_thinned(*map(np.concatenate, zip(*kept[i])))]
        waiting.clear()

    for batch in batches:
        if batch.num_rows:
            y, w = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("y", "w"))
            sums += (w * y).sum(), w.sum(), len(y)
            waiting.append(_matrix(batch))
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                thin()
    if waiting:
        thin()
    if kept:
        points = [(sums, np.ones(3)), *(_thinned(*map(np.concatenate, zip(*parts))) for parts in kept)]
        values, weights = (pa.array([part.tolist() for part in side], pa.list_(pa.float64())) for side in zip(*points))
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(kept)), pa.int32()), values, weights], ["feature", "points", "weights"])


def _ends(parts: pd.DataFrame) -> pd.DataFrame:
    """The upper ends of a feature's bins from the summaries of all tasks; for feature -1, their sums."""
    feature = int(parts["feature"].iloc[0])
    if feature < 0:
        return pd.DataFrame({"feature": [feature], "ends": [np.sum(list(parts["points"]), axis=0)]})
    values, weights = (np.concatenate(list(parts[name])) for name in ("points", "weights"))
    order = np.argsort(values)
    upto = np.cumsum(weights[order])
    cuts = np.searchsorted(upto, np.arange(1, BINS) / BINS * upto[-1] * (1 - 1e-12)) if len(upto) else []
    return pd.DataFrame({"feature": [feature], "ends": [np.unique(values[order][cuts]) if len(upto) else np.zeros(0)]})


def start_model(data: DataFrame, tasks: int) -> tuple[LeafBoosted, int]:
    """A model without trees for rows of ``x``, ``y`` and ``w``, and the number of rows, from one pass. Bins hold about equally many rows."""
    parts = data.coalesce(tasks).mapInArrow(_summary, "feature int, points array<double>, weights array<double>")
    found = {r.feature: r.ends for r in parts.groupBy("feature").applyInPandas(_ends, "feature int, ends array<double>").collect()}
    positive, whole, rows = found.pop(-1)
    return LeafBoosted([found[i] for i in range(len(found))], float(np.log(positive / (whole - positive)))), int(rows)


def _binned(table: int, model: LeafBoosted):
    """Rows of a table as small blocks of arrays, features in bins."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                y, w = (part.column(name).to_numpy(zero_copy_only=False).astype("<f8") for name in ("y", "w"))
                yield pa.RecordBatch.from_pylist([{"table": table, "bins": model.bins(_matrix(part)).tobytes(), "y": y.tobytes(), "w": w.tobytes()}])

    return run


def _blocks(starts: dict[int, tuple[int, float]], settings: int, most: float = TASK_ROWS):
    """Joins a task's small blocks of the same table, up to ``TASK_ROWS`` or little more, and adds the log-odds
    of each setting's model. ``starts`` holds each table's number of features and first log-odds."""
    def block(table: int, parts: list) -> tuple:
        width, start = starts[table]
        bins = np.concatenate([np.frombuffer(r.bins, np.uint8).reshape(-1, width) for r in parts])
        y, w = (np.concatenate([np.frombuffer(r[name]) for r in parts]) for name in ("y", "w"))
        return table, _coded(bins), y, w, np.full((settings, len(y)), start)

    def run(rows: Iterable) -> Iterator[tuple]:
        waiting: dict[int, list] = {}
        for row in rows:
            parts = waiting.setdefault(row.table, [])
            parts.append(row)
            if sum(len(r.y) for r in parts) >= 8 * most:  # 8 bytes a row
                yield block(row.table, waiting.pop(row.table))
        for table, parts in waiting.items():
            yield block(table, parts)

    return run


def _with_trees(trees: dict[tuple[int, int], Tree]):
    """Adds the new trees to the log-odds of a block; blocks that no model learns from any more are left out."""
    def run(block: tuple) -> Iterator[tuple]:
        table, codes, y, w, scores = block
        own = {setting: tree for (t, setting), tree in trees.items() if t == table}
        if own:
            scores = scores.copy()
            for setting, tree in own.items():
                scores[setting] = _add_tree(tree, codes, scores[setting])
            yield table, codes, y, w, scores

    return run


def fit_leaf_boosted_together(tables: list[DataFrame], label: str, settings: list[dict], features: str = "features",
                              weight: str = "w") -> list[list[LeafBoosted]]:
    """A model for each table and setting (``rounds``, ``leaves``, ``rate``, ``depth``, and the ``least_rows`` and
    ``least_curvature`` of a leaf), both classes being present in each table.
    The models do not depend on each other, but grow in the same passes: many short Spark jobs become few."""
    cores = tables[0].sparkSession.sparkContext.defaultParallelism

    def prepare(table: DataFrame) -> tuple[DataFrame, LeafBoosted, int]:
        data = table.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"), F.col(weight).cast("double").alias("w"))
        return data, *start_model(data, cores)

    defaults = {"rounds": 20, "leaves": 31, "rate": 0.1, "depth": float("inf"), "least_rows": LEAST_ROWS, "least_curvature": LEAST_CURVATURE}
    settings = [defaults | s for s in settings]
    prepared = run_all(prepare, tables)
    models = {(t, s): LeafBoosted(start.ends, start.start) for t, (_, start, _) in enumerate(prepared) for s in range(len(settings))}
    starts = {t: (len(start.ends), start.start) for t, (_, start, _) in enumerate(prepared)}

    def binned(small: bool) -> tuple[list[int], DataFrame | None]:
        """The tables whose models learn within a task, or the others, and their rows."""
        chosen = [t for t, (*_, rows) in enumerate(prepared) if (rows <= TASK_ROWS) == small]
        parts = [prepared[t][0].coalesce(min(cores, 1 + prepared[t][2] // BLOCK_ROWS)).mapInArrow(
            _binned(t, prepared[t][1]), "table long, bins binary, y binary, w binary") for t in chosen]
        return chosen, reduce(DataFrame.unionByName, parts) if parts else None

    (small, few), (large, many) = binned(True), binned(False)
    if small:
        for model, trees in _fit_in_tasks(few, [(t, s) for t in small for s in range(len(settings))], settings, starts):
            models[model].trees += trees
    if large:
        tasks = min(cores, 1 + sum(prepared[t][2] for t in large) // BLOCK_ROWS)
        _fit_in_passes(many, {(t, s): models[t, s] for t in large for s in range(len(settings))}, settings, starts, tasks)
    return [[models[t, s] for s in range(len(settings))] for t in range(len(tables))]


def _fit_in_tasks(binned: DataFrame, models: list[tuple[int, int]], settings: list[dict], starts: dict) -> list[tuple[tuple[int, int], list[Tree]]]:
    """The trees of each model, which learns in a task of its own."""
    place = {model: i for i, model in enumerate(models)}
    dealt = binned.rdd.flatMap(lambda r: [(place[r.table, s], r) for s in range(len(settings))]).partitionBy(len(models), int)

    def learn(i: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        for block in _blocks(starts, 1, float("inf"))(row for _, row in rows):
            yield models[i], _learn(block, settings[models[i][1]])

    return dealt.mapPartitionsWithIndex(learn).collect()


def _fit_in_passes(binned: DataFrame, models: dict[tuple[int, int], LeafBoosted], settings: list[dict], starts: dict, tasks: int) -> None:
    """Adds their trees to the models, which learn together from blocks in all tasks."""
    # a task holds blocks of few tables, so few tasks have sums of the same node to merge
    dealt = binned.withColumn("place", F.monotonically_increasing_id()).repartitionByRange(tasks, "table", "place")
    blocks = dealt.rdd.mapPartitions(_blocks(starts, len(settings))).persist(StorageLevel.MEMORY_AND_DISK)
    before = None
    try:
        learning = dict(models)
        while learning := {m: model for m, model in learning.items() if len(model.trees) < settings[m[1]]["rounds"]}:
            trees = _grow_together(blocks, {m: settings[m[1]] for m in learning})
            if before is not None:
                before.unpersist()
            trees = {m: tree for m, tree in trees.items() if len(tree.feature) > 1}
            for m, tree in trees.items():
                models[m].trees.append(tree)
            learning = {m: models[m] for m in trees}
            before, blocks = blocks, blocks.flatMap(_with_trees(trees)).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for kept in (before, blocks):
            if kept is not None:
                kept.unpersist()


def fit_leaf_boosted(rows: DataFrame, label: str, rounds: int = 20, leaves: int = 31, rate: float = 0.1,
                     features: str = "features", weight: str = "w") -> LeafBoosted:
    """Fit ``rounds`` trees of at most ``leaves`` leaves on a vector column, both classes being present."""
    return fit_leaf_boosted_together([rows], label, [{"rounds": rounds, "leaves": leaves, "rate": rate}], features, weight)[0][0]
