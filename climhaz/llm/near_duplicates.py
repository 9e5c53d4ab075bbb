"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct shingles: runs of consecutive words. Two
documents are linked when their sets have at least the given similarity
(intersection over union). The steps:

1. One pass over the texts computes each set's size, a 128-bit fingerprint and
   a SetSketch: 128 registers, each an exponentially spaced, truncated minimum
   over the shingles. Documents with equal sets collapse to one representative.
2. Groups of four registers form 32 bands. Representatives that agree on a band
   share a bucket; a pair of similarity 0.8 misses all buckets once in 20 million.
3. In a bucket, the likelihood of both register lists, given both set sizes,
   estimates each pair's similarity. Pairs well below the threshold are set
   aside; the others connect documents into families.
4. Each family's texts are read once more, and the exact intersections of its
   sets confirm the links. Their connected components are the result.

Buckets and families of any size are dealt out as pairs of bounded blocks, and
every step emits at most one link per document and block pair, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climhaz.llm import arrays
from climhaz.llm.components import connected_components
from climhaz.llm.storage import stored, table

REGISTERS = 128
BAND = 4
SPACING = 1.001  # ratio of neighbouring register values
RATE = 20.0  # of the exponential variables; keeps registers above zero
MARGIN = 0.15  # over four standard errors of an estimate from 128 registers
BLOCK_ROWS = 1000  # documents of a bucket or family compared in one block
BLOCK_SHINGLES = 1_000_000  # of a family's sets held in one block

_STEP = np.uint64(0xD1342543DE82EF95)
_ROUNDS = _STEP * np.arange(1, REGISTERS + 1, dtype=np.uint64)
_WORD_FACTORS = np.array([0x8CB92BA72F3D8DD7, 0xAEF17502108EF2D9, 0xDAA66D2B3C8F2F25, 0xF1357AEA2E62A9C5,
                          0xBEA225F9EB34556D, 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.
    A text of fewer words has one shingle, its whole word sequence; an empty
    one has none."""
    hashes, first = arrays.word_hashes(data, offsets)
    n_words = np.diff(first)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        rolled[:len(hashes) - i] += hashes[i:] * _WORD_FACTORS[i % len(_WORD_FACTORS)] + np.uint64(i)
    n_shingles = np.maximum(n_words - words + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(n_shingles)])
    take = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n_shingles)
    out = rolled[take]
    for doc in np.flatnonzero((n_words > 0) & (n_words < words)):
        own = hashes[first[doc]:first[doc + 1]]
        out[bounds[doc]] = np.sum(own * _WORD_FACTORS[np.arange(len(own)) % len(_WORD_FACTORS)]) + np.uint64(len(own) << 32)
    out = arrays.mix(out)
    for start, end in zip(bounds[:-1], bounds[1:]):
        out[start:end].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[bounds[:-1][n_shingles > 0]] = True
    return out[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def set_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row per set; sets must not be empty.

    Shingle by shingle, round j sends one point of the j-th of 128 equally
    likely intervals of the exponential distribution to a register; over all
    rounds a shingle reaches each register once. Later rounds only bring larger
    values, so a register is final after the first round that reaches it.
    """
    n = len(bounds) - 1
    result = np.zeros((n, REGISTERS), np.uint16)
    docs, sizes = np.arange(n), np.diff(bounds)
    x, owner = shingles, np.repeat(np.arange(n), sizes)
    at, stride = x & np.uint64(127), (x >> np.uint64(7)) & np.uint64(127) | np.uint64(1)
    open_registers = np.ones((n, REGISTERS), bool)
    for j in range(REGISTERS):
        points = (arrays.mix(x + _ROUNDS[j]) >> np.uint64(32)).astype(np.uint32)
        register = ((at + stride * np.uint64(j)) & np.uint64(127)).astype(np.int64)
        low = np.full(len(docs) * REGISTERS, 2**32 - 1, np.uint32)
        np.minimum.at(low, owner * REGISTERS + register, points)
        low = low.reshape(-1, REGISTERS)
        row, col = np.nonzero((low < 2**32 - 1) & open_registers)
        minimum = -np.log1p(-(j + (low[row, col] + 0.5) / 2**32) / REGISTERS) / RATE
        result[docs[row], col] = np.clip(np.floor(1 - np.log(minimum) / np.log(SPACING)), 0, 65535)
        open_registers[row, col] = False
        unfinished = open_registers.any(axis=1)
        if not unfinished.any():
            break
        if unfinished.mean() < 0.9:
            keep = unfinished[owner]
            owner = (np.cumsum(unfinished) - 1)[owner[keep]]
            x, at, stride = x[keep], at[keep], stride[keep]
            docs, open_registers = docs[unfinished], open_registers[unfinished]
    return result


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of pairs of sets from their registers and
    sizes: with u, v the sizes' shares and D the numbers of registers that are
    higher in a, lower or equal, the maximum solves a quadratic equation."""
    u = size_a / (size_a + size_b)
    v = 1 - u
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = REGISTERS - more - less
    p, q, r = REGISTERS * u * v, equal * (u * u + v * v) + more * v * v + less * u * u, equal * u * v
    return (q - np.sqrt(np.maximum(q * q - 4 * p * r, 0))) / (2 * p)


def _describe(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.byte_slices(batches, "text"):
            shingles, bounds = shingle_sets(*arrays.text_bytes(batch.column("text")), words)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            bands = np.zeros((len(sizes), REGISTERS // BAND), np.int64)
            prints = np.zeros((2, len(sizes)), np.uint64)
            if len(filled):
                inner = np.append(bounds[:-1][filled], bounds[-1])
                bands[filled] = set_sketches(shingles, inner).view(np.int64)
                prints[0, filled] = np.add.reduceat(shingles, inner[:-1])
                prints[1, filled] = np.add.reduceat(arrays.mix(shingles ^ _STEP), inner[:-1])
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, REGISTERS // BAND, dtype=np.int32), bands.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)), lists],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"])

    return run


def _stars(ids: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> pa.RecordBatch:
    """Links of rows as one link per id to the smallest id it reaches."""
    names, index = np.unique(ids, return_inverse=True)
    empty = [np.zeros(0, np.int64)]
    label = arrays.smallest_connected(len(names), index[np.concatenate(empty + left)], index[np.concatenate(empty + right)])
    linked = np.flatnonzero(label != np.arange(len(names)))
    return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[label[linked]])], ["a", "b"])


def _likely_links(similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.complete_groups(batches, "bucket"):
            ids, size = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
            bands = rows["bands"].combine_chunks()
            bands = bands.flatten().to_numpy().reshape(len(ids), -1)
            registers = np.ascontiguousarray(bands).view(np.uint16)
            starts = arrays.group_starts(rows["bucket"].to_numpy())
            later = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(ids)) - 1
            left, right, row = [], [], 0
            sums = np.concatenate([[0], np.cumsum(later)])
            while row < len(ids):
                end = max(row + 1, int(np.searchsorted(sums, sums[row] + 50_000, "right")) - 1)
                a = np.repeat(np.arange(row, end), later[row:end])
                b = a + 1 + np.arange(len(a)) - np.repeat(sums[row:end] - sums[row], later[row:end])
                near = np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b])
                a, b = a[near], b[near]
                likely = joint_similarity(registers[a], registers[b], size[a], size[b]) >= similarity - MARGIN
                left.append(a[likely])
                right.append(b[likely])
                row = end
            yield _stars(ids, left, right)

    return run


def _linked(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with 100 * intersection >= percent * union, exactly: shared
    shingles become columns of 0/1 matrices whose products count them."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    _, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    row = np.repeat(np.arange(n), sizes)[shared]
    columns, column = np.unique(column[shared], return_inverse=True)
    width = max(1, 4_000_000 // n)
    both = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(columns), width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, min(width, len(columns) - start)), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        both += part @ part.T
    a, b = np.nonzero(np.triu(both, 1))
    common = both[a, b].astype(np.int64)
    linked = 100 * common >= percent * (sizes[a] + sizes[b] - common)
    return a[linked], b[linked]


def _exact_links(words: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _set_batches(batches, words)
        for rows in arrays.complete_groups(sets, "family"):
            ids, lists = rows["doc_id"].to_numpy(), rows["shingles"].combine_chunks()
            shingles, bounds = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            starts, left, right = arrays.group_starts(rows["family"].to_numpy()), [], []
            for start, end in zip(starts[:-1], starts[1:]):
                low, high = bounds[start], bounds[end]
                a, b = _linked(shingles[low:high], bounds[start:end + 1] - low, percent)
                left.append(a + start)
                right.append(b + start)
            yield _stars(ids, left, right)

    return run


def _set_batches(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.byte_slices(batches, "text"):
        shingles, bounds = shingle_sets(*arrays.text_bytes(batch.column("text")), words)
        lists = pa.LargeListArray.from_arrays(bounds, shingles)
        yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("doc_id"), lists], ["family", "doc_id", "shingles"])


def _in_blocks(rows: DataFrame, group: str, blocks: str, name: str) -> DataFrame:
    """Deal each group out to the pairs of its ``blocks`` blocks: any two rows of
    a group meet in at least one pair, and one block alone is its own pair."""
    own = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    dealt = rows.withColumn("own", own).withColumn("other", other)
    key = F.when(F.col(blocks) == 1, F.col(group)).otherwise(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
    return dealt.withColumn(name, key).drop("own", "other", blocks)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest doc_id reachable over links of at least
    ``percent`` / 100 similarity; one document of each component is ``kept``.
    NULL, empty and blank texts have no shingles and are linked with nothing. Equal
    texts always share a component, however many there are.
    """
    similarity = percent / 100
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(source.mapInArrow(
        _describe(words), "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"), "sketches")
    filled = described.where("n_shingles > 0")
    equal = filled.groupBy("print_a", "print_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    equal = stored(equal, "equal-sets")
    distinct = filled.join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    banded = distinct.select("doc_id", F.posexplode("bands").alias("band", "value"))
    banded = banded.select("doc_id", F.xxhash64("band", "value").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    crowded = crowded.withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS)).drop("members")
    members = _in_blocks(banded.join(crowded, "band"), "band", "blocks", "bucket").select("doc_id", "bucket")
    members = members.join(distinct.select("doc_id", "n_shingles", "bands"), "doc_id")
    likely = members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_likely_links(similarity), "a long, b long")
    families = connected_components(likely)

    weights = families.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    weights = weights.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    relatives = families.join(weights, "component").withColumnRenamed("node", "doc_id")
    relatives = _in_blocks(relatives, "component", "blocks", "family").select("doc_id", "family")
    texts = source.join(relatives, "doc_id").repartition("family").sortWithinPartitions("family")
    links = texts.select("family", "doc_id", "text").mapInArrow(_exact_links(words, percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "first_id")

    classes = equal.join(groups, "first_id", "left").select(
        "print_a", "print_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return (
        described.select("doc_id", "n_shingles", "print_a", "print_b")
        .join(classes, ["print_a", "print_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table over runs of four words."""
    return near_duplicates(table(spark, sf_dir, "documents"), words=4)
