"""Best-fit packing of documents into training sequences of fixed length.

Documents are dealt to shards of bounded size, by a hash or in runs of a given order, and
each shard is packed by itself, largest pieces first. Bins are kept in order of their free space, and carry bitmaps of the
sources and duplicate clusters they hold. A piece goes into the tightest bin that has room and
holds neither its source nor its cluster: the search passes from one free space to its
successor until a compatible bin is found, or opens a new one. Bins are numbered in the order of
their largest pieces' documents, so the sequences follow the order of the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climhaz.llm import arrays
from climhaz.llm.near_duplicates import near_duplicates
from climhaz.llm.storage import table

CAPACITY = 8192  # of a sequence, in the unit of the sizes
SHARD_ROWS = 8000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece. Negative sources and clusters conflict with nothing."""
    by_space: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))  # free space, sources, bins
    spaces, held, n_bins = 0, [], 0
    place, offset = [0] * len(sizes), [0] * len(sizes)
    bins_with: dict[int, int] = defaultdict(int)  # number of bins that hold a source
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        source = 1 << sources[i] if sources[i] >= 0 else 0
        cluster = 1 << clusters[i] if clusters[i] >= 0 else 0
        above, space, chosen = spaces >> size, size, None
        if source and bins_with[source] == n_bins:
            above = 0
        while above and chosen is None:
            step = (above & -above).bit_length() - 1
            space, above = space + step, above >> step
            for mask, bins in by_space[space].items():
                if not mask & source:
                    at = next((at for at in range(len(bins) - 1, -1, -1) if not held[bins[at]] & cluster), None)
                    if at is not None:
                        chosen = bins.pop(at)
                        if not bins:
                            del by_space[space][mask]
                            if not by_space[space]:
                                spaces &= ~(1 << space)
                        break
            else:
                space, above = space + 1, above >> 1
        if chosen is None:
            chosen, space, mask = n_bins, capacity, 0
            held.append(0)
            n_bins += 1
        held[chosen] |= cluster
        bins_with[source] += 1
        place[i], offset[i] = chosen, capacity - space
        by_space[space - size][mask | source].append(chosen)
        spaces |= 1 << (space - size)
    return place, offset


def in_order(place: np.ndarray, offset: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Bins numbered anew, in the order of the documents that they begin with."""
    begins = offset == 0
    first = np.full(place.max(initial=-1) + 1, len(doc))
    np.minimum.at(first, place[begins], doc[begins])
    number = np.empty(len(first), np.int64)
    number[np.argsort(first, kind="stable")] = np.arange(len(first))
    return number[place]


def _codes(values: pa.ChunkedArray, repeated: bool) -> list[int]:
    """Small numbers for equal values; -1 for NULL and, if only ``repeated`` values
    can conflict, for those that occur once."""
    found = values.combine_chunks().dictionary_encode()
    codes = found.indices.fill_null(-1).to_numpy().astype(np.int64)
    if repeated and len(codes):
        often = np.bincount(codes[codes >= 0], minlength=1) > 1
        codes = np.where((codes >= 0) & often[codes], np.cumsum(often)[codes] - 1, -1)
    return codes.tolist()


def _pack(capacity: int, schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.complete_groups(batches, "shard"):
            starts = arrays.group_starts(rows["shard"].to_numpy())
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                group = rows.slice(start, end - start)
                size = group["size"].to_numpy()
                pieces = np.maximum(1, -(-size // capacity))
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(size[doc] - piece * capacity, capacity)
                source, cluster = np.array(_codes(group["source"], False)), np.array(_codes(group["cluster"], True))
                place, offset = best_fit(length.tolist(), source[doc].tolist(), cluster[doc].tolist(), capacity)
                bins = in_order(np.array(place, np.int64), np.array(offset, np.int64), doc) + (group["shard"][0].as_py() << 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bins), pa.array(offset, pa.int64()), group["doc_id"].combine_chunks().take(pa.array(doc)).cast(schema.field("doc_id").type),
                     pa.array(piece * capacity), pa.array(length)], schema=schema)

    return run


def pack_documents(docs: DataFrame, size: str = "octet_length(text)", cluster: str = "sha2(lower(trim(text)), 256)",
                   capacity: int = CAPACITY, order: str | None = None) -> DataFrame:
    """``(bin_id, bin_offset, doc_id, doc_offset, length)``: where every piece of every document lies.

    ``docs`` needs ``doc_id`` and ``source``, and what the expressions for the size and the duplicate cluster
    read. Documents longer than a sequence are cut at multiples of ``capacity``. Empty ones
    have one piece of length 0. A NULL source or cluster conflicts with nothing.

    ``order`` names a column with the documents' places 0, 1, 2, ...: sequences then hold documents that are
    near each other in that order, and ``bin_id`` follows it.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.expr(size).cast("long"), F.lit(0).cast("long")).alias("size"), F.expr(cluster).cast("string").alias("cluster"),
                       F.col(order or "doc_id").cast("long").alias("place"))
    if order:
        rows = rows.withColumn("shard", F.floor(F.col("place") / SHARD_ROWS))
    else:
        shards = max(1, -(-docs.count() // SHARD_ROWS))
        rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "size"), F.lit(shards)))
    schema = pa.schema([(name, pa.int64()) for name in ("bin_id", "bin_offset", "doc_id", "doc_offset", "length")])
    sorted_rows = rows.repartition("shard").sortWithinPartitions("shard", "place")
    return sorted_rows.mapInArrow(_pack(capacity, schema), "bin_id long, bin_offset long, doc_id long, doc_offset long, length long")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """The documents table packed into sequences of 8192 bytes that hold no two near copies."""
    docs = table(spark, sf_dir, "documents")
    groups = near_duplicates(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return pack_documents(docs.select("doc_id", "source", "text").join(groups, "doc_id", "left"), cluster="component_id")
