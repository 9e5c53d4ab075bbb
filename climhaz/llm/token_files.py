"""Token ids of a corpus in grammar-compressed files with random access.

The files are Parquet tables of shards. A shard holds the ids of consecutive
documents, compressed by Re-Pair: frequent neighbouring pairs of symbols are
replaced by new symbols (nonterminals), round after round. It stores the rules,
each symbol's expansion length and the place of every document in the symbol
string, so one document can be decoded without its neighbours.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climhaz.llm import arrays
from climhaz.llm.pretokens import encoder_of, spread
from climhaz.llm.storage import stored, table

SHARD_BYTES = 4_000_000  # of text in one shard; one longer document has its own
LEAST_COUNT = 24  # of a pair that becomes a rule
END_ID = 0  # appended to each document

_SLOTS = 1 << 20
_SHARD_SCHEMA = ("part long, shard long, doc_ids array<long>, n_tokens array<long>, n_symbols array<long>, "
                 "first_rule long, rules binary, lengths binary, width int, symbols binary")


def compress_ids(ids: np.ndarray, counts: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (pairs of symbols; rule i defines ``first_rule`` + i) and symbols
    per document. Pairs never span two documents.

    Each round counts pairs in a hash table, one pair for each slot, turns the frequent
    ones into rules and replaces every other pair in a run of overlapping ones. Only pairs with a symbol
    of the round before are counted, as no other can have become frequent. Rounds go on until none
    is, or until the rules fill the two-byte symbols that the tokenizer's ids leave free.
    """
    symbols = ids.astype(np.uint32)
    ends = np.zeros(len(symbols), bool)
    ends[np.cumsum(counts)[counts > 0] - 1] = True
    rules = np.zeros((0, 2), np.uint32)
    keeper, name = np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.uint32)
    at = np.flatnonzero(~ends[:-1])
    while len(at):
        pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
        slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int32)
        keeper[slot] = np.arange(len(slot), dtype=np.int32)
        same = pairs[keeper[slot]] == pairs
        seen = np.bincount(slot[same], minlength=_SLOTS)
        room = 65536 - first_rule - len(rules) if first_rule < 65536 else len(seen)
        frequent = np.flatnonzero(seen >= LEAST_COUNT)
        if len(frequent) > room:
            frequent = frequent[np.argsort(-seen[frequent], kind="stable")][:max(0, room)]
        if not len(frequent):
            break
        name[:] = 0
        name[frequent] = first_rule + len(rules) + np.arange(len(frequent))
        rules = np.concatenate([rules, pairs[keeper[frequent]].view(np.uint32).reshape(-1, 2)[:, ::-1]])
        chosen = np.flatnonzero(same & (name[slot] > 0))
        at, slot = at[chosen], slot[chosen]
        run = np.ones(len(at), bool)
        run[1:] = at[1:] != at[:-1] + 1
        start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        other = (np.arange(len(at)) - start) % 2 == 0
        at = at[other]
        symbols[at] = name[slot[other]]
        ends[at] = ends[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, ends = symbols[keep], ends[keep]
        at -= np.arange(len(at))  # each replaced pair before has left one place less
        near = np.zeros(len(symbols) + 1, bool)
        near[at], near[at - 1] = True, True  # the last place stands for the one before the first
        at = np.flatnonzero(near[:-2] & ~ends[:-1])
    n_symbols = np.zeros(len(counts), np.int64)
    n_symbols[counts > 0] = np.diff(np.flatnonzero(ends), prepend=-1)
    return symbols, rules, n_symbols


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.ones(len(rules), np.int64)
    for i, (left, right) in enumerate(rules.tolist()):
        lengths[i] = sum(lengths[x - first_rule] if x >= first_rule else 1 for x in (left, right))
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that a string of symbols stands for."""
    texts: list[list[int]] = []
    for pair in rules.tolist():
        left, right = ([x] if x < first_rule else texts[x - first_rule] for x in pair)
        texts.append(left + right)
    sizes = np.array([1, *map(len, texts)])  # a plain id first, then the rules
    known = np.fromiter(chain.from_iterable(texts), np.uint32)
    rule = np.maximum(symbols.astype(np.int64) - first_rule + 1, 0)
    starts = np.where(rule > 0, (np.cumsum(sizes) - sizes - 1)[rule], len(known) + np.arange(len(symbols)))
    return np.concatenate([known, symbols.astype(np.uint32)])[spread(starts, sizes[rule])]


def document_ids(shard: dict, number: int) -> np.ndarray:
    """Random access: the ids of one document of a shard, decoding only its symbols."""
    start = sum(shard["n_symbols"][:number])
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}")[start:start + shard["n_symbols"][number]]
    return expand(symbols, np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["first_rule"])


def write_token_files(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text (NULL as empty), append ``END_ID`` and write the shards
    in ascending ``doc_id`` order; returns the written table. ``docs`` needs ``doc_id`` and ``text``.
    The tokenizer reaches the executors with the tasks, not as a local file."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(arrays.byte_slices(batches, "text", SHARD_BYTES)):
            encoder = encoder_of(shared.value)
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), END_ID)
            counts = counts + 1
            first_rule = encoder.vocabulary_size
            symbols, rules, n_symbols = compress_ids(ids, counts, first_rule)
            width = 2 if first_rule + len(rules) <= 65536 else 4
            row = {"part": part, "shard": number, "doc_ids": batch.column("doc_id").to_pylist(), "n_tokens": counts.tolist(),
                   "n_symbols": n_symbols.tolist(), "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
                   "lengths": expansion_lengths(rules, first_rule).astype("<u4").tobytes(), "width": width,
                   "symbols": symbols.astype(f"<u{width}").tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, _SHARD_SCHEMA), "token-files")


_ARROW = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                    ("n_symbols", pa.list_(pa.int64())), ("first_rule", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary()),
                    ("width", pa.int32()), ("symbols", pa.binary())])


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            shard = batch.slice(i, 1).to_pylist()[0]
            ids = expand(np.frombuffer(shard["symbols"], f"<u{shard['width']}"), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["first_rule"])
            lengths = np.frombuffer(shard["lengths"], "<u4")
            symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}").astype(np.int64) - shard["first_rule"]
            sizes = np.ones(len(symbols), np.int64)
            sizes[symbols >= 0] = lengths[symbols[symbols >= 0]]
            stops = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *shard["n_symbols"]])]
            raw = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]
            n = len(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard["part"]] * n, pa.int64()), pa.array([shard["shard"]] * n, pa.int64()), pa.array(shard["doc_ids"], pa.int64()),
                 pa.array(stops[:-1]), pa.array(np.diff(stops)), pa.array(sums, pa.int64())],
                ["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(shards: DataFrame) -> DataFrame:
    """Read token files back: ``(doc_id, start, n_tokens, ids_crc32)``, where ``start``
    counts the ids of all documents before. Only totals of shards and parts are summed in order."""
    sizes = shards.select("part", "shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("size").over(earlier.partitionBy("part").orderBy("shard")), F.lit(0))
    offsets = sizes.select("part", "shard", within.alias("shard_start")).join(parts, "part")
    docs = shards.mapInArrow(_checksums, "part long, shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of the documents table and return what they hold."""
    return token_file_index(write_token_files(table(spark, sf_dir, "documents"), read_tokenizer(tokenizer_file)))


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer; by default the byte-level BPE one in ``TOKENIZER_DIR``."""
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
