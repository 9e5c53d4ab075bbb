"""Removal of passages that repeat across a corpus, word by word.

A window is a run of 20 consecutive words of one document. Every word goes that lies in a
window whose words also start earlier in the corpus.

Two passes find the repeated windows:

1. A count-min sketch estimates how often each window occurs. A window is counted under its
   smallest-hashed run of ten words, which repeats whenever the window does, so a fifth of the entries is enough
   and estimates are never too low. Each batch of texts sends its non-zero cells, cut into slices of the hash space; every slice
   adds up the sketches of all batches and tells documents which of their runs are estimated repeated.
2. Only windows whose run is estimated repeated are grouped exactly, by 96 bits of hash.

What a batch can tell alone stays there: of a run or window that is frequent within it, only the first
one or two occurrences travel. So a passage found in a third of all documents adds an entry or two for each batch to one slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climhaz.llm import arrays
from climhaz.llm.storage import stored, table

WINDOW = 20
RUN = 10
BATCH_BYTES = 4_000_000  # of text taken apart at once; one longer text stands alone
SLICE_BYTES = 32_000_000  # of text whose windows share a slice of the hash space
MOST_TASKS = 200_000  # that slices and documents are dealt to
CELLS = 1 << 24  # of a slice's sketch, in each of its two rows

_NONE = np.uint64(2**64 - 1)
_OTHER_BYTES = np.random.default_rng(5).permutation(256).astype(np.uint8)
_RUNS = "slice long, cells array<int>, keys array<long>, starts array<int>"
_WINDOWS = "slice long, hashes array<long>, checks array<int>, keys array<long>, starts array<int>"
_FOUND = "task int, keys array<long>, starts array<int>"


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive words."""
    if n == 1:
        return words
    left = run_hashes(words, n // 2)
    right = left if n % 2 == 0 else run_hashes(words, n - n // 2)
    size = max(len(words) - n + 1, 0)
    return arrays.mix(left[:size] * np.uint64(0x9E3779B97F4A7C15) + right[n // 2:n // 2 + size])


def _slide(x: np.ndarray, n: int, pick: Callable) -> np.ndarray:
    """The smallest (or largest) of every n consecutive values."""
    width = 1
    while 2 * width <= n:
        x, width = pick(x[:-width], x[width:]), 2 * width
    return pick(x[:width - n], x[n - width:]) if width < n else x


class _Texts:
    """The words of a batch of texts: their hashes, documents and places, and the smallest run hash of
    each window (0 where fewer than 20 words are left in the text)."""

    def __init__(self, column: pa.Array, keys: np.ndarray):
        self.data, offsets = arrays.text_bytes(column)
        self.spans = arrays.word_spans(self.data, offsets)
        self.words = arrays.span_hashes(self.data, *self.spans)
        self.first = np.searchsorted(self.spans[0], offsets)
        self.document = np.repeat(np.arange(len(keys)), np.diff(self.first))
        self.keys, self.size = keys, max(len(self.words) - WINDOW + 1, 0)
        self.runs = run_hashes(self.words, RUN)
        if self.size:
            whole = self.document[:self.size] == self.document[WINDOW - 1:]
            self.smallest = np.where(whole, _slide(self.runs, WINDOW - RUN + 1, np.minimum), np.uint64(0))

    def places(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document keys and word numbers within the document."""
        document = self.document[at]
        return self.keys[document], (at - self.first[document]).astype(np.int32)


def _lists(groups: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """One list for each run of equal ``groups``, from every column."""
    starts = arrays.group_starts(groups) if len(groups) else np.zeros(1, np.int64)
    return groups[starts[:-1]], [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x)) for x in columns]


def _repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of equal values side by side, earlier ones first, and how many equal ones come before each."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    return order, np.arange(len(values)) - np.maximum.accumulate(np.where(fresh, np.arange(len(values)), 0))


def _sketch_runs(slices: int):
    """The runs under which windows are counted, by slice. From a run's third occurrence in the batch on, its places are
    passed on as repeated: they come in rows of their own, with a negative slice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(arrays.byte_slices(batches, "text", BATCH_BYTES)):
            texts = _Texts(batch.column("text"), batch.column("key").to_numpy())
            if not texts.size:
                continue
            edge = np.zeros(WINDOW - RUN, np.uint64)
            largest = _slide(np.concatenate([edge, texts.smallest, edge]), WINDOW - RUN + 1, np.maximum)
            at = np.flatnonzero(largest == texts.runs)
            order, before = _repeats(texts.runs[at])
            at, frequent = at[order], before >= 2
            part = (texts.runs[at] % np.uint64(slices)).astype(np.int64)
            part[frequent] = -1 - texts.keys[texts.document[at[frequent]]] % 1009
            order = np.lexsort((at, part))
            at, part = at[order], part[order]
            groups, lists = _lists(part, (texts.runs[at] >> np.uint64(32)).astype(np.uint32).view(np.int32), *texts.places(at))
            yield pa.RecordBatch.from_arrays([pa.array(groups), *lists], ["slice", "cells", "keys", "starts"])

    return run


def _task(key, tasks: int):
    """The task that a document is dealt to; ``key`` is a column or an array."""
    mixed = (F.pmod(key, F.lit(2**31 - 1)) if isinstance(key, Column) else key % (2**31 - 1)) * 1103515245
    return F.pmod(F.shiftright(mixed, 16), F.lit(tasks)).cast("int") if isinstance(key, Column) else ((mixed >> 16) % tasks).astype(np.int32)


def _by_task(keys: np.ndarray, starts: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Places in one row for each task that holds their documents."""
    task = _task(keys, tasks)
    order = np.argsort(task, kind="stable")
    groups, lists = _lists(task[order], keys[order], starts[order])
    return pa.RecordBatch.from_arrays([pa.array(groups), *lists], ["task", "keys", "starts"])


def _flat(rows: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(x.flatten().to_numpy(zero_copy_only=False) for x in rows[name].chunks)])


def _slices(rows: pa.Table) -> Iterator[pa.Table]:
    starts = arrays.group_starts(rows["slice"].to_numpy())
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        yield rows.slice(start, end - start)


def _repeated_runs(part: pa.Table) -> np.ndarray:
    """Add up the sketches of all batches in one slice; the places of runs counted twice or more."""
    cells = _flat(part, "cells").astype(np.int32).view(np.uint32)
    repeated = np.ones(len(cells), bool)
    for cell in (cells % CELLS, (cells * np.uint32(0x9E3779B1)) % CELLS):
        counts = np.zeros(CELLS, np.uint32)
        np.add.at(counts, cell, 1)
        repeated &= counts[cell] >= 2
    return np.flatnonzero(repeated)


def _chosen(choose: Callable[[pa.Table], np.ndarray], tasks: int):
    """From every slice the places that ``choose`` names, and all that were passed on."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.complete_groups(batches, "slice"):
            for part in _slices(rows):
                keys, starts = _flat(part, "keys").astype(np.int64), _flat(part, "starts").astype(np.int32)
                if part["slice"][0].as_py() >= 0:
                    at = choose(part)
                    keys, starts = keys[at], starts[at]
                if len(keys):
                    yield _by_task(keys, starts, tasks)

    return run


def _with_places(batches: Iterable[pa.RecordBatch], once: bool = False) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Texts in batches, with the found places of these texts: row numbers and word numbers. A task has
    all places of its documents first, then the texts by key. Rows with equal keys hold equal texts; of these, ``once`` leaves the first."""
    found, keys, starts, last = [], None, None, None
    for whole in batches:
        is_text = whole.column("key").is_valid()
        places = whole.filter(pc.invert(is_text))
        if places.num_rows:
            found.append((places.column("keys").flatten().to_numpy(), places.column("starts").flatten().to_numpy()))
        texts = whole.filter(is_text)
        if not texts.num_rows:
            continue
        if keys is None:
            keys = np.concatenate([np.zeros(0, np.int64), *(k for k, _ in found)])
            order = np.argsort(keys, kind="stable")
            keys, starts = keys[order], np.concatenate([np.zeros(0, np.int32), *(s for _, s in found)])[order]
            found.clear()
        if once:
            own = texts.column("key").to_numpy()
            fresh = np.ones(len(own), bool)
            fresh[1:], fresh[0] = own[1:] != own[:-1], own[0] != last
            last, texts = own[-1], texts.filter(pa.array(fresh))
        for batch in arrays.byte_slices([texts], "text", BATCH_BYTES):
            own = batch.column("key").to_numpy()
            here = slice(np.searchsorted(keys, own[0], "left"), np.searchsorted(keys, own[-1], "right"))
            row = np.searchsorted(own, keys[here], "left")
            copies = np.searchsorted(own, keys[here], "right") - row
            number = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            yield batch, np.repeat(row, copies) + number, np.repeat(starts[here], copies)


def _candidate_windows(slices: int):
    """Windows whose run is estimated repeated, by slice. Of equal ones in a batch the first travels; the others are
    passed on as repeated, with a negative slice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, document, start in _with_places(batches, once=True):
            texts = _Texts(batch.column("text"), batch.column("key").to_numpy())
            if not texts.size or not len(start):
                continue
            marked = np.full(len(texts.runs), _NONE)
            at = texts.first[document] + start
            marked[at] = texts.runs[at]
            at = np.flatnonzero((_slide(marked, WINDOW - RUN + 1, np.minimum) == texts.smallest) & (texts.smallest > 0))
            hashes = run_hashes(texts.words, WINDOW)[at]
            checks = run_hashes(arrays.span_hashes(_OTHER_BYTES[texts.data], *texts.spans), WINDOW)[at].astype(np.uint32)
            order, before = _repeats(hashes ^ checks)
            at, hashes, checks = at[order], hashes[order], checks[order]
            part = (hashes % np.uint64(slices)).astype(np.int64)
            later = before > 0
            part[later] = -1 - texts.keys[texts.document[at[later]]] % 1009
            order = np.lexsort((at, part))
            at, part, hashes, checks = at[order], part[order], hashes[order], checks[order]
            groups, lists = _lists(part, hashes.view(np.int64), checks.view(np.int32), *texts.places(at))
            yield pa.RecordBatch.from_arrays([pa.array(groups), *lists], ["slice", "hashes", "checks", "keys", "starts"])

    return run


def _later_windows(part: pa.Table) -> np.ndarray:
    """Group the windows of a slice exactly; the places of all but the earliest of equal ones."""
    keys, starts, hashes, checks = (_flat(part, name) for name in ("keys", "starts", "hashes", "checks"))
    order = np.lexsort((starts, keys, checks, hashes))
    hashes, checks = hashes[order], checks[order]
    return order[np.flatnonzero((hashes[1:] == hashes[:-1]) & (checks[1:] == checks[:-1])) + 1]


def _remove_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, document, start in _with_places(batches):
        texts = [(x or "").encode().split() for x in batch.column("text").to_pylist()]
        counts = np.array([len(x) for x in texts])
        first = np.concatenate([[0], np.cumsum(counts)])
        edges = np.zeros(first[-1] + 1, np.int64)
        np.add.at(edges, first[document] + start, 1)
        np.add.at(edges, first[document] + start + WINDOW, -1)
        kept = np.cumsum(edges)[:-1] == 0
        removed = counts - np.diff(np.concatenate([[0], np.cumsum(kept)])[first])
        text = [b" ".join(compress(words, kept[a:b].tolist()) if gone else words).decode()
                for words, a, b, gone in zip(texts, first[:-1].tolist(), first[1:].tolist(), removed.tolist())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(text, pa.string()), pa.array(counts), pa.array(removed)],
                                         ["row", "text", "n_words", "n_removed"])


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``key``, ``text`` and the other columns in ``row``. The key is the id; where that is missing
    or repeated it is a hash of id and text, above all plausible ids."""
    shared = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("shared"))
    shared = stored(shared, "shared-ids")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    rows = docs.select(others, F.col("text").cast("string").alias("text"))
    key = F.when(F.col("found"), F.shiftrightunsigned(F.xxhash64("row.doc_id", "text"), 2) + F.lit(1 << 62)).otherwise(F.col("row.doc_id"))
    joined = rows.join(shared.withColumn("found", F.lit(True)), F.col("row.doc_id").eqNullSafe(F.col("shared")), "left")
    return joined.select(key.cast("long").alias("key"), "text", "row")


def _beside(rows: DataFrame, found: DataFrame, tasks: int) -> DataFrame:
    """Each task's found places, then its texts by key."""
    both = rows.withColumn("task", _task(F.col("key"), tasks)).unionByName(found, allowMissingColumns=True)
    return both.repartitionById(tasks, F.col("task")).sortWithinPartitions("key")


def _dealt(parts: DataFrame, tasks: int) -> DataFrame:
    """Each slice in a task of its own while there are tasks enough: a task reads its lists at once."""
    return parts.repartitionById(tasks, F.pmod("slice", F.lit(tasks)).cast("int")).sortWithinPartitions("slice")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without words that lie in a window of 20 words found earlier, with ``n_words`` (before) and ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``. Words are split at ASCII white space and compared as they are; those kept are joined
    by one space. Earlier means a smaller ``doc_id``, or an earlier start in the same document. All
    windows are judged on the given texts, not on what is left of them. NULL counts as an empty text. Rows whose id is missing or
    shared come after all others, in the order of a hash; rows equal in id and text are one document.
    Earlier columns named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    rows = _keyed(docs)
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    slices = 1 + size // SLICE_BYTES
    tasks = min(slices, MOST_TASKS)
    runs = rows.select("key", "text").mapInArrow(_sketch_runs(slices), _RUNS)
    estimated = _dealt(runs, tasks).mapInArrow(_chosen(_repeated_runs, tasks), _FOUND)
    windows = _beside(rows.select("key", "text"), estimated, tasks).mapInArrow(_candidate_windows(slices), _WINDOWS)
    repeated = _dealt(windows, tasks).mapInArrow(_chosen(_later_windows, tasks), _FOUND)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, n_words long, n_removed long"
    return _beside(rows, stored(repeated, "repeated-windows"), tasks).mapInArrow(_remove_windows, schema).select("row.*", "text", "n_words", "n_removed")


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """What is left of each document after repeated passages are removed."""
    kept = remove_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
