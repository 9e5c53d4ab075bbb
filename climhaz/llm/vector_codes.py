"""Vector codes: each part of a vector is replaced by the number of the nearest codebook entry.

Codebooks come from Lloyd's rounds in whole numbers, so results do not depend on the
order of rows or the number of tasks. A part is compared with all entries only when it may have
changed sides. For that, every part keeps a lower bound on its distance to all other entries and
the round in which the bound was taken. The codebooks of all rounds are kept, so a bound is
lowered by how far entries are now from where they were in that round: the norm of the sum
of their moves, never more than the sum of the norms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climhaz.llm.storage import stored, table
from climhaz.llm.vectors import matrix, usable

SCALE = 4096  # whole steps in a unit of a component
LARGEST = 4096.0  # magnitude of a component up to which squared distances fit 64 bits
BATCH = 4096


def bounded_assign(points: np.ndarray, history: np.ndarray, own: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> np.ndarray:
    """Assign each point to the nearest entry of the last codebook in ``history`` (rounds, entries, width), ties to
    the lower index, and return the squared distances. ``own``, ``bound`` and ``stamp`` are updated in place."""
    entries, now = history[-1], len(history) - 1
    moved = np.sqrt(((history - entries) ** 2).sum(axis=2, dtype=np.float64))  # by round and entry
    others = np.where(np.eye(len(entries), dtype=bool), -np.inf, moved[:, None, :]).max(axis=2)  # largest move of another entry
    distance = ((points - entries[own]) ** 2).sum(axis=1)
    reach = bound - others[stamp, own]
    doubtful = np.flatnonzero(~(np.sqrt(distance.astype(np.float64)) * (1 + 1e-6) + 1e-3 < reach))  # the margin covers rounding
    if len(doubtful):
        squares = ((points[doubtful, None, :] - entries[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        rows = np.arange(len(doubtful))
        own[doubtful], distance[doubtful] = nearest, squares[rows, nearest]
        squares[rows, nearest] = np.iinfo(np.int64).max
        bound[doubtful], stamp[doubtful] = np.sqrt(squares.min(axis=1).astype(np.float64)), now
    return distance


def _fixed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    raw = np.ascontiguousarray(rows)
    size = raw.itemsize * raw.shape[1]
    offsets = np.arange(len(raw) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(raw), [None, pa.py_buffer(offsets), pa.py_buffer(raw.reshape(-1))])


def _rows(column: pa.Array, kind: str) -> np.ndarray:
    """A writable matrix from binary values of equal size."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).copy()


_STATE = "points binary, own binary, bound binary, stamp binary, error long, sums array<long>"


def _round(history: np.ndarray):
    """One pass over all vectors. ``history`` holds codebooks by round, part, entry and position. Each task
    adds a row with the sums and numbers of its parts by entry."""
    _, parts, entries, width = history.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, names, kind = np.zeros((parts, entries, width + 1), np.int64), None, None
        for whole in batches:
            names, kind = whole.schema.names, whole.schema.field("row").type
            for batch in (whole.slice(i, BATCH) for i in range(0, whole.num_rows, BATCH)):
                n = batch.num_rows
                points = _rows(batch.column("points"), "<i4").astype(np.int64).reshape(n, parts, width)
                if len(history) == 1:
                    own, bound, stamp = np.zeros((n, parts), np.uint8), np.full((n, parts), -np.inf), np.zeros((n, parts), np.uint8)
                else:
                    own, bound, stamp = (_rows(batch.column(name), t) for name, t in (("own", "u1"), ("bound", "<f8"), ("stamp", "u1")))
                error = np.zeros(n, np.int64)
                for p in range(parts):
                    error += bounded_assign(points[:, p], history[:, p], own[:, p], bound[:, p], stamp[:, p])
                    for j in range(width):  # float sums of one batch stay below 2**53, so they are exact
                        sums[p, :, j] += np.bincount(own[:, p], points[:, p, j], entries).astype(np.int64)
                    sums[p, :, width] += np.bincount(own[:, p], minlength=entries)
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("points"), _fixed(own), _fixed(bound), _fixed(stamp),
                                                  pa.array(error), pa.nulls(n, pa.list_(pa.int64()))], names)
        if names:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), *[pa.nulls(1, pa.binary())] * 4, pa.nulls(1, pa.int64()),
                                              pa.array([sums.reshape(-1).tolist()], pa.list_(pa.int64()))], names)

    return run


def _whole_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            points = _fixed(np.floor(SCALE * matrix(batch.column("vector"))).astype("<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), points], ["row", "points"])


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (an entry number for each part, two hex digits each) and ``error`` (the squared distance in
    steps of 1/4096), and the codebooks as (part, entry, position).

    ``vectors`` needs ``vec_id`` and ``vector``; the vector is not carried along, and earlier columns named code or error are replaced.
    The ``entries`` smallest ids give the first codebooks (fewer rows: fewer entries). Rows whose vector is NULL, empty or holds
    NULL or non-finite components are left out. Code and error are NULL for vectors that differ in length from that of the
    smallest id, that cannot be cut into equal parts, or with components beyond ±4096.
    Only sums by entry reach the driver; the state of each round is a table in the checkpoint folder.
    """
    vectors = vectors.drop("code", "error").where(usable("vector"))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector").alias("size")).first()
    size = first.size if first and first["size"] % parts == 0 else 0
    fits = (F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != "vector"]).alias("row"), "vector", fits.alias("fits"))
    kind = rows.schema["row"].dataType.simpleString()
    misfits = rows.where("NOT fits").select("row.*", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    source = rows.where("fits").select("row", "vector")
    state = stored(source.mapInArrow(_whole_numbers, f"row {kind}, points binary"), "vector-parts")
    seeds = state.orderBy(F.col("row.vec_id").asc_nulls_last(), "points").limit(entries).collect()
    if not seeds:
        return misfits, np.zeros((parts, 0, 0), np.int64)
    book = np.stack([np.frombuffer(seed.points, "<i4") for seed in seeds]).astype(np.int64).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    history, schema = book[None], f"row {kind}, {_STATE}"
    empty = [F.lit(None).cast(t).alias(name) for name, t in (f.split(" ") for f in _STATE.split(", ")[1:])]
    state = state.select("row", "points", *empty)
    for number in range(rounds + 1):
        state = stored(state.mapInArrow(_round(history), schema), f"vector-codes-{number}")
        if number < rounds:
            history = np.concatenate([history, _updated(history[-1], state)[None]])
        state = state.where("sums IS NULL")
    width = F.expr(f"array_join(transform(sequence(1, {parts}), i -> lower(hex(substring(own, i, 1)))), '')")
    return state.select("row.*", width.alias("code"), "error").unionByName(misfits), history[-1]


def _updated(book: np.ndarray, state: DataFrame) -> np.ndarray:
    """The next codebooks: floors of the means; entries without parts stay."""
    sums = state.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "x"))
    totals = {row["at"]: int(row.x) for row in sums.groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect()}
    parts, entries, width = book.shape
    new = book.copy()
    for p in range(parts):
        for e in range(entries):
            start = (p * entries + e) * (width + 1)
            if count := totals[start + width]:
                new[p, e] = [totals[start + j] // count for j in range(width)]
    return new


def embedding_codes(spark, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors and the errors summed by label."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    coded, book = compress_vectors(vectors)
    coded = stored(coded, "embedding-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, book.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
