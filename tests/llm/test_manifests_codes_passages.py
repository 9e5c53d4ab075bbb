"""Merkle manifests, vector codes and removal of repeated passages against plain
versions, on small made-up rows with NULLs, repeated rows, ties and clashing column names."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from climhaz.llm import merkle, repeated_passages, vector_codes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of digests and the siblings of each, in runs of three."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    root, above = plain_tree([sha(*run) for run in runs])
    return root, [[("".join(runs[i // 3][:i % 3]), "".join(runs[i // 3][i % 3 + 1:])), *above[i // 3]] for i in range(len(nodes))]


@pytest.mark.parametrize("sizes", [{"b": 800, "a": 27, "é": 1, None: 4}, {"only": 1}, {}])
def test_manifest_equals_plain_tree(spark, tmp_path, sizes):
    draw, rows = random.Random(1), []
    for source, n in sizes.items():
        rows += [(draw.randrange(10**9), draw.choice([None, "", "a\nb", "é\n" * 500, "plain"]), draw.choice(["en", None]), source, draw.choice([None, 5])) for _ in range(n)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in merkle.verified_documents(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)

    def leaf(row, text):
        i, _, lang, source, n = row
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))

    groups = [sorted(r for r in rows if r[3] == s) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [plain_tree([leaf(r, r[1]) for r in group]) for group in groups]
    root, above = plain_tree([top for top, _ in trees]) if trees else (None, [])
    for group, (top, proofs), rest in zip(groups, trees, above):
        for row, proof in zip(group, proofs):
            lossy = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None
            node = leaf(row, row[1].replace("\n", "") if lossy else row[1])
            for before, after in [*proof, *rest]:
                node = sha(before, node, after)
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf(row, row[1]), top, root)
            assert got.proof_sha256 == sha(*(b + a for b, a in [*proof, *rest]))
            assert (got.folded_root, got.verified) == (node, node == root)


def test_manifest_keeps_repeated_rows_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, "a", "x")] * 3 + [(None, "a", "y"), (1, None, "z")], "id long, family string, root string")
    found = merkle.merkle_manifest(rows.withColumn("leaf", merkle.leaf_digest(F.col("id"), F.col("root"))).withColumn("at", F.lit(0)), "family", "id")
    assert found.count() == 5 and found.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def plain_codes(x, parts, entries, rounds):
    x = np.floor(4096 * x).astype(int).reshape(len(x), parts, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = ((x[:, :, None] - book[None]) ** 2).sum(axis=3)
        own = squares.argmin(axis=2)
        if step < rounds:
            for p in range(parts):
                for e in set(own[:, p].tolist()):
                    book[p, e] = x[own[:, p] == e, p].sum(axis=0) // (own[:, p] == e).sum()
    return ["".join(f"{i:02x}" for i in row) for row in own], squares.min(axis=2).sum(axis=1), book


@pytest.mark.parametrize("n", [700, 9])
def test_vector_codes_equal_plain_rounds(spark, tmp_path, n):
    x = np.random.default_rng(3).normal(size=(n, 16)).astype(np.float32)
    x[5:9] = x[4]  # ties between entries
    bad = [(n + 1, None, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] * 16, 1), (n + 4, [], 1)]
    rows = [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(x)]
    odd = [(n + 5, [1.0] * 3, 7), (n + 6, [1e30] * 16, 7)]
    spark.createDataFrame(rows + bad + odd, "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, book = plain_codes(x.astype(float), 8, 16, 6)
    found = {r.vec_id: r for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(n), n + 5, n + 6} and found[n + 5].code is None and found[n + 6].error is None
    assert [(found[i].code, found[i].error) for i in range(n)] == list(zip(codes, errors.tolist()))
    assert all(found[i].label_error == errors[i % 3::3].sum() for i in range(n))
    assert found[0].codebooks_sha256 == sha(",".join(map(str, book.reshape(-1).tolist())))


def test_vector_codes_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<double>, code int, row int")
    assert vector_codes.compress_vectors(empty)[0].columns == ["vec_id", "row", "code", "error"]
    assert vector_codes.compress_vectors(empty)[0].count() == 0


def plain_removal(texts):
    """Kept words and removed counts by document, in the order of ids."""
    seen, result = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = np.zeros(len(words), bool)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            gone[s:s + 20] |= window in seen
            seen.add(window)
        result[i] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return result


@pytest.fixture(params=[(8_000_000, 64_000_000, 1 << 24), (3000, 20_000, 1 << 24), (3000, 20_000, 64)])
def sizes(request, monkeypatch):
    """Whole tables in one batch; many small batches and slices; a sketch so full that it lets everything through."""
    for name, value in zip(("BATCH_BYTES", "SLICE_BYTES", "CELLS"), request.param):
        monkeypatch.setattr(repeated_passages, name, value)


def test_removal_equals_plain_search(spark, sizes):
    draw = random.Random(8)
    fresh = lambda n: [f"w{draw.randrange(500)}" for _ in range(n)]
    passages, texts = [fresh(n) for n in (19, 20, 21, 60)], {}
    for i in range(250):
        words = [w for _ in range(draw.randrange(4)) for w in fresh(draw.randrange(40)) + draw.choice([*passages, []])]
        texts[i * 3] = draw.choice([" ", "\n\t"]).join(words)
    texts |= {5: None, 7: "", 8: "a " * 90, 11: "é b " * 40, 10_000: texts[30], 10_001: texts[30] + " end", 10_002: "W1 " * 20, 10_004: "w1 " * 20}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_words int").repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeated_passages(docs.withColumn("key", F.lit(1))).collect()}
    assert found == plain_removal(texts)


def test_removal_under_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (None, text), (None, "short"), (4, text), (4, text), (4, "x " + text), (None, None)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 0, 0), (0, 1, 0), (0, 30, 30), (1, 30, 0), (4, 30, 30), (4, 30, 30), (4, 31, 30)]
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
