"""The corpus operators against brute force and exact round trips, on small made-up
rows with NULLs, empty and repeated texts, ties and clashing column names."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from climhaz.llm import mixing, near_duplicates, nearest, packing, secrets, token_counts, token_files, top_products, toxicity
from climhaz.llm.components import connected_components
from climhaz.llm.pretokens import PretokenEncoder
from climhaz.llm.storage import stored, with_places

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(spark, n=160):
    """Random words; every third text repeats an earlier one with a few words changed."""
    draw, texts = random.Random(4), []
    for i in range(n):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([1, 3, 30, 80, 400]))]
        if i % 3 == 2:
            words = draw.choice([x for x in texts if x]).split()
            for _ in range(draw.choice([0, 1, 2, 5])):
                words[draw.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += [None, "", " \n", "A b", "a\tB", "été " * 9000]
    rows = [(i * 7, text, "en", random.Random(i).choice(["a", "a", "b", None]), None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b").union(spark.sql("SELECT 900L, 901L UNION ALL SELECT NULL, 5L"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(300)}, 900: 900, 901: 900}


def test_near_duplicates_equal_brute_force(spark):
    docs = made_up_documents(spark)
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(docs.withColumn("component_id", F.lit("x")), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_sketches_estimate_similarity():
    x = np.random.default_rng(0).integers(0, 2**63, 1500, dtype=np.uint64)
    both = np.concatenate([np.sort(x[:1000]), np.sort(x[500:])])
    k = near_duplicates.set_sketches(both, np.array([0, 1000, 2000]))
    assert abs(near_duplicates.joint_similarity(k[:1], k[1:], np.array([1000]), np.array([1000]))[0] - 1 / 3) < 0.15


@pytest.mark.parametrize("lane", [4000, 3])
def test_vector_searches(spark, monkeypatch, lane):
    monkeypatch.setattr(top_products, "LANE_QUERIES", lane)
    x = np.round(10 * np.random.default_rng(1).normal(size=(400, 12)))
    x[50:90] = x[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, []), (402, [0.0] * 12), (403, [float("nan")] * 12), (404, [None] * 12), (405, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    want = {}
    for q in range(0, 400, 20):
        scores = {i: float(x[q] @ x[i]) for i in range(400) if i != q} | {402: 0.0}
        want[q] = sorted(scores, key=lambda i: (-scores[i], i))[:20]
    ask = F.col("vec_id").isin(list(want))
    found = {q: [r.vec_id for r in sorted(rows, key=lambda r: r.rank)] for q, rows in _by(top_products.top_products(vectors, ask), "query_id")}
    assert found == want
    near = {q: {r.vec_id for r in rows} for q, rows in _by(nearest.nearest_neighbours(vectors, ask), "query_id")}
    assert np.mean([len(near[q] & set(want[q])) / 20 for q in want]) >= 0.9


@pytest.mark.parametrize("n", [0, 1, 2, 15, 25, 50])
def test_small_tables_give_every_neighbour(spark, monkeypatch, n):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", 7)
    x = np.random.default_rng(n).normal(size=(n, 64))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    found = {q: [(r["rank"], r.vec_id) for r in sorted(rows, key=lambda r: r["rank"])] for q, rows in _by(nearest.nearest_neighbours(vectors, F.col("vec_id") % 5 == 0), "query_id")}
    assert set(found) == set(range(0, n, 5)) - ({0} if n == 1 else set())
    for q, rows in found.items():
        order = sorted(set(range(n)) - {q}, key=lambda i: -x[q] @ x[i])
        assert len(rows) == min(20, n - 1) and [rank for rank, _ in rows] == list(range(1, len(rows) + 1))
        assert n > 20 or [i for _, i in rows] == order


def _by(df, key):
    groups = {}
    for row in df.collect():
        groups.setdefault(row[key], []).append(row)
    return groups.items()


def test_toxic_words_are_learnt():
    draw = random.Random(2)
    texts, labels = [], []
    for i in range(900):
        words = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('lmnrs')}{draw.choice('aeiou')}" for _ in range(60)]
        if i % 3 == 0:
            words[5] = words[30] = draw.choice(["grobnik", "Zlurp!", "vexwort"])  # made-up insults
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.fit_toxicity(texts[:600], labels[:600], 1 / 3)
    score = toxicity.Scorer(model)(pa.array([*texts[600:], "", None]))
    assert np.mean((score[:300] >= 0.5) == np.array(labels[600:])) > 0.97 and (score[300:] < 0.5).all()


@pytest.mark.parametrize("insult, harmless", [
    (["preposterousgrob"], ["preposterousness"]),  # words that differ at the end only
    (["green", "pond"], ["pond", "green"]),  # a phrase of harmless words
    (list("林泥魚"), list("魚泥林")),  # a script without blanks
])
def test_whole_words_and_phrases_are_told_apart(insult, harmless):
    draw = random.Random(5)
    plain = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('lmnrs')}{draw.choice('aeiou')}" for _ in range(300)] + ["green", "pond", *"林泥魚"]

    def text(phrase):
        words = [draw.choice(plain) for _ in range(400)]
        words[390] = ("" if ord(phrase[0][0]) > 1000 else " ").join(phrase)  # made up, near the end of the text
        return " ".join(words)

    labels = [i % 2 for i in range(900)]
    texts = [text(insult if y else harmless) for y in labels]
    score = toxicity.Scorer(toxicity.fit_toxicity(texts[:600], labels[:600], 0.5))(pa.array(texts[600:]))
    assert np.mean((score >= 0.5) == np.array(labels[600:])) > 0.95


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    content = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, start = Tokenizer.from_str(content), 0
    odd = [(900_000 + i, text, "", "", 0) for i, text in enumerate(["it's 12\n\n  x", "漢字 ok", "''s don't've", "a b", " " * 9])]
    docs = made_up_documents(spark).union(spark.createDataFrame(odd, DOCS))
    shards = token_files.write_token_files(docs, content)
    found = {r.doc_id: r for r in token_files.token_file_index(shards).collect()}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[row.doc_id][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shard = shards.where("size(doc_ids) > 3").first().asDict()
    text = docs.where(F.col("doc_id") == shard["doc_ids"][3]).first().text
    assert token_files.document_ids(shard, 3).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_added_tokens_keep_their_ids():
    from tokenizers import Tokenizer

    content = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["plain text", "one<|endoftext|>two <|endoftext|>", "", None, "<|endof", "text|> 漢字<|endoftext|>", "<|endoftext|>", "end"]
    ids, counts = PretokenEncoder(content).encode(pa.array(texts))
    want = [Tokenizer.from_str(content).encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want and 50256 in want[1]


def test_trie_counts_equal_all_segmentations():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.5, "aba": -5.5, "▁": -1.0, "▁a": -2.0}

    def best(word):
        if not word:
            return (0.0, 0)
        options = [(s + p, n - 1) for i in range(1, len(word) + 1) if (p := scores.get(word[:i])) is not None for s, n in [best(word[i:])]]
        width = len(word[0].encode())
        s, n = best(word[1:])
        return max([*options, (s + width * token_counts.UNKNOWN, n - width)])

    trie, draw = token_counts.CountingTrie(scores), random.Random(3)
    for _ in range(300):
        word = "▁" + "".join(draw.choice("aabbé") for _ in range(draw.randrange(9)))
        assert trie.count(word) == -best(word)[1], word


def test_secrets_and_redaction(spark):
    # made-up credentials
    texts = ["token=token: abcdef1 x", "é PASSWORD = 'hunter22' and AKIA" + "Q" * 16, "0" * 24 + "g" + "f" * 23, "api_key:secret=deadbeef" + "0" * 20, None, "", "secret=abc"]
    docs = spark.createDataFrame([(i if i != 1 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = secrets.find_secrets(docs).withColumn("clean", secrets.redact(F.col("text"), F.col("secrets"))).collect()
    base = [(re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
            (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    for row in found:
        want = sorted((m.start(), place, m.end()) for place, (rule, right) in enumerate(base) for m in rule.finditer(row.text or "") if right(m))
        assert [(s.start, s.place, s.end) for s in row.secrets] == want
        assert (row.clean == row.text) == (not want)
    assert secrets.trigram_query(secrets.HEX.pattern) == [] and secrets.trigram_query("ab?[0-9]+cd") == []
    assert secrets.trigram_query("x(foo|bars)[0-9]+end") == [frozenset({"xba", "bar", "ars", "end"}), frozenset({"end", "xfo", "foo"})]


@pytest.mark.parametrize("weights, cycle", [
    ([1 / 3] + [2 / 3 / 150] * 150, 40), ([0.5, 0.2503, 0.1249, 0.1248], 100), ([50, 31, 12, 7], 10), ([1.0], 30), ([0.9, 0.0999, 0.0001], 64),
])
def test_sources_stay_within_a_block_of_their_exact_share(spark, weights, cycle):
    sources = [None, *(f"s{i:03}" for i in range(1, len(weights)))]
    blocks = {s: int(1500 * w / sum(weights)) + 1 + 7 * (i % 3) for i, (s, w) in enumerate(zip(sources, weights))}
    totals = spark.createDataFrame([(s, float(w), blocks[s]) for s, w in zip(sources, weights)], "source string, weight double, blocks long")
    rows = sorted(mixing.schedule(totals, cycle).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(sum(blocks.values())))
    taken, share = Counter(), dict.fromkeys(sources, 0.0)
    for row in rows:
        assert row.block == taken[row.source]
        taken[row.source] += 1
        slot = 1.0
        while slot > 1e-9:  # a slot is shared by the sources that have blocks left, as long as each of them lasts
            lasting = {s: w for s, w in zip(sources, weights) if blocks[s] - share[s] > 1e-9}
            step = min([slot / sum(lasting.values()), *((blocks[s] - share[s]) / w for s, w in lasting.items())]) if lasting else 0
            if not lasting:
                break
            for s, w in lasting.items():
                share[s] += w * step
            slot -= step * sum(lasting.values())
        assert all(abs(taken[s] - share[s]) < 1 + 1e-5 for s in sources)
    assert taken == blocks


def test_cycles_do_not_change_the_mix(spark):
    totals = spark.createDataFrame([(f"s{i}", 1.0 / (i + 1) ** 2, 900 // (i + 1)) for i in range(12)], "source string, weight double, blocks long")
    assert sorted(map(tuple, mixing.schedule(totals, 25).collect())) == sorted(map(tuple, mixing.schedule(totals, 100_000).collect()))
    assert mixing.schedule(totals.limit(0)).isEmpty()


def test_mixing_keeps_every_document(spark):
    docs = made_up_documents(spark)
    mixed = mixing.mix_sources(docs.withColumn("mix_block", F.lit("x")), weights={"a": 1.0, "b": 3.0}, block_size=500)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in docs.collect())


def test_packing_keeps_conflicts_apart(spark):
    docs = made_up_documents(spark)
    pieces = packing.pack_documents(docs, capacity=2000).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    total, used = Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p.bin_id, p.bin_offset)):
        assert p.bin_offset == used[p.bin_id]
        used[p.bin_id] += p.length
        total[p.doc_id] += p.length
    assert max(used.values()) <= 2000 and total == Counter({r.doc_id: len((r.text or "").encode()) for r in docs.collect()})
    held = Counter((p.bin_id, source[p.doc_id]) for p in pieces if source[p.doc_id])
    assert max(held.values()) == 1


def test_packed_sequences_hold_no_near_copies(spark, tmp_path):
    docs = made_up_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    held = Counter((r.bin_id, group[r.doc_id]) for r in packing.packed_documents(spark, str(tmp_path)).where("length > 0").collect())
    repeated = Counter(group.values())
    assert max(n for (_, g), n in held.items() if repeated[g] > 1) == 1 < max(repeated.values())


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, tmp_path, empty):
    docs = made_up_documents(spark).where(F.lit(not empty))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = near_duplicates.near_duplicates(docs).where("kept").count()
    assert packed.select("doc_id").distinct().count() == kept


def test_sequences_follow_the_order_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 50)
    rows = [(i, f"{i} " * 700, "en", "a" if i < 300 else "b", 0) for i in range(400)]
    mixed = stored(corpus_pipeline.mix(spark, spark.createDataFrame(rows, DOCS).repartition(7), ""), "mixed")
    places = {r.doc_id: r.place for r in with_places(mixed, "place").collect()}
    order = sorted(mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect(), key=lambda r: (r.mix_position, r.mix_order, r.doc_id))
    assert [r.doc_id for r in order] == sorted(places, key=places.get) and sorted(places.values()) == list(range(400))
    packed = sorted(corpus_pipeline.pack(spark, mixed, "").collect(), key=lambda r: r.bin_id)
    assert [places[r.doc_id] // 50 for r in packed] == sorted(places[r.doc_id] // 50 for r in packed)
    begins = [places[r.doc_id] for r in packed if r.bin_offset == 0]
    assert begins == sorted(begins)


def test_pipeline_keeps_texts_under_a_repeated_id(spark):
    long_text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, long_text), (5, long_text), (5, "another text under the same id"), (5, "another text under the same id"), (None, "no id at all here"), (None, long_text)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted({t for _, t in rows})


def test_mix_order_does_not_depend_on_lanes(spark, monkeypatch):
    docs = made_up_documents(spark)
    few = sorted(map(tuple, mixing.mix_sources(docs).select("doc_id", "mix_position", "mix_order").collect()))
    monkeypatch.setattr(mixing, "LANE_ROWS", 1)
    assert sorted(map(tuple, mixing.mix_sources(docs).select("doc_id", "mix_position", "mix_order").collect())) == few
