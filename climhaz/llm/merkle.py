"""Merkle manifests: one hash stands for a whole table, and every row has a short proof.

Rows are hashed to leaves and ordered within their group. Three consecutive nodes make a
parent, up to one subroot for each group; the subroots make the root in the same way.

The tree grows in aligned blocks of 243 nodes. A block keeps each of its levels as one string
of hex digests, so nodes are fixed-width substrings: a run of three hashes to a parent, and
what flanks a node within its run is its sibling segment of the proof. The tops of the
blocks are the leaves of the next, much smaller tree. No step orders or holds a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climhaz.llm.storage import stored, table, with_places

LEVELS = 5  # levels hashed within one block
BLOCK = 3 ** LEVELS
_POWERS = "array(" + ", ".join(f"{3 ** i}L" for i in range(LEVELS + 1)) + ")"
_HEIGHT = "size(filter(array(" + ", ".join(f"{3 ** i}L" for i in range(39)) + "), p -> p < nodes))"
_PATH = "array<struct<before:string,after:string>>"

# the hex digests of a level's parents, as one string
_PARENTS = """array_join(transform(sequence(0, (length(element_at(done, -1)) - 1) div 192),
                                   run -> sha2(substring(element_at(done, -1), run * 192 + 1, 192), 256)), '')"""
_STRINGS = f"""aggregate(slice(array(1, 2, 3, 4, 5), 1, height), array(array_join(members.node, '')),
                         (done, i) -> array_append(done, {_PARENTS}))"""
# for node i of the block: what stands before and after it in its run, at each level
_SIBLINGS = f"""transform(slice(array(0, 1, 2, 3, 4), 1, height), l -> struct(
    substring(strings[l], int(i div {_POWERS}[l] div 3) * 192 + 1, int(i div {_POWERS}[l] % 3) * 64) AS before,
    substring(strings[l], int(i div {_POWERS}[l] + 1) * 64 + 1, int(2 - i div {_POWERS}[l] % 3) * 64) AS after))"""


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of the values as text, each as its UTF-8 length, a colon and the text; NULL as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run.before, node, run.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run.before, run.after)), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``family``, from 0, and its number of ``nodes``."""
    keys = ["family", *order]
    sorted_rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), "ordered-leaves")
    placed = with_places(sorted_rows, "place")
    families = stored(placed.groupBy("family").agg(F.min("place").alias("start"), F.count("*").alias("nodes")), "families")
    families = families.withColumnRenamed("family", "of")
    joined = placed.join(families, F.col("family").eqNullSafe(F.col("of")))
    return joined.withColumn("at", F.col("place") - F.col("start")).drop("place", "start", "of")


def _proofs(nodes: DataFrame) -> DataFrame:
    """``(family, row, node, top, proof)`` of every node, where ``nodes`` has ``family``, ``at``, ``nodes``, ``node`` and ``row``."""
    block = F.expr(f"at div {BLOCK}").alias("block")
    members = F.array_sort(F.collect_list(F.struct("at", "node", "row"))).alias("members")  # 243 at most
    blocks = nodes.groupBy("family", "nodes", block).agg(members)
    blocks = blocks.withColumn("height", F.least(F.expr(_HEIGHT), F.lit(LEVELS))).withColumn("strings", F.expr(_STRINGS))
    blocks = stored(blocks.withColumn("head", F.element_at("strings", -1)), "tree-blocks")
    largest = blocks.agg(F.max("nodes")).first()[0] or 0
    if largest <= BLOCK:
        blocks = blocks.withColumn("top", F.col("head")).withColumn("above", F.array().cast(_PATH))
    else:
        heads = blocks.select("family", F.col("block").alias("at"), F.expr(f"(nodes - 1) div {BLOCK} + 1").alias("nodes"),
                              F.col("head").alias("node"), F.struct("block").alias("row"))
        upper = _proofs(heads).select(F.col("family").alias("of"), F.col("row.block").alias("number"), "top", F.col("proof").alias("above"))
        blocks = blocks.join(upper, F.col("family").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    found = F.expr(f"inline(transform(members, (m, i) -> struct(m.row AS row, m.node AS node, concat({_SIBLINGS}, above) AS proof)))")
    return blocks.select("family", "top", found)


def merkle_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof`` for every row.

    ``leaves`` needs a digest ``leaf``. Rows ascend by ``order`` within each ``group``, groups by their name (both NULL
    first); rows that tie are ordered by ``leaf``. Equal rows each have a leaf. ``proof`` lists, from the
    leaf up to the root, the digests before and after the node in its run of three.
    An empty table gives an empty manifest. Earlier columns named subroot, root or proof are replaced.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    rows = stored(leaves.select(F.col(group).alias("family"), F.col(order).alias("key"), F.col("leaf").alias("node"), F.struct("*").alias("row")), "leaves")
    within = _proofs(_numbered(rows, ["key", "node"]).drop("key"))
    within = stored(within, "group-proofs")
    subroots = within.groupBy("family").agg(F.first("top").alias("node"))
    tops = subroots.select(F.lit(0).alias("family"), F.col("family").alias("name"), "node", F.struct(F.col("family").alias("name")).alias("row"))
    above = _proofs(_numbered(tops, ["name"]).drop("name"))
    above = stored(above.select(F.col("row.name").alias("name"), F.col("top").alias("root"), F.col("proof").alias("above")), "root-proofs")
    joined = within.join(above, F.col("family").eqNullSafe(F.col("name")))
    return joined.select("row.*", F.col("top").alias("subroot"), "root", F.concat("proof", "above").alias("proof"))


def verified_documents(spark, sf_dir: str) -> DataFrame:
    """A manifest of the documents table, and which documents still lead to its root after a lossy
    copy: every document with an even checksum of its id has lost its line breaks."""
    docs = table(spark, sf_dir, "documents")
    lossy = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    copied = F.when(lossy, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, F.col("text")).alias("leaf"), leaf_digest(*fields, copied).alias("copied"))
    proven = merkle_manifest(leaves, "source", "doc_id").withColumn("folded_root", fold(F.col("copied"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
