"""Secrets in texts by a trigram inverted index.

Each rule's regular expression implies a Boolean query of trigrams: every match
contains all trigrams of at least one alternative. The index lists the documents of
each such trigram. Intersecting these postings gives the candidates of a rule, whose
texts the expression then verifies. A rule without mandatory trigrams scans all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climhaz.llm.storage import stored, table

MOST_ALTERNATIVES = 64  # of a trigram query; a rule with more scans all texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match of ``pattern`` counts if group ``value`` of it has
    ``least`` characters or more. The first ``groups`` groups are the pattern's own."""

    kind: str
    pattern: str
    least: int = 1
    value: int = 0


ASSIGNMENT = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----")
WEB_TOKEN = Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
RULES = (ASSIGNMENT, ACCESS_KEY, HEX, PRIVATE_KEY, WEB_TOKEN)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains in
    full; an empty list if some match may have none."""
    def join(found: list[tuple[str, ...]], more: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        return [(*a[:-1], a[-1] + b[0], *b[1:]) for a in found for b in more]

    def runs(items) -> list[tuple[str, ...]]:
        """Each alternative's literal runs; what may stand between two runs is unknown."""
        found = [("",)]
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                more = [(chr(value).lower(),)]
            elif name == "SUBPATTERN":
                more = runs(value[-1])
            elif name == "BRANCH":
                more = [x for branch in value[1] for x in runs(branch)]
            elif name == "AT":
                more = [("",)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                more = [("",), *runs(value[2])]
            elif name == "MAX_REPEAT" and value[0] > 0:
                more = join(runs(value[2]), [("", "")])
            else:
                more = [("", "")]
            found = join(found, more)
            if len(found) > MOST_ALTERNATIVES:
                return [("", "")]
        return found

    queries = {frozenset(run[i:i + 3] for run in x for i in range(len(run) - 2)) for x in runs(re._parser.parse(pattern))}
    return [] if frozenset() in queries else sorted(queries, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, kinds)``: documents whose postings satisfy a rule's trigram query."""
    spark = docs.sparkSession
    queries = [(rule.kind, i, gram, len(grams)) for rule in rules for i, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    if not queries:
        return docs.select("doc_id", F.array(F.lit("")).alias("kinds")).limit(0)
    grams = F.array(*[F.lit(x) for x in sorted({q[2] for q in queries})])
    lowered = docs.where("text IS NOT NULL").select("doc_id", F.lower("text").alias("text"))
    postings = lowered.select("doc_id", F.explode(F.filter(grams, lambda g: F.contains("text", g))).alias("gram"))
    wanted = F.broadcast(spark.createDataFrame(queries, "kind string, option int, gram string, size int"))  # as long as the rules
    met = postings.join(wanted, "gram").groupBy("doc_id", "kind", "option").agg(F.countDistinct("gram").alias("n"), F.first("size").alias("size"))
    return met.where("n = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _matches(rule: Rule, text: Column, place: int) -> Column:
    r"""A rule's spans in a text. ``\G`` starts each search where the last match ended; the
    text skipped before a match and the match itself give the positions."""
    pattern = F.lit(rf"\G((?s:.*?))({rule.pattern})")
    part = lambda group: F.regexp_extract_all(text, pattern, F.lit(group))
    pieces = F.zip_with(part(1), F.zip_with(part(2), part(2 + rule.value), lambda m, v: F.struct(F.length(m).alias("m"), F.length(v).alias("v"))),
                        lambda gap, x: F.struct(F.length(gap).alias("gap"), x.m.alias("m"), x.v.alias("v")))
    empty = F.expr("CAST(array() AS array<struct<start:int,place:int,kind:string,end:int>>)")
    span = lambda s, x: F.struct((s.at + x.gap).alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), (s.at + x.gap + x.m).alias("end"))
    step = lambda s, x: F.struct((s.at + x.gap + x.m).alias("at"),
                                 F.when(x.v >= rule.least, F.concat(s.found, F.array(span(s, x)))).otherwise(s.found).alias("found"))
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s.found)
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: all spans (start, place, kind, end) in order of start, then
    of the rules; positions count characters and the end is exclusive.

    ``docs`` needs ``doc_id`` and ``text``. NULL and empty texts have no spans; rows
    without an id are verified by every rule. Candidates are written first, so the join knows
    their size and moves no text while they are few.
    """
    source = docs.drop("secrets")
    found = stored(candidates(source.select("doc_id", "text"), rules), "secret-candidates")
    found = found.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds"))
    joined = source.join(found, source.doc_id == found._id, "left")
    text, spans = F.col("text"), []
    for place, rule in enumerate(rules):
        matches = _matches(rule, text, place)
        if trigram_query(rule.pattern):
            chosen = F.array_contains("_kinds", rule.kind) | F.col("doc_id").isNull()
            matches = F.when(chosen, matches)
        spans.append(F.coalesce(matches, F.expr("CAST(array() AS array<struct<start:int,place:int,kind:string,end:int>>)")))
    return joined.withColumn("secrets", F.array_sort(reduce(F.concat, spans))).drop("_id", "_kinds")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda s, x: F.struct(
        F.greatest(s.at, x.end).alias("at"),
        F.when(x.start >= s.at, F.concat(s.out, F.substring(text, s.at + 1, x.start - s.at), F.lit(mark))).otherwise(s.out).alias("out"))
    rest = lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Numbers and places of secrets in every document."""
    found = find_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in (ASSIGNMENT, ACCESS_KEY, HEX)]
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("secrets", lambda x: x.kind.isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
