"""Licences of texts by TF-IDF cosine to notice templates, inherited along paths.

Windows of words of every text are compared with templates of licence notices and of
passages by which full licence texts are known. A file
without a notice takes the licence of the nearest directory above it that
has a licence file (named LICENSE, COPYING or NOTICE). Where a corpus keeps no file names, a
text that is mainly a notice or a licence is the licence file of its directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climhaz.llm import arrays
from climhaz.llm.storage import stored, table

LEAST_COSINE = 0.7

GENERAL, FAMILY, EXACT = range(3)  # how much a notice tells; the most telling one in a text names its licence


@dataclass(frozen=True)
class Template:
    """Wording by which a licence is announced, or by which its full text is known."""

    licence: str
    text: str
    rank: int = EXACT
    full: int = 0  # words of the full licence text that the passage belongs to, about


def _templates() -> list[Template]:
    gnu = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
    named = [("MIT", "the MIT License"), ("ISC", "the ISC License"), ("Zlib", "the zlib License"), ("CC0-1.0", "CC0 1.0"),
             ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"),
             ("LGPL-2.0", "the GNU Library General Public License, version 2")]
    named += [(f"{short}-{v}.0", f"the {name}, version {v}") for short, name in gnu.items() for v in (1, 2, 3) if (short, v) != ("LGPL", 1)]
    named += [(f"{short}-{v}.0", f"the {short}v{v}") for short in gnu for v in (2, 3)]
    named += [("LGPL-2.1", f"the {gnu['LGPL']}, version 2.1"), ("LGPL-2.1", "the LGPLv2.1")]
    for short, name, versions in (("Apache", "Apache License", ("1.1", "2.0", "2")), ("MPL", "Mozilla Public License", ("1.1", "2.0")),
                                  ("EPL", "Eclipse Public License", ("1.0", "2.0")), ("BSL", "Boost Software License", ("1.0",)), ("Artistic", "Artistic License", ("1.0", "2.0"))):
        named += [(f"{short}-{v if '.' in v else v + '.0'}", f"the {name}, {word} {v}") for v in versions for word in ("version", "v.")]
    for kind in ("", "-NC", "-SA", "-ND", "-NC-SA", "-NC-ND"):
        long = kind.replace("NC", "NonCommercial").replace("SA", "ShareAlike").replace("ND", "NoDerivatives")
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            named += [(f"CC-BY{kind}-{v}", f"CC BY{kind} {v}"), (f"CC-BY{kind}-{v}", f"a Creative Commons Attribution{long} {v} International License")]
    found = [Template(licence, f"{verb} under {name}") for licence, name in named for verb in ("licensed", "released")]
    found += [Template(short, f"{verb} under the {name}", FAMILY) for short, name in gnu.items() for verb in ("licensed", "released")]
    found += [Template(licence, f"SPDX-License-Identifier: {licence}") for licence in dict.fromkeys(licence for licence, _ in named)]
    for licence, v in (("GPL-2.0", "2"), ("GPL-3.0", "3"), ("LGPL-2.1", "2.1"), ("LGPL-3.0", "3"), ("AGPL-3.0", "3")):
        found.append(Template(licence, f"under the terms of the {gnu[licence.split('-')[0]]} as published by the Free Software Foundation, either version {v} of the License"))
    return found + [
        Template("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", full=2900),
        Template("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", full=5600),
        Template("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", full=4300),
        Template("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", full=1100),
        Template("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", full=5500),
        Template("Apache-2.0", "Apache License Version 2.0, January 2004", full=1500),
        Template("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions", full=2400),
        Template("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
        Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", full=165),
        Template("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", full=115),
        Template("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", FAMILY, 190),
        Template("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", full=220),
        Template("Unlicense", "This is free and unencumbered software released into the public domain", full=210),
        Template("proprietary", "All rights reserved", GENERAL),
    ]


TEMPLATES = _templates()

# Words that tell licences apart: a notice has all those of its template. It has none of
# the second kind that the template lacks, as they name another licence.
TELLING = """under spdx mit isc zlib cc0 bsd gnu gplv2 gplv3 lgplv2 lgplv3 agplv2 agplv3 gpl lgpl agpl apache mozilla mpl eclipse epl boost bsl artistic
cc by creative attribution 0 1 2 3 4 5 permission charge fee redistribution endorse unencumbered rights reserved""".split()
OTHER_LICENCE = "lesser library affero nc sa nd noncommercial sharealike noderivatives".split()

_PLAIN = np.full(256, 0x20, np.uint8)  # letters and digits stay, line breaks too
_PLAIN[[10, *range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = [10, *range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]
_PLAIN[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the number of its text."""
    data, offsets = arrays.text_bytes(column)
    plain = _PLAIN[data]
    starts, ends = arrays.word_spans(plain, offsets)
    return arrays.span_hashes(plain, starts, ends), np.searchsorted(offsets, starts, "right") - 1


_hashes, _template = _words(pa.array([t.text for t in TEMPLATES]))
VOCABULARY = np.unique(_hashes)
COUNTS = np.zeros((len(TEMPLATES), len(VOCABULARY)))
np.add.at(COUNTS, (_template, np.searchsorted(VOCABULARY, _hashes)), 1)
_TELLING, _OTHER = (np.isin(VOCABULARY, _words(pa.array([" ".join(words)]))[0]) for words in (TELLING + OTHER_LICENCE, OTHER_LICENCE))
NEEDED = [np.flatnonzero((row > 0) & _TELLING) for row in COUNTS]
BARRED = [(row == 0) & _OTHER for row in COUNTS]


def _in_vocabulary(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(VOCABULARY, hashes), len(VOCABULARY) - 1)
    return at, VOCABULARY[at] == hashes


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.byte_slices(batches, "text"):
        hashes, doc = _words(batch.column("text"))
        at, known = _in_vocabulary(hashes)
        pairs = np.unique(doc[known] * len(VOCABULARY) + at[known])
        seen = np.bincount(pairs % len(VOCABULARY), minlength=len(VOCABULARY))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen.astype(np.int64))], ["word", "n"])


def _similar_windows(code: np.ndarray, last: np.ndarray, first: np.ndarray, places: np.ndarray, k: int, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and cosines of the windows, as long as template k, that hold its telling words and
    one of the words at ``places``. ``first`` and ``last`` bound the text of each word."""
    size, n = int(COUNTS[k].sum()), len(VOCABULARY)
    starts = np.unique(np.maximum(places[:, None] - np.arange(size), first[places][:, None]))
    at = starts[:, None] + np.arange(size)
    words = np.where(at < last[starts][:, None], code[np.minimum(at, len(code) - 1)], n + 1)  # n + 1: beyond the text
    for need in NEEDED[k]:
        right = (words == need).any(axis=1)
        starts, words = starts[right], words[right]
    right = ~np.append(BARRED[k], [False, False])[words].any(axis=1)
    starts, words = starts[right], words[right]
    template = COUNTS[k] * weight
    dot = np.append(template * weight, [0, 0])[words].sum(axis=1)
    repeats = np.where(words < n, (words[:, :, None] == words[:, None, :]).sum(axis=2), 1)
    norm = (np.append(weight, [weight.max(), 0])[words] ** 2 * repeats).sum(axis=1)
    return starts, dot / np.sqrt(norm * (template ** 2).sum())


def _best_notice(weight: np.ndarray):
    """The most telling and then most similar notice of each text. Windows of words are
    compared, wherever lines break. Words that no template has weigh as much as the rarest one that some has."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.byte_slices(batches, "text"):
            hashes, doc = _words(batch.column("text"))
            at, known = _in_vocabulary(hashes)
            code = np.where(known, at, len(VOCABULARY))
            bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            first, last = bounds[doc], bounds[doc + 1]
            by_word = np.argsort(code, kind="stable")
            edges = np.searchsorted(code[by_word], np.arange(len(VOCABULARY) + 1))
            best = [(0, 0.0, 0, -1)] * batch.num_rows  # rank + 1, cosine, words, template
            for k, needed in enumerate(NEEDED):
                rarest = min(needed, key=lambda word: edges[word + 1] - edges[word])
                places = by_word[edges[rarest]:edges[rarest + 1]]
                for i in range(0, len(places), 500):
                    starts, cosine = _similar_windows(code, last, first, places[i:i + 500], k, weight)
                    for owner, c in zip(doc[starts].tolist(), np.round(cosine, 9).tolist()):
                        best[owner] = max(best[owner], (TEMPLATES[k].rank + 1 if c >= LEAST_COSINE else 0, c, int(COUNTS[k].sum()), k))
            names = [TEMPLATES[k].licence if rank else None for rank, _, _, k in best]
            mainly = [rank > 0 and 2 * max(size, TEMPLATES[k].full) >= words for (rank, _, size, k), words in zip(best, np.diff(bounds).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("path"), pa.array(names, pa.string()), pa.array([c for _, c, _, _ in best], pa.float64()),
                 pa.array(mainly, pa.bool_())], ["doc_id", "path", "notice", "cosine", "mainly"])

    return run


def find_licences(docs: DataFrame, path: Column, file_names: bool = True) -> DataFrame:
    """``(doc_id, path, notice, cosine, licence, licence_from)`` for every row: the notice found in its text,
    and the licence that holds, with the directory it is inherited from or NULL.

    ``docs`` needs ``doc_id`` and ``text``. NULL and empty texts have no notice; a NULL path inherits nothing.
    If a directory has several licence files, the first name in order decides. Without ``file_names`` in the
    paths, licence files are known by their texts.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), path.cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    seen = {r.word: r.n for r in rows.select("text").mapInArrow(_frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = docs.count()
    weight = np.log((1 + total) / (1 + np.array([seen.get(i, 0) for i in range(len(VOCABULARY))]))) + 1
    found = stored(rows.mapInArrow(_best_notice(weight), "doc_id long, path string, notice string, cosine double, mainly boolean"), "notices")

    found = found.withColumn("folder", F.regexp_extract("path", "^(.*)/[^/]*$", 1))
    grants = F.col("mainly") if not file_names else F.regexp_extract("path", "([^/]*)$", 1).rlike(r"(?i)^(licen[sc]e|copying|notice)(\..*)?$")
    granted = found.where(grants & F.col("notice").isNotNull()).groupBy(F.col("folder").alias("above"))
    granted = granted.agg(F.min_by("notice", "path").alias("granted"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = found.where("folder IS NOT NULL").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = ancestors.join(granted, "above").groupBy("folder").agg(F.max_by(F.struct("above", "granted"), F.length("above")).alias("near"))
    inherits = F.col("notice").isNull()
    return found.join(nearest, "folder", "left").select(
        "doc_id", "path", "notice", "cosine", F.coalesce("notice", "near.granted").alias("licence"), F.when(inherits, F.col("near.above")).alias("licence_from"))


def page_paths(url: Column) -> Column:
    """Host and path of a web address, without its query and fragment; NULL for anything else."""
    path = F.regexp_extract(url, r"^(?i:https?)://([^/?#]+(?:/[^?#]*)?)", 1)
    return F.when(path != "", F.when(path.contains("/"), path).otherwise(F.concat(path, F.lit("/"))))


def page_text(html: Column) -> Column:
    """The text of a web page, with a blank in place of scripts, styles and tags."""
    return F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " "), "<[^>]*>", " ")


def corpus_licences(spark, sf_dir: str) -> DataFrame:
    """Licences of all documents and all web pages (``origin`` tells them apart, ``doc_id`` is the page's id there). Pages
    inherit the licence files of their sites along their addresses; documents have no paths, so they inherit nothing."""
    docs = find_licences(table(spark, sf_dir, "documents"), F.lit(None))
    pages = table(spark, sf_dir, "pages").select(F.col("page_id").alias("doc_id"), "url", page_text(F.col("html")).alias("text"))
    pages = find_licences(pages, page_paths(F.col("url")))
    return docs.withColumn("origin", F.lit("documents")).unionByName(pages.withColumn("origin", F.lit("pages")))
