"""Licence notices in made-up files, and their inheritance along paths."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from climhaz.llm import licences
from climhaz.llm.licences import find_licences


def test_notices_and_inheritance(spark):
    files = {
        "a/LICENSE": "Some project\nReleased under the MIT License.",
        "a/b/c/code.py": "x = 1",
        "a/b/own.py": "line\nLicensed under the Apache License, Version 2.0.\nline",
        "a/d/COPYING.txt": "All rights reserved.",
        "a/d/e/f.txt": None,
        "other/f.txt": "the license of this work is under discussion, all of it",
        "top.txt": "",
    }
    docs = spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(files.items())], "doc_id long, path string, text string")
    found = {r.path: (r.licence, r.licence_from) for r in find_licences(docs, F.col("path")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None), "a/b/c/code.py": ("MIT", "a"), "a/b/own.py": ("Apache-2.0", None),
        "a/d/COPYING.txt": ("proprietary", None), "a/d/e/f.txt": ("proprietary", "a/d"), "other/f.txt": (None, None), "top.txt": (None, None),
    }
    assert find_licences(docs.limit(0), F.col("path")).isEmpty()


def test_versions_and_notices_inside_lines(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n Copyright (C) 1989, 1991": "GPL-2.0",
        "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 3 of the License, or": "GPL-3.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "ISC",
        "All rights reserved. Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "BSD-2-Clause",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "All rights reserved.": "proprietary", "we discuss the MIT License today": None,
    }
    filler = "many other words stand on the same line and go on for a while "
    docs = spark.createDataFrame([(i, filler * 3 + text + " " + filler * 3) for i, text in enumerate([*notices, "Released under the MIT License"])], "doc_id long, text string")
    found = {r.doc_id: r.notice for r in find_licences(docs, F.lit(None)).collect()}
    assert [found[i] for i in range(len(found))] == [*notices.values(), "MIT"]


def test_a_text_that_is_mainly_a_licence_grants_it_to_its_directory(spark):
    texts = {"a/en/1": "Short title.\nReleased under the MIT License.", "a/en/2": "no notice here", "a/en/3/4": "nor here", "a/fr/5": "other directory",
             "b/en/6": "word " * 90 + "All rights reserved.", "b/en/7": "no notice"}
    docs = spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(texts.items())], "doc_id long, path string, text string")
    found = {r.path: (r.licence, r.licence_from) for r in find_licences(docs, F.col("path"), file_names=False).collect()}
    assert found == {"a/en/1": ("MIT", None), "a/en/2": ("MIT", "a/en"), "a/en/3/4": ("MIT", "a/en"), "a/fr/5": (None, None),
                     "b/en/6": ("proprietary", None), "b/en/7": (None, None)}


def test_cosines_equal_brute_force(spark):
    draw, texts = random.Random(3), ["Licensed under the Apache License, Version 2.0", "", None]
    for _ in range(60):  # notices with a word changed now and then, among other words
        words = draw.choice(licences.TEMPLATES).text.split()
        words[draw.randrange(len(words))] = draw.choice([words[0], "the", "x1", "any"])
        texts.append(" ".join([*draw.choices("of and a x1 x2".split(), k=6), *words, *draw.choices("of and a x1 x2".split(), k=6)]))
    split = lambda text: re.findall(r"[a-z0-9]+", (text or "").lower())
    known = {w for t in licences.TEMPLATES for w in split(t.text)}
    held = Counter(w for text in texts for w in set(split(text)) & known)
    weight = {w: math.log((1 + len(texts)) / (1 + held[w])) + 1 for w in known}
    unknown = max(weight.values())

    def best(text):
        text, found = split(text), (0, 0.0, None)
        for t in licences.TEMPLATES:
            own = Counter(split(t.text))
            size, needed = sum(own.values()), {w for w in own if w in licences.TELLING + licences.OTHER_LICENCE}
            for start in range(len(text)):
                window = Counter(text[start:start + size])
                if not needed <= set(window) or any(w in window and w not in own for w in licences.OTHER_LICENCE):
                    continue
                norm = lambda counts: math.sqrt(sum((n * weight[w]) ** 2 for w, n in counts.items() if w in known)
                                                + sum((n * unknown) ** 2 for w, n in counts.items() if w not in known))
                cosine = sum(n * own[w] * weight[w] ** 2 for w, n in window.items() if w in own) / norm(window) / norm(own)
                if cosine >= licences.LEAST_COSINE:
                    found = max(found, (t.rank + 1, round(cosine, 6), t.licence), key=lambda x: x[:2])
        return found

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.notice, r.cosine) for r in find_licences(docs, F.lit(None)).collect()}
    want = [best(text) for text in texts]
    assert 10 < sum(rank > 0 for rank, _, _ in want) < 60
    for i, (rank, cosine, _) in enumerate(want):
        assert (found[i][0] is not None) == (rank > 0)
        assert not rank or abs(found[i][1] - cosine) < 1e-5


def test_pages_inherit_along_their_addresses(spark, tmp_path):
    # made-up pages
    pages = {"https://a.example/docs/LICENSE.txt?x=1": "<p>Released under the <b>MIT</b> License.</p>", "http://a.example/docs/x/page.html#top": "<script>'All rights reserved'</script>text",
             "https://b.example/docs/x/page.html": "text", "https://a.example": "text", "no address": None, None: "<p>All rights reserved.</p>"}
    spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages.items())], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    docs = [(0, "Released under the MIT License.", "en", "a"), (1, "no notice", "en", "a")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {(r.origin, r.doc_id): (r.licence, r.licence_from) for r in licences.corpus_licences(spark, str(tmp_path)).collect()}
    assert found == {("documents", 0): ("MIT", None), ("documents", 1): (None, None), ("pages", 0): ("MIT", None), ("pages", 1): ("MIT", "a.example/docs"),
                     ("pages", 2): (None, None), ("pages", 3): (None, None), ("pages", 4): (None, None), ("pages", 5): ("proprietary", None)}
