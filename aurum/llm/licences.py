"""Licence notices in texts, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.session import ship_package

# Usual notices, file headers and conditions, by SPDX-like name.
TEMPLATES = {
    "AGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                         "License, or (at your option) any later version.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
                    "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
                    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                    "documentation and/or other materials provided with the distribution.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "BSD-3-Clause-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                         "provided that the following conditions are met: 1. Redistributions of source code must retain the "
                         "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
                         "binary form must reproduce the above copyright notice, this list of conditions and the following "
                         "disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither "
                         "the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                         "products derived from this software without specific prior written permission.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-4.0-text": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-4.0-text": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-SA-4.0-text": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                        "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                        "or (at your option) any later version.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                        "or (at your option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                         "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                         "the License, or (at your option) any later version.",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                "and associated documentation files, to deal in the Software without restriction.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
COVERAGE = 0.8
GAP = 4  # words between the first two aligned ones at most

_WORD = re.compile(r"\w+")


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, rising in both lists.

    Words that occur once in each list are anchors; the longest rising run of
    them stands, and the gaps between are aligned the same way.
    """
    out, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        own, other = Counter(text[a:b]), Counter(template[c:d])
        at = {word: c + i for i, word in enumerate(template[c:d]) if other[word] == 1 == own[word]}
        anchors = [(i, at[text[i]]) for i in range(a, b) if text[i] in at]
        tails, ends, back = [], [], []
        for k, (_, place) in enumerate(anchors):
            rank = bisect_left(tails, place)
            tails[rank:rank + 1] = [place]
            back.append(ends[rank - 1] if rank else None)
            ends[rank:rank + 1] = [k]
        k, chosen = ends[-1] if ends else None, []
        while k is not None:
            chosen.append(anchors[k])
            k = back[k]
        for i, j in chosen:
            todo.append((i + 1, b, j + 1, d))
            out.append((i, j))
            b, d = i, j
        if chosen:
            todo.append((a, b, c, d))
    return sorted(out)


def _telling(templates: dict[str, list[str]], coverage: float) -> dict[str, set[str]]:
    """Words of each template of which any text that covers it has at least one."""
    spread = Counter(word for words in templates.values() for word in set(words))
    out = {}
    for name, words in templates.items():
        missing, chosen, counts = int((1 - coverage) * len(words) + 1e-9), set(), Counter(words)
        for word in sorted(counts, key=lambda w: (-len(w), spread[w], w)):
            chosen.add(word)
            if sum(counts[w] for w in chosen) > missing:
                break
        out[name] = chosen
    return out


def find_notices(text: str, templates: dict[str, list[str]], telling: dict[str, set[str]],
                 coverage: float) -> list[tuple[str, float, int, int]]:
    """(template, coverage, first and last character) of each notice in a text."""
    lower = text.lower()
    likely = {name: words for name, words in telling.items() if any(word in lower for word in words)}
    if not likely:
        return []
    bounds = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in bounds]
    found = []
    for name, marks in likely.items():
        template, done = templates[name], 0
        for at in (i for i, word in enumerate(words) if word in marks):
            if at < done:
                continue
            start = max(done, at - len(template))
            pairs = aligned(words[start:at + len(template) + 1], template)
            while len(pairs) > 1 and pairs[1][0] - pairs[0][0] > GAP:  # a stray word before the notice
                del pairs[0]
            share = len(pairs) / len(template)
            if share >= coverage:
                first, last = start + pairs[0][0], start + pairs[-1][0]
                found.append((share, len(pairs), name, first, last))
                done = last + 1
    out, taken = [], set()
    for share, _, name, first, last in sorted(found, key=lambda x: (-x[1], -x[0], x[2])):
        if taken.isdisjoint(range(first, last + 1)):  # the fullest of overlapping notices
            taken.update(range(first, last + 1))
            out.append((name, share, bounds[first][0], bounds[last][1]))
    return sorted(out, key=lambda x: x[2])


def _scan(templates: dict[str, str], coverage: float):
    split = {name: [w.lower() for w in _WORD.findall(text)] for name, text in templates.items()}
    telling = _telling(split, coverage)

    def run(batches):
        for batch in batches:
            rows = [(doc, *found) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for found in find_notices(text or "", split, telling, coverage)]
            types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                             names=["doc_id", "licence", "coverage", "start_char", "end_char"])
    return run


def licence_notices(docs: DataFrame, templates: dict[str, str] | None = None,
                    coverage: float = COVERAGE) -> DataFrame:
    """Every licence notice in ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    per notice: ``doc_id``, ``licence`` (template name), ``coverage`` (share of the
    template's words found in order), ``start_char`` and ``end_char``.  Of
    overlapping notices the one with most words found, then the best covered, stands.  Null and
    empty texts have none; repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _scan(templates or TEMPLATES, coverage),
        "doc_id long, licence string, coverage double, start_char long, end_char long")


def run_licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
