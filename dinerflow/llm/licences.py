"""Licence scan: find known licence notices in documents.

Winnowed runs of three words of the templates form an inverted index, in which a
document's runs are looked up: of every few neighbouring runs the index holds the one
with the smallest hash, which is enough to hit every stretch of words that a notice has
unchanged.  Templates so short that the changed words a notice may have could break
every run of three are indexed by shorter runs.  Each template hit along about one
diagonal is then aligned with the document word by word within a narrow band, which
gives the share of the template found and where it lies, in spite of changed or missing
words.  The words that name the licence and its version have to be there unchanged.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.words import shingle_hashes, word_hashes
from dinerflow.session import read_table

RUN, BAND = 3, 8

#: Notices that authors put on their work, with SPDX identifiers.  Words in braces tell a
#: licence from others.  The BSD licences share their first words, so these are just "BSD".
TEMPLATES = (
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation, either {version 3 of the License}, or (at your option) {any later version}."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation; either {version 2 of the License}, or (at your option) {any later version}."),
    ("BSD", "{Redistribution} and use in {source and binary forms}, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products} derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice {appear in all copies}."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}."),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License."),
)


def sure_stretch(words: int, least: float) -> int:
    """How many words in a row are sure to be unchanged somewhere in a notice that keeps
    the share ``least`` of its template's ``words``."""
    changed = int(words * (1 - least) + 1e-9)
    return max(1, -(-(words - changed) // (changed + 1)))


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every ``window`` neighbouring ones."""
    if len(hashes) <= window:
        return np.array([hashes.argmin()])
    return np.unique(np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1) + np.arange(len(hashes) - window + 1))


def holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` follow each other somewhere in ``words``."""
    starts = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    return any(np.array_equal(words[i : i + len(phrase)], phrase) for i in starts.tolist())


def align(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Align a template with the words that start near ``shift``.

    Returns how many template words match in order, and the first and last
    matching word.  Cell ``d`` of a row compares template word ``i`` with word
    ``i + shift + d - BAND``."""
    none = (0, 0, 0)
    row = [none] * (2 * BAND + 2)
    for i, word in enumerate(template.tolist()):
        new, left = [], none
        for d in range(2 * BAND + 1):
            j = i + shift + d - BAND
            best = max(left, row[d + 1], key=lambda c: c[0])
            if 0 <= j < len(words) and words[j] == word and row[d][0] >= best[0]:
                matched, first, _ = row[d]
                best = (matched + 1, first if matched else j, j)
            new.append(best)
            left = best
        row = [*new, none]
    return max(row, key=lambda c: (c[0], -c[2]))


class LicenceIndex:
    """The inverted indexes, one per length of run, from runs to places in templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8):
        self.names, self.least = [name for name, _ in templates], least
        self.words = [word_hashes(re.sub("[{}]", "", text)) for _, text in templates]
        self.telling = [[word_hashes(phrase) for phrase in re.findall("{(.*?)}", text)] for _, text in templates]
        indexes = defaultdict(lambda: defaultdict(list))
        for t, words in enumerate(self.words):
            stretch = sure_stretch(len(words), least)
            size = min(RUN, stretch)
            runs = shingle_hashes(words, size)
            for at in winnowed(runs, stretch - size + 1).tolist():
                indexes[size][int(runs[at])].append((t, at))
        self.indexes = []
        for size, places in indexes.items():
            known, maybe = np.array(sorted(places), np.uint64), np.zeros(1 << 16, bool)
            maybe[known & np.uint64(0xFFFF)] = True
            self.indexes.append((size, dict(places), known, maybe))

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licence, matched share and code point span of every notice in a text.
        Where notices overlap, the one with more matching words counts."""
        words = word_hashes(text)
        diagonals = {}
        for size, places, known, maybe in self.indexes:
            if len(words) < size:
                continue
            hashes = shingle_hashes(words, size)
            at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
            at = at[np.isin(hashes[at], known)]
            diagonals |= {(t, (i - place) // BAND): i - place for i in at.tolist() for t, place in places[int(hashes[i])]}
        found = []
        for (t, _), shift in diagonals.items():
            matched, first, last = align(self.words[t], words, shift)
            if matched >= self.least * len(self.words[t]) and all(holds(words[first : last + 1], phrase) for phrase in self.telling[t]):
                found.append((matched, matched / len(self.words[t]), first, last, self.names[t]))
        kept, taken = [], []
        for matched, share, first, last, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                kept.append((name, share, first, last))
        if not kept:
            return []
        runs = [m.span() for m in re.finditer(r"\S+", text) if any(map(str.isalnum, m[0]))]
        return sorted(((name, share, runs[first][0], runs[last][1]) for name, share, first, last in kept), key=lambda f: f[2])


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence notices in documents (``doc_id``, ``text``), one row per notice:
    ``doc_id, licence, coverage, start, end`` (code points, end exclusive).

    A notice counts if at least the share ``least`` of its template's words match,
    with all that stand in braces in the template.  Documents without a notice give no row, repeated rows repeat theirs."""
    index = LicenceIndex(templates, least)
    schema = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)) for found in index.find(text.as_py() or "")]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, licence string, coverage double, start long, end long")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return scan_licences(read_table(spark, base_dir, "documents"))
