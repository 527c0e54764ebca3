"""License notices in texts: fingerprints pick places, an alignment of words confirms them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablescope.llm.workspace import ship

ship(__name__)

#: Common notices by SPDX name; a name may have several. After the text come the words that tell the license from
#: similar ones: each of these phrases must be there as it is, with no word left out or put between.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License", "2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0', "Apache License", "Version 2.0"),
    ("MIT", "Released under the MIT License", "MIT License"),
    ("MIT", "Licensed under the MIT License", "MIT License"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", "GNU General Public License", "3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "GNU General Public License", "version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License", "2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License", "1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain", "unencumbered"),
    ("CC0-1.0", "Licensed under CC0 1.0", "CC0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "waived all copyright"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
]
for _name, _title, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    _license = f"GNU {_title} Public License"
    NOTICES += [
        (_name, f"This work is licensed under the {_license}, version {_version}", _license, _version),
        (_name, f"Licensed under the {_license}, version {_version}", _license, _version),
        (_name, f"Licensed under the {_license} v{_version}", _license, f"v{_version}"),
        (_name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {_license} as published by the Free Software Foundation, either version {_version} of the License", _license, f"version {_version}"),
    ]
for _short, _long in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-ND", "Attribution-NoDerivs"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
]:
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        for _license in (f"CC {_short} {_version}", f"Creative Commons {_long} {_version}"):
            NOTICES.append((f"CC-{_short}-{_version}", f"Licensed under {_license}", _license))
#: The clauses of the BSD licenses, each license being the one before it and more.
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_ADVERTISING = " 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
_NAMES = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
NOTICES += [
    ("BSD-2-Clause", _BSD, "Redistributions in binary form"),
    ("BSD-3-Clause", _BSD + " 3." + _NAMES, "endorse or promote products"),
    ("BSD-4-Clause", _BSD + _ADVERTISING + " 4." + _NAMES, "All advertising materials", "endorse or promote products"),
]
GRAM, WINDOW, BAND = 3, 2, 8
_WORD = re.compile(rb"[a-z0-9]+")
_NONE = np.uint64(2**64 - 1)


def winnowed(words: np.ndarray) -> dict[int, int]:
    """Position -> fingerprint: the smallest hash in each window of ``WINDOW`` grams of ``GRAM`` words.

    Words are numbered from 1; grams with a word 0, which no template has, are passed over.
    """
    count = len(words) - GRAM + 1
    if count < 1:
        return {}
    grams = np.lib.stride_tricks.sliding_window_view(words, GRAM)
    known = np.flatnonzero((grams != 0).all(axis=1))
    hashes = np.full(count + WINDOW - 1, _NONE)
    value = np.zeros(len(known), np.uint64)
    for k in range(GRAM):
        value = (value + grams[known, k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
    hashes[known] = value
    starts = np.unique(np.clip(known[:, None] - np.arange(WINDOW), 0, max(0, count - WINDOW)))
    best = starts + np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[starts].argmin(axis=1)
    return {int(p): int(hashes[p]) for p in np.unique(best) if hashes[p] != _NONE}


def align(template: list[int], words: list[int], diagonal: int) -> tuple[int, int, int]:
    """Local alignment within ``BAND`` words of a diagonal: (matched words, first word, end) in ``words``."""
    best, before = (0, 0, 0, 0), {}
    for i, wanted in enumerate(template):
        row = {}
        for j in range(max(0, i + diagonal - BAND), min(len(words), i + diagonal + BAND + 1)):
            score, matched, start = before.get(j - 1, (0, 0, j))
            if words[j] == wanted:
                cell = (score + 2, matched + 1, start)
            else:
                options = ((score - 1, matched, start), *((c[0] - 1, *c[1:]) for c in (before.get(j), row.get(j - 1)) if c))
                cell = max(options, key=lambda c: c[0])
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = (*cell, j + 1)
        before = row
    return best[1], best[2], best[3]


class LicenseScanner:
    """An inverted index from fingerprints to places in the templates."""

    def __init__(self, notices: list[tuple[str, ...]], least: float):
        notices = list(dict.fromkeys(notices))
        split = [_WORD.findall(text.lower().encode()) for _, text, *_ in notices]
        self.least, self.names = least, [name for name, *_ in notices]
        self.number = {w: k + 1 for k, w in enumerate(dict.fromkeys(w for words in split for w in words))}
        self.templates = [[self.number[w] for w in words] for words in split]
        self.phrases = [[self._line(self.number[w] for w in _WORD.findall(p.lower().encode())) for p in phrases] for _, _, *phrases in notices]
        self.index = defaultdict(list)
        for t, words in enumerate(self.templates):
            for place, mark in winnowed(np.array(words, np.int64)).items():
                self.index[mark].append((t, place))

    @staticmethod
    def _line(words: Iterable[int]) -> str:
        return f" {' '.join(map(str, words))} "

    def find(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of each notice, as byte positions; of overlapping ones the longest."""
        lower = text.lower()
        number = self.number.get
        words = np.array([number(w, 0) for w in _WORD.findall(lower)], np.int64)
        diagonals = defaultdict(set)
        for place, mark in winnowed(words).items():
            for t, there in self.index.get(mark, ()):
                diagonals[t].add(place - there)
        found = []
        for t, places in diagonals.items():
            last = None
            for diagonal in sorted(places):
                if last is None or diagonal - last > BAND // 2:
                    a = max(0, diagonal - BAND)
                    near = words[a : diagonal + len(self.templates[t]) + BAND].tolist()
                    last, line = diagonal, self._line(near)
                    if not all(p in line for p in self.phrases[t]):
                        continue
                    matched, start, end = align(self.templates[t], near, diagonal - a)
                    line = self._line(near[start:end])
                    if matched >= self.least * len(self.templates[t]) and all(p in line for p in self.phrases[t]):
                        found.append((matched, matched / len(self.templates[t]), a + start, a + end, self.names[t]))
        taken: list[tuple] = []
        for match in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[4])):
            if all(match[3] <= other[2] or match[2] >= other[3] for other in taken):
                taken.append(match)
        spans = [m.span() for m in _WORD.finditer(lower)] if taken else []
        return [(name, share, spans[a][0], spans[b - 1][1]) for _, share, a, b, name in sorted(taken, key=lambda m: m[2])]


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, ...]] = NOTICES, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License notices in every whole text: one row each with ``license``, ``coverage``, and byte positions ``start``, ``end``.

    ``notices`` are templates (name, text, phrase, ...); a notice counts when ``least`` of its template's words match in
    order and all its phrases are there word for word. "BSD" is a notice that breaks off before its clauses.
    Texts without a notice, null texts among them, give no row. Null and repeated ids are returned as they are.
    """
    kind = "id long, license string, coverage double, start int, end int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices, least)
        for batch in batches:
            rows = [(i, *hit) for i, text in zip(*(c.to_pylist() for c in batch.columns)) for hit in scanner.find(text)]
            types = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32())
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "license", "coverage", "start", "end"])

    texts = docs.dropna(subset=[text_col]).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary"))
    return texts.mapInArrow(run, kind).withColumnRenamed("id", id_col)
