"""License notices: planted ones with changes, and texts without any."""

from __future__ import annotations

import pytest

from tablescope.llm import licenses

FILLER = "the quick brown fox and other words of the text to fill the line with use of this "


def test_planted_notices_are_found_where_they_are(spark):
    mit, gpl = licenses.NOTICES[4][1], licenses.NOTICES[8][1]
    changed = mit.replace("free of charge", "free of any charge").replace("obtaining", "getting").replace("to deal in", "deal in")
    texts = {
        1: FILLER * 30 + "é\n" + changed + "\n" + FILLER,
        2: "RELEASED  UNDER\nthe mit-license!" + FILLER + "Licensed under CC BY-NC 4.0.",
        3: FILLER * 2000 + gpl,
        4: FILLER * 50, 5: "", 6: None, 7: "the license of the work is under version", 8: mit[: len(mit) // 2],
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {}
    for r in licenses.find_licenses(docs).collect():
        span = texts[r["doc_id"]].encode()[r["start"] : r["end"]].decode()
        got.setdefault(r["doc_id"], []).append((r["license"], span))
        assert 0.8 <= r["coverage"] <= 1
    assert got == {
        1: [("MIT", changed)],
        2: [("MIT", "RELEASED  UNDER\nthe mit-license"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")],
        3: [("GPL-3.0", gpl)],
    }


GNU = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or any later version."


@pytest.mark.parametrize(("text", "name"), [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    (GNU.format("General", "2"), "GPL-2.0"),
    (GNU.format("General", "3"), "GPL-3.0"),
    (GNU.format("Lesser General", "2.1"), "LGPL-2.1"),
    (GNU.format("Lesser General", "3"), "LGPL-3.0"),
    (GNU.format("Affero General", "3"), "AGPL-3.0"),
    (GNU.format("General", "9"), None),
    ("Licensed under CC BY 3.0", "CC-BY-3.0"),
    ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
    ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("Licensed under the Apache License, Version 1.1", None),
    ("Licensed under CC0 1.0", "CC0-1.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    (licenses._BSD, "BSD-2-Clause"),
    (licenses._BSD + " * " + licenses._NAMES, "BSD-3-Clause"),
    (licenses._BSD + licenses._ADVERTISING + licenses._NAMES, "BSD-4-Clause"),
])
def test_similar_licenses_are_told_apart(text, name):
    found = licenses.LicenseScanner(licenses.NOTICES, 0.8).find((FILLER + text + " " + FILLER).encode())
    assert [f[0] for f in found] == ([name] if name else [])


def test_every_notice_in_the_documents_is_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lines = docs.filter("text rlike 'icensed under (the Apache|CC BY|the GNU)|Released under the MIT'").select("doc_id")
    found = licenses.find_licenses(docs).select("doc_id")
    assert {r[0] for r in lines.collect()} == {r[0] for r in found.collect()} != set()
