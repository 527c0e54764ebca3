"""Answers to logged questions and column types across uploads, against plain-Python versions."""

from __future__ import annotations

import os
import re

import pytest
from tablescope.plans import exports
from tablescope.sources import exports as parsing
from tablescope.sources.tables import read_table


def _fits(kind, text):
    """Whether a text is of a type, by calendar rules written out."""
    if kind == "boolean":
        return text in ("Yes", "yes", "y", "Y", "1", "True", "true", "No", "no", "n", "N", "0", "False", "false")
    if kind == "bigint":
        return re.fullmatch("[+-]?[0-9]+", text, re.ASCII) is not None and -(2**63) <= int(text) < 2**63
    if kind == "double":
        return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) is not None
    if kind == "string":
        return True
    day = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)([ T](\d\d):(\d\d):(\d\d))?", text, re.ASCII)
    slashes = re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", text, re.ASCII)
    if day and (kind == "timestamp" or not day[4]):
        y, m, d = map(int, day.group(1, 2, 3))
        clock = not day[4] or (int(day[5]) < 24 and int(day[6]) < 60 and int(day[7]) < 60)
    elif slashes:
        m, d, y = map(int, slashes.groups())
        clock = True
    else:
        return False
    long = [31, 29 if y % 4 == 0 and (y % 100 or y % 400 == 0) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return clock and 1 <= m <= 12 and 1 <= d <= long[m - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_types_match_a_plain_scan(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    files, misfits = {}, {}
    for f in read_table(spark, path, "export_files").collect():
        try:
            headers, rows = (parsing.split_csv if f["file_format"] == "csv" else parsing.split_json)(f["content"])
        except Exception:  # not readable in its format
            continue
        given = [h.lower().replace(" ", "_").replace("-", "_") for h in headers]
        names = [parsing.HEADER_SYNONYMS.get(g, g) for g in given]
        for name in set(names):
            place = given.index(name) if name in given else names.index(name)
            values = [r[place] for r in rows if place < len(r) and r[place]]
            files[name] = files.get(name, 0) + 1
            for kind in parsing.VALUE_TYPES:
                bad = sum(not _fits(kind, v) for v in values)
                some, total = misfits.get((name, kind), (0, 0))
                misfits[name, kind] = (some + (bad > 0), total + bad)
    got = {(r["column_name"], r["type"]): tuple(r)[2:] for r in exports.upload_column_types(spark, path).collect()}
    first = {name: next(k for k in parsing.VALUE_TYPES if not misfits[name, k][1]) for name in files}
    assert got == {(name, k): (files[name], *bad, first[name] == k) for (name, k), bad in misfits.items()}
