"""Export parsing and standardisation against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import os
import re

import pytest

from tablescope.sources import exports as X
from tablescope.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TRUE = {"Yes", "yes", "y", "Y", "1", "True", "true"}
FALSE = {"No", "no", "n", "N", "0", "False", "false"}


def plain_rows(content: str, fmt: str):
    if fmt == "csv":
        rows = [r for r in csv.reader(io.StringIO(content)) if r]
        return rows[0], rows[1:]
    doc = json.loads(content)
    if isinstance(doc, list):
        heads = []
        for rec in doc:
            heads += [k for k in rec if k not in heads]
        return heads, [[rec.get(h) for h in heads] for rec in doc]
    heads = list(doc)
    labels = sorted({k for h in heads for k in doc[h]}, key=int)
    return heads, [[doc[h].get(lab) for h in heads] for lab in labels]


def plain_day(v):
    if v is None:
        return None
    for fmt, shape in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%m/%d/%Y", r"\d{2}/\d{2}/\d{4}"),
                       ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
                       ("%Y-%m-%dT%H:%M:%S", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")):
        if re.fullmatch(shape, v):
            try:
                return dt.datetime.strptime(v, fmt).date()
            except ValueError:
                return None
    return None


def plain_import(content, fmt):
    heads, rows = plain_rows(content, fmt)
    norm = [h.lower().replace(" ", "_").replace("-", "_") for h in heads]
    std = [X.HEADER_SYNONYMS.get(n, n) for n in norm]
    out = []
    for r in rows:
        rec = {}
        for name, kind in X.CANONICAL_COLUMNS:
            idx = norm.index(name) if name in norm else (std.index(name) if name in std else None)
            v = r[idx] if idx is not None and idx < len(r) else None
            if kind == "text":
                v = v if v not in (None, "") else None
            elif kind == "flag":
                v = True if v in TRUE else False if v in FALSE else None
            elif kind == "number":
                v = float(v) if v is not None and NUMBER.match(v) else None
            else:
                v = plain_day(v)
            rec[name] = v
        out.append(rec)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_canonical_rows_match_a_plain_reading(spark, data_root, folder):
    files = read_table(spark, os.path.join(data_root, folder), "export_files")
    got = {(r["file_id"], r["row_number"]): r.asDict() for r in X.canonical_rows(X.parse_exports(files)).collect()}
    expected = {}
    for f in files.collect():
        for i, rec in enumerate(plain_import(f["content"], f["file_format"]), start=1):
            expected[(f["file_id"], i)] = rec
    assert set(got) == set(expected)
    for key, rec in expected.items():
        row = got[key]
        for name, value in rec.items():
            if isinstance(value, float):
                assert math.isclose(row[name], value), (key, name)
            else:
                assert row[name] == value, (key, name, row[name], value)


def test_split_helpers():
    # Made-up export text for the test.
    heads, rows = X.split_csv('A,"B, b"\n1,"x ""q"""\n\n2,y\n')
    assert heads == ["A", "B, b"] and rows == [["1", 'x "q"'], ["2", "y"]]
    heads, rows = X.split_json('{"a": {"10": "x", "2": "y"}, "b": {"2": "z"}}')
    assert heads == ["a", "b"] and rows == [["y", "z"], ["x", None]]
    heads, rows = X.split_json('[{"a": "1"}, {"b": 2, "a": null}]')
    assert heads == ["a", "b"] and rows == [["1", None], [None, "2"]]


def _files(spark, contents):
    # Made-up export files and uploader address for the test.
    rows = [(i + 1, f"f{i}.csv", "csv", "owner@example.com", dt.datetime(2024, 1, 1, 0, 0, i), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, file_format string, uploaded_by string, uploaded_at timestamp_ntz, content string")


def test_validation_findings(spark):
    # Made-up exports: empty, nine rows with two missing sellers, ten rows without a seller column, unparseable JSON.
    empty = "Seller,Date\n"
    nine = "Sales Rep,Date\n" + "".join(f"{'' if i < 2 else 'S'},2024-01-0{i + 1}\n" for i in range(9))
    ten = "Notes,Date\n" + "x,2024-01-01\n" * 10
    files = _files(spark, [empty, nine, ten])
    bad = spark.createDataFrame([(9, "b.json", "json", "o@example.com", dt.datetime(2024, 1, 1), "{not json")], files.schema)
    parsed = X.parse_exports(files.unionByName(bad))
    found = sorted((r["file_id"], r["severity"], r["code"], r["value"]) for r in X.validation_findings(parsed).collect())
    assert found == [
        (1, "error", "empty", 0),
        (2, "warning", "identifier_missing", 2),
        (2, "warning", "small_table", 9),
        (3, "warning", "no_identifier", 0),
    ]
    assert [r["file_id"] for r in X.rejected_files(parsed).collect()] == [9]
    summary = {r["file_id"]: r for r in X.export_summary(parsed).collect()}
    assert summary[1]["total_rows"] == 0 and summary[2]["unique_sellers"] == 1
    assert summary[2]["first_date"] == dt.date(2024, 1, 1) and summary[2]["categories"] == ["time"]


def test_catalog_entries_hash_name_owner_and_time(spark):
    import hashlib

    files = _files(spark, ["A\n1\n"])
    entry = X.catalog_entries(files, X.parse_exports(files)).first()
    assert entry["name"] == "f0" and entry["rows"] == 1 and entry["columns"] == 1
    assert entry["id"] == hashlib.md5(b"f0_owner@example.com_2024-01-01T00:00:00").hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_probe_matches_a_plain_reading(spark, data_root, folder):
    files = read_table(spark, os.path.join(data_root, folder), "export_files")
    got = {(r["file_id"], r["column_position"]): r for r in X.probe_csv_structure(files, X.parse_exports(files)).collect()}
    expected = {}
    for f in files.collect():
        if f["file_format"] != "csv":
            continue
        heads, rows = plain_rows(f["content"], "csv")
        probe = rows[:1000]
        for pos, h in enumerate(heads, start=1):
            vals = [r[pos - 1] if pos - 1 < len(r) else None for r in probe]
            expected[(f["file_id"], pos)] = (h, len(rows), sum(1 for v in vals if v in (None, "")),
                                             len({v for v in vals if v not in (None, "")}),
                                             len(f["content"].encode("utf-8")) / 1048576.0)
    assert set(got) == set(expected)
    for key, (h, n, nulls, distinct, mb) in expected.items():
        r = got[key]
        assert (r["header"], r["rows"], r["probe_nulls"], r["probe_distinct"]) == (h, n, nulls, distinct)
        assert r["file_mb"] == pytest.approx(mb) and r["memory_mb"] == pytest.approx(2 * mb)


def test_store_uploads_writes_one_folder_per_dataset_and_upserts(spark, sf001, tmp_path):
    from tablescope.plans import exports as jobs

    files = read_table(spark, sf001, "export_files")
    catalog = read_table(spark, sf001, "datasets")
    first_file = files.orderBy("file_id").limit(1).collect()[0]
    # A made-up catalog row that takes the first export's name, so storing must replace it.
    clash = spark.createDataFrame(
        [("x" * 32, first_file["file_name"].rsplit(".", 1)[0], "old.csv", 1.0, 1, 1, first_file["uploaded_at"], "someone@example.com",
          None, [], True, "public")],
        catalog.schema,
    )
    new_catalog = jobs.store_uploads(files, str(tmp_path / "store"), catalog.unionByName(clash))
    entries = X.catalog_entries(files, X.parse_exports(files)).collect()
    stored = spark.read.parquet(str(tmp_path / "store"))
    assert stored.select("dataset_id").distinct().count() == len([e for e in entries if e["rows"] > 0])
    assert stored.count() == sum(e["rows"] for e in entries)
    jobs.store_uploads(files, str(tmp_path / "store"))
    assert spark.read.parquet(str(tmp_path / "store")).count() == sum(e["rows"] for e in entries)
    ids = {r["id"] for r in new_catalog.collect()}
    assert "x" * 32 not in ids and {e["id"] for e in entries} <= ids
    assert new_catalog.count() == catalog.count() + len(entries)
