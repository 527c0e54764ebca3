"""Reading uploaded files of any supported kind, and storing datasets.

* ``read_csv``        comma-separated files with a header; text read as is, null
                      tokens turned into NULL, then each column typed by its values
* ``read_json``       one JSON document per file: an array of records, or an
                      object from column to an object from row label to value
* ``read_parquet``    Parquet as stored
* ``read_workbooks``  the first sheet of ``.xlsx`` workbooks, decoded on executors
* ``load_table``      picks the reader by the file extension
* ``save_dataset``    writes a table to its own folder and returns its catalog row

No reader samples: every row of every file is read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import NUMBER_PATTERN, ROLE_DATE_FORMATS, col_ref, parse_timestamp

# Workbook decoding runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text that pandas reads as missing by default.
PANDAS_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def null_tokens(df: DataFrame, tokens: Sequence[str] = PANDAS_NULL_TOKENS) -> DataFrame:
    """Turn the given tokens into NULL in every text column."""
    cols = []
    for f in df.schema.fields:
        c = col_ref(f.name)
        cols.append(F.when(~c.isin(*tokens), c).alias(f.name) if isinstance(f.dataType, T.StringType) else c)
    return df.select(*cols)


def type_by_values(df: DataFrame) -> DataFrame:
    """Type each text column by its non-null values: integer, number, timestamp, else text.

    One aggregation tests every column at once; the casts are then a projection.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return df
    tests = []
    for i, name in enumerate(texts):
        c = col_ref(name)
        present = c.isNotNull()
        tests += [
            F.coalesce(F.bool_and(F.when(present, c.rlike(INTEGER_PATTERN))), F.lit(False)).alias(f"i{i}"),
            F.coalesce(F.bool_and(F.when(present, c.try_cast("bigint").isNotNull())), F.lit(False)).alias(f"b{i}"),
            F.coalesce(F.bool_and(F.when(present, c.try_cast("decimal(38,0)").isNotNull())), F.lit(False)).alias(f"l{i}"),
            F.coalesce(F.bool_and(F.when(present, c.rlike(NUMBER_PATTERN))), F.lit(False)).alias(f"n{i}"),
            F.coalesce(F.bool_and(F.when(present, parse_timestamp(c, ROLE_DATE_FORMATS).isNotNull())), F.lit(False)).alias(f"d{i}"),
        ]
    outcome = df.agg(*tests).first()
    cols = []
    for f in df.schema.fields:
        c = col_ref(f.name)
        if f.name in texts:
            i = texts.index(f.name)
            if outcome[f"i{i}"]:
                # Longer numbers stay text: they are identifiers, and a double would change their digits.
                c = c.cast("bigint") if outcome[f"b{i}"] else c.cast("decimal(38,0)") if outcome[f"l{i}"] else c
            elif outcome[f"n{i}"]:
                c = c.try_cast("double")
            elif outcome[f"d{i}"]:
                c = parse_timestamp(c, ROLE_DATE_FORMATS).cast("timestamp_ntz")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    tokens: Sequence[str] = PANDAS_NULL_TOKENS,
    infer_types: bool = True,
    **options,
) -> DataFrame:
    """Comma-separated files with a header line and '"' quoting.

    With a ``schema`` the files are read with it. Otherwise every column is read
    as text, the null tokens become NULL, and (with ``infer_types``) each column
    is typed by its values. Extra ``options`` go to Spark's CSV reader.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = null_tokens(reader.option("inferSchema", "false").csv(path), tokens)
    return type_by_values(df) if infer_types else df


def read_json(spark: SparkSession, path: str, layout: str = "records") -> DataFrame:
    """One JSON document per file.

    ``records``: an array of objects, read by Spark's JSON source. ``columns``:
    an object from column name to an object from row label to value; each file
    is exploded into (file, label, column, value) cells and pivoted back, with
    ``row_label`` kept and rows in numeric label order per file. Values stay text.
    """
    if layout == "records":
        return spark.read.option("multiLine", "true").json(path)
    if layout != "columns":
        raise ValueError(f"unknown JSON layout {layout!r}")
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.from_json("value", "map<string, map<string, string>>").alias("doc"),
    )
    cells = docs.select("file_path", F.explode("doc").alias("column", "cells")).select(
        "file_path", "column", F.explode("cells").alias("row_label", "value")
    )
    names = [r["column"] for r in cells.select("column").distinct().orderBy("column").collect()]
    wide = cells.groupBy("file_path", "row_label").pivot("column", names).agg(F.first("value"))
    return wide.orderBy("file_path", F.col("row_label").try_cast("long"), "row_label")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# --- workbooks ------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_rows(data: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of a workbook's first sheet, as text (shared and inline strings resolved)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in z.namelist():
            rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            rid = first.get(_REL_NS)
            for rel in rels:
                if rel.get("Id") == rid:
                    t = rel.get("Target").lstrip("/")
                    target = t if t.startswith("xl/") else "xl/" + t
        sheet = ElementTree.fromstring(z.read(target))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for cell in row.findall("m:c", _NS):
            kind = cell.get("t")
            v = cell.find("m:v", _NS)
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            else:
                text = v.text if v is not None else None
            values[_column_index(cell.get("r", "A"))] = text
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    if not rows:
        return [], []
    header = [h if h is not None else "" for h in rows[0]]
    data = [r + [None] * (len(header) - len(r)) for r in rows[1:]]
    return header, [r[: len(header)] for r in data]


def _decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"path": [], "row_number": [], "headers": [], "fields": [], "error": []}
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                header, rows = workbook_rows(bytes(content))
            except Exception as exc:  # a workbook that cannot be decoded is reported, not fatal
                out["path"].append(path)
                out["row_number"].append(-1)
                out["headers"].append(None)
                out["fields"].append(None)
                out["error"].append(f"{type(exc).__name__}: {exc}")
                continue
            for i, r in enumerate([None] + rows):
                out["path"].append(path)
                out["row_number"].append(i)
                out["headers"].append(header if i == 0 else None)
                out["fields"].append(r)
                out["error"].append(None)
        yield pd.DataFrame(out)


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The first sheet of every ``.xlsx`` workbook under ``path``, decoded on executors.

    A workbook cannot be split, so work spreads by file. Without ``columns`` the
    result is ``(path, row_number, headers, fields, error)`` with the header on
    row 0; with ``columns`` it is one text column per requested header name
    (NULL where a workbook lacks it) plus ``path`` and ``row_number``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    files = files.repartition(max(1, spark.sparkContext.defaultParallelism))
    parsed = files.mapInPandas(
        _decode_workbooks, "path string, row_number bigint, headers array<string>, fields array<string>, error string"
    )
    if columns is None:
        return parsed
    heads = parsed.where(F.col("row_number") == 0).select(
        "path", *[F.array_position("headers", F.lit(c)).cast("int").alias(f"__i{i}") for i, c in enumerate(columns)]
    )
    data = parsed.where(F.col("row_number") >= 1).join(heads, "path")
    return data.select(
        "path", "row_number",
        *[F.when(F.col(f"__i{i}") > 0, F.try_element_at("fields", F.col(f"__i{i}"))).alias(c) for i, c in enumerate(columns)],
    )


# --- dispatch and storage ----------------------------------------------------------------

READERS = {".csv": "csv", ".json": "json", ".parquet": "parquet", ".xlsx": "xlsx"}


def load_table(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a file (or folder of files) by its lower-cased extension; unknown extensions fail."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    kind = READERS.get(ext)
    if kind == "csv":
        return read_csv(spark, path, **options)
    if kind == "json":
        return read_json(spark, path, **options)
    if kind == "parquet":
        return read_parquet(spark, path)
    if kind == "xlsx":
        return read_workbooks(spark, path, **options)
    raise ValueError(f"unsupported file type {ext!r} for {path}")


def save_dataset(
    df: DataFrame,
    base_path: str,
    name: str,
    owner: str,
    filename: str | None = None,
    description: str | None = None,
    tags: Sequence[str] = (),
    is_public: bool = False,
    access_level: str = "private",
    uploaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Write ``df`` to ``base_path/<id>`` and return its one-row catalog entry.

    The id is the MD5 of name, owner and upload time; the row count is observed
    on the write itself, so the data is read once.
    """
    spark = df.sparkSession
    uploaded_at = uploaded_at or dt.datetime.now().replace(microsecond=0)
    stamp = uploaded_at.isoformat()
    dataset_id = hashlib.md5(f"{name}_{owner}_{stamp}".encode()).hexdigest()
    obs = Observation(f"save_{dataset_id}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(os.path.join(base_path, dataset_id))
    rows = int(obs.get["rows"])
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(os.path.join(base_path, dataset_id))
    size = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(target).getLength()
    return spark.createDataFrame(
        [(dataset_id, name, filename or name, size / 1048576.0, rows, len(df.columns), uploaded_at, owner, description,
          list(tags), is_public, access_level)],
        "id string, name string, filename string, file_size_mb double, rows bigint, columns int, upload_date timestamp_ntz, "
        "uploaded_by string, description string, tags array<string>, is_public boolean, access_level string",
    )
