"""Repeated passages: bytes covered by a string of ``length`` bytes that starts at two or more places.

Sorting every suffix of a corpus needs many times its size on disk. Here only a
sample of suffixes is named and grouped, and the answer for the positions in
between is induced from the sample, in steps of finer resolution:

1. Every window of ``length`` bytes is tied to an anchor, the position in it
   with the smallest 8-byte hash. The choice depends on the window's bytes
   alone, so equal windows have their anchor at the same offset. Consecutive
   windows with one anchor form a *run*.
2. A run is named twice: by its *core*, the bytes that all windows at such
   offsets share, and by its *body*, all bytes its windows cover. Windows can
   only repeat where a core repeats; where a body repeats, all its windows do.
3. Runs whose core repeats under different bodies stay open. One run for each
   different body is cut into shorter runs, which are named in the same way,
   until a run is a single window.

Spark counts names with partial sums, so copies in any number meet as one row
per task. The most frequent names are sent to all tasks, which match their own
rows; only rows of the other names are shuffled by name. No task ever holds a
large group of equal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from tablescope.llm.workspace import saved, ship

ship(__name__)

GRAM = 8
#: Starts per run at each step; the last step decides single windows.
STEPS = (200, 16, 1)
#: Names sent to all tasks; any other name has less than a thousandth of the rows.
FREQUENT = 1000
RUN = "id long, rev int, first int, lo int, hi int, base int, core long, body long"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = np.uint64(34)


def anchors(data: bytes, length: int) -> np.ndarray:
    """The anchor of every window of ``length`` bytes: the leftmost position of its smallest gram hash."""
    grams = len(data) - GRAM + 1
    value = np.ndarray((grams,), dtype="<u8", buffer=data, strides=(1,)) * _MIX
    value ^= value >> np.uint64(29)
    value *= _MIX
    value >>= _POSITION_BITS
    value <<= _POSITION_BITS
    value |= np.arange(grams, dtype=np.uint64)
    reach, span, windows = length - GRAM + 1, 1, len(data) - length + 1
    while span * 2 <= reach:
        value = np.minimum(value[:-span], value[span:])
        span *= 2
    value = np.minimum(value[:windows], value[reach - span : reach - span + windows])
    return (value & np.uint64((1 << 34) - 1)).astype(np.int64)


def named_runs(data: bytes, first: int, base: np.ndarray, starts: np.ndarray, length: int, step: int) -> list[tuple]:
    """Cut ``starts`` into runs of at most ``step`` windows and name each by core and body.

    ``base`` holds, for each start, the position its offset is counted from; ``first`` is where ``data`` begins in
    its document. Returns (lo, hi, base, core, body) with positions in the document.
    """
    block = (base - starts) // step
    cut = np.flatnonzero((np.diff(base) != 0) | (np.diff(block) != 0)) + 1
    lo, hi = starts[np.r_[0, cut]], starts[np.r_[cut - 1, len(starts) - 1]]
    origin = (base - block * step)[np.r_[0, cut]]
    name = xxhash.xxh3_64_intdigest
    return [
        (a + first, b + first, c + first, name(data[c : c + length - step + 1], 1), name(data[a : b + length], 2))
        for a, b, c in zip(lo.tolist(), hi.tolist(), origin.tolist())
    ]


def _batch(keys: list[tuple], runs: list[tuple]) -> pa.RecordBatch:
    ids, revs, first = zip(*keys) if keys else ((), (), ())
    lo, hi, base, core, body = zip(*runs) if runs else ((), (), (), (), ())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(revs, pa.int32()),
            pa.array(first, pa.int32()),
            pa.array(lo, pa.int32()),
            pa.array(hi, pa.int32()),
            pa.array(base, pa.int32()),
            pa.array(np.array(core, dtype=np.uint64).view(np.int64)),
            pa.array(np.array(body, dtype=np.uint64).view(np.int64)),
        ],
        names=["id", "rev", "first", "lo", "hi", "base", "core", "body"],
    )


def _first_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = [], []
            for i, rev, data in zip(*(batch.column(k).to_pylist() for k in range(3))):
                anchor = anchors(data, length)
                found = named_runs(data, 0, anchor, np.arange(len(anchor)), length, STEPS[0])
                keys += [(i, rev, 0)] * len(found)
                runs += found
                if len(runs) > 200_000:
                    yield _batch(keys, runs)
                    keys, runs = [], []
            yield _batch(keys, runs)

    return run


def _finer_runs(length: int, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = [], []
            for i, rev, first, lo, hi, base, data in zip(*(batch.column(k).to_pylist() for k in range(7))):
                starts = np.arange(lo - first, hi - first + 1)
                found = named_runs(data, first, np.full(len(starts), base - first), starts, length, step)
                keys += [(i, rev, first)] * len(found)
                runs += found
            yield _batch(keys, runs)

    return run


def with_names(runs: DataFrame, names: DataFrame, keys: list[str]) -> DataFrame:
    """Runs joined to ``names``, which has one row for each name in ``keys`` and its number of runs ``n``.

    Runs of the most frequent names stay in the partitions they are in, so a passage in very many documents is no
    single task's work.
    """
    frequent = F.broadcast(names.orderBy(F.desc("n"), *keys).limit(FREQUENT))
    others = runs.join(frequent.select(keys), keys, "left_anti").join(names, keys)
    return runs.join(frequent, keys).unionByName(others).drop("n")


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat whole, and the open ones: a run for each different body under a repeated core."""
    cores = runs.groupBy("core").agg(
        F.count(F.lit(1)).alias("n"), F.min("body").alias("least"), F.max("body").alias("most")
    )
    repeated = cores.filter("n > 1").select("core", "n", (F.col("least") == F.col("most")).alias("alike"))
    hits = saved(with_names(runs, saved(repeated, "repeated-cores"), ["core"]), "repeated-runs")
    mixed = hits.filter("not alike")
    place = F.struct("id", "rev", "first", "lo", "hi", "base")
    bodies = saved(mixed.groupBy("core", "body").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")), "bodies")
    again = with_names(mixed, bodies.filter("n > 1").select("core", "body", "n"), ["core", "body"])
    columns = ["id", "rev", "lo", "hi"]
    return hits.filter("alike").select(columns).unionByName(again.select(columns)), bodies.select("at.*")


def _keyed(docs: DataFrame, id_col: str, text_col: str, carry: tuple = ()) -> DataFrame:
    """Documents under a key that tells rows with one id and different texts apart."""
    return docs.select(
        *([F.struct(*carry).alias("carried")] if carry else []),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
        F.hash(text_col).alias("rev"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"),
    )


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Starts of repeated windows: (id, rev, lo, hi), each start in lo..hi beginning a string found elsewhere too.

    ``id`` and ``rev`` are the document key used by :func:`without_repeats`. Spans may overlap or appear twice.
    """
    texts = _keyed(docs, id_col, text_col)
    long_enough = texts.filter(F.octet_length("data") >= length)
    runs = saved(long_enough.mapInArrow(_first_runs(length), RUN), "runs")
    spans, open_runs = _settle(runs)
    # The bytes of each open run, cut out once; finer steps read them from here.
    pieces = saved(
        texts.join(open_runs, ["id", "rev"]).select(
            "id", "rev", F.col("lo").alias("first"), "lo", "hi", "base",
            F.substring("data", F.col("lo") + 1, F.col("hi") - F.col("lo") + length).alias("piece"),
        ),
        "open-runs",
    )
    for step in STEPS[1:]:
        more, open_runs = _settle(saved(pieces.mapInArrow(_finer_runs(length, step), RUN), "runs"))
        spans = spans.unionByName(more)
        pieces = open_runs.join(pieces.select("id", "rev", "first", "piece"), ["id", "rev", "first"])
    return spans


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for data, spans in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist()):
                joined: list[list[int]] = []
                for lo, hi in sorted((s["lo"], s["hi"] + length) for s in spans or ()):
                    if joined and lo <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], hi)
                    else:
                        joined.append([lo, hi])
                edges = [0, *(x for pair in joined for x in pair), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in joined])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            names = [n for n in batch.schema.names if n not in ("data", "spans")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                names=[*names, "kept", "removed"],
            )

    return run


def without_repeats(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every document with the bytes of repeated passages removed.

    Returns ``id_col``, ``n_bytes`` of the text, ``kept`` (binary, what remains, in order) and ``removed`` (array of
    byte ranges start..end, joined where they touch), one row per input row. All copies of a passage go, the first
    one too. A null text counts as empty, texts shorter than ``length`` stay as they are, and rows with a null or
    repeated id are documents of their own. Of the other columns, those named in ``carry`` are returned as they are.
    """
    spans = repeated_spans(docs, length, id_col, text_col)
    by_document = spans.groupBy("id", "rev").agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    joined = _keyed(docs, id_col, text_col, carry).join(by_document, ["id", "rev"], "left")
    given = joined.select(*(["carried"] if carry else []), "id", F.octet_length("data").cast("long").alias("n_bytes"), "data", "spans")
    ranges = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))
    same = T.StructType([f for f in given.schema if f.name not in ("data", "spans")])
    cut = given.mapInArrow(_cut(length), same.add("kept", "binary").add("removed", ranges))
    null_id = F.nullif("id", F.lit(-(2**63)))
    return cut.select(null_id.alias(id_col), "n_bytes", "kept", "removed", *(["carried.*"] if carry else []))
