"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, each term has a short vector, and every pair of terms
in a text adds the product of their vectors. So two words can count together for
more than they do apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tablescope.llm.workspace import ship

ship(__name__)

TERMS = 1 << 20
#: Terms of fewer labelled texts are not looked at in pairs: too few texts would have both.
PAIRED_TEXTS = 20
#: How clearly (chi-square) a term, or a pair, must go with a label. Among many millions of pairs, chance hardly passes 30.
SURPRISING_TERM, SURPRISING_PAIR = 12, 30
_STRIP = b".,;:!?\"'()[]{}<>|*-_"


def terms(text: bytes) -> np.ndarray:
    """Hashed distinct terms: words in lower case, and the first four bytes of longer words for their other forms."""
    words = {w.strip(_STRIP) for w in set(text.lower().split())}
    found = words | {w[:4] + b"~" for w in words if len(w) > 4}
    return np.unique(np.fromiter(map(zlib.crc32, found), np.uint32, len(found)) % TERMS)


@dataclass
class FactorizationMachine:
    """``slot`` maps a hashed term to its row in ``weight`` and ``factors``; the last row, for all other terms, is zero."""

    slot: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        rows = self.slot[found]
        rows = rows[rows < len(self.weight) - 1]
        vectors = self.factors[rows]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        margin = self.bias + self.weight[rows].sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30)))) if np.isfinite(margin) else 0.0


def _telling(packed: np.ndarray, toxic: int, total: int, tile: int):
    """Terms of two tiles that, with another one, say more or less about the label than both do apart.

    ``packed`` has a row of bits per term: the texts with it, the ``toxic`` ones first. For each pair, the share of toxic
    texts with both, one or none of its terms is compared with a sum of two effects.
    """

    def texts_with(start: int) -> np.ndarray:
        return np.unpackbits(packed[start * tile : (start + 1) * tile], axis=1, count=total).astype(np.float32)

    def four_cells(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        both, one, other = a @ b.T, a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
        return both, one - both, other - both, a.shape[1] - one - other + both

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = toxic / total
        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                first, second = texts_with(a), texts_with(b)
                bad = four_cells(first[:, :toxic], second[:, :toxic])
                texts = [x + y for x, y in zip(bad, four_cells(first[:, toxic:], second[:, toxic:]))]
                rate = [x / np.maximum(n, 1) for x, n in zip(bad, texts)]
                noise = share * (1 - share) * sum(1 / np.maximum(n, 1) for n in texts)
                clear = (rate[0] - rate[1] - rate[2] + rate[3]) ** 2 > SURPRISING_PAIR * noise
                one, other = np.nonzero(clear & (np.minimum.reduce(texts) >= 3))
                found = np.union1d(one + a * tile, other + b * tile)
                yield pa.RecordBatch.from_arrays([pa.array(found)], names=["term"])

    return run


def paired_terms(spark: SparkSession, found: list[np.ndarray], labels: np.ndarray, tile: int = 1024) -> np.ndarray:
    """The terms that tell the label together with another one, among all that occur in ``PAIRED_TEXTS`` texts or more.

    All pairs are counted, a pair of tiles at a time on the executors. ``found`` has the hashed terms of each text.
    """
    columns = np.concatenate(found).astype(np.int64)
    rows = np.repeat(np.argsort(np.argsort(-labels, kind="stable")), [len(x) for x in found])
    some = np.flatnonzero(np.bincount(columns, minlength=TERMS) >= PAIRED_TEXTS)
    place = np.full(TERMS, -1)
    place[some] = np.arange(len(some))
    rows, columns = rows[place[columns] >= 0], place[columns[place[columns] >= 0]]
    packed = np.zeros((len(some), -(-len(found) // 8)), np.uint8)
    np.bitwise_or.at(packed, (columns, rows >> 3), (128 >> (rows & 7)).astype(np.uint8))
    tiles = -(-len(some) // tile)
    pairs = spark.range(0, tiles * tiles, 1, max(1, tiles * tiles)).selectExpr(f"id div {max(1, tiles)} as a", f"id % {max(1, tiles)} as b")
    told = pairs.filter("a <= b").mapInArrow(_telling(packed, int(labels.sum()), len(found), tile), "term long").distinct()
    return some[[r["term"] for r in told.collect()]]


def fit(
    found: list[np.ndarray], labels: np.ndarray, paired: np.ndarray, size: int = 4, epochs: int = 300, rate: float = 0.1
) -> FactorizationMachine:
    """Fit by gradient descent on the logistic loss, over all terms that go with one of the labels, alone or ``paired``."""
    labels = labels.astype(np.float64)
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    columns = np.concatenate(found).astype(np.int64)
    total, positive = np.bincount(columns, minlength=TERMS), np.bincount(columns, labels[rows], minlength=TERMS)
    share = labels.mean()
    surprise = (positive - total * share) ** 2 / np.maximum(total * share * (1 - share), 1e-9)
    chosen = np.union1d(np.flatnonzero((surprise > SURPRISING_TERM) & (total >= 3)), paired)
    slot = np.full(TERMS, len(chosen), np.int32)
    slot[chosen] = np.arange(len(chosen))
    inside = slot[columns] < len(chosen)
    rows, columns = rows[inside], slot[columns[inside]]

    random = np.random.default_rng(0)
    values = np.c_[np.zeros(len(chosen)), random.normal(0, 0.05, (len(chosen), size))]
    bias, first, second, bias_moment = 0.0, np.zeros_like(values), np.zeros_like(values), 0.0
    importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / len(labels)  # both labels count alike
    spread = lambda what: np.stack([np.bincount(rows, x, minlength=len(found)) for x in what.T], axis=1)
    for step in range(1, epochs + 1):
        entries = values[columns]
        sums = spread(entries)
        squares = spread(entries[:, 1:] ** 2)
        margin = bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * importance
        change = np.c_[np.ones(len(rows)), sums[rows, 1:] - entries[:, 1:]] * error[rows, None]
        slope = np.stack([np.bincount(columns, x, minlength=len(chosen)) for x in change.T], axis=1) + 1e-5 * values
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        bias_moment = 0.9 * bias_moment + 0.1 * error.sum()
        bias -= rate * bias_moment
    values = np.r_[values, np.zeros((1, size + 1))]
    return FactorizationMachine(slot, bias, values[:, 0], values[:, 1:])


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms(t).astype("<u4").tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["label", "found"])


def train(docs: DataFrame, labels: DataFrame, per_label: int = 4000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Learn from at most ``per_label`` texts of each label, picked by a hash of their id.

    What comes to the driver are the hashed terms of those texts, at most 4 MB for one text. Rows without id or label
    are passed over, and an id with several labels counts as toxic if one of them says so. Of rows with one id, each
    text is learned. Without texts of both labels there is nothing to tell apart, and the model scores every text 0.
    """
    known = labels.dropna(subset=[id_col, label_col]).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    picked = [known.filter(F.col("label") == x).orderBy(F.xxhash64(id_col), id_col).limit(per_label) for x in (0, 1)]
    texts = docs.dropna(subset=[text_col]).join(F.broadcast(picked[0].unionByName(picked[1])), id_col)
    rows = texts.select("label", F.col(text_col).cast("binary")).mapInArrow(_term_rows, "label int, found binary").collect()
    if len({r["label"] for r in rows}) < 2:
        return FactorizationMachine(np.zeros(TERMS, np.int32), -np.inf, np.zeros(1), np.zeros((1, 1)))
    rows.sort(key=lambda r: (r["label"], r["found"]))
    found, toxic = [np.frombuffer(r["found"], "<u4") for r in rows], np.array([r["label"] for r in rows])
    return fit(found, toxic, paired_terms(docs.sparkSession, found, toxic))


def _scores(model: FactorizationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.score(terms(t)) for t in batch.column("data").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], names=["row", "score"])

    return run


def score(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", keep: list[Column | str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with ``score``, from 0 to 1, of its whole text. A null text counts as empty.

    A column to keep that is called ``score`` gives way to the new one; keep it in a struct if it matters.
    """
    given = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    kept = [c for c in given.schema["row"].dataType.names if c != "score"]
    found = given.mapInArrow(_scores(model), T.StructType([given.schema["row"]]).add("score", "double"))
    return found.select(*(F.col("row").getField(c).alias(c) for c in kept), "score")
