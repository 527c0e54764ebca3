"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams of one to three bytes that both
contain (presence, not counts), relative to how many each contains. A bounded
sample of labelled texts gives landmarks; the Nystrom method turns similarities
to the landmarks into features, and kernel ridge regression learns one score per
language against the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tablescope.llm.workspace import ship

ship(__name__)

BITS = 15
UNKNOWN = "und"
_BATCH = 256


def presence(text: bytes) -> np.ndarray:
    """Which of 2**BITS hashed n-grams of one to three bytes occur in the text."""
    found = np.zeros(1 << BITS, bool)
    gram = np.zeros(len(text), np.uint32)
    data = np.frombuffer(text, np.uint8)
    for n in (1, 2, 3):
        if len(data) < n:
            break
        gram = (gram[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
        found[((gram + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
    return found


@dataclass
class LanguageModel:
    """``grams``: the hashed n-grams that landmarks contain; ``weights``: from similarities to scores per language."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def similarities(self, found: np.ndarray) -> np.ndarray:
        shared = found[:, self.grams].astype(np.float32) @ self.landmarks
        return shared / np.sqrt(np.maximum(found.sum(axis=1), 1))[:, None]

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Shares per language that add up to one, from the regression's scores (about -1 to 1)."""
        value = np.exp(4 * np.clip(self.similarities(found) @ self.weights, -5, 5))
        return value / value.sum(axis=1, keepdims=True)


def fit(found: np.ndarray, labels: list[str], landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """Fit on presence rows and their languages. Landmarks are taken from all languages in turn."""
    languages = sorted(set(labels))
    by_language = [[i for i, x in enumerate(labels) if x == name] for name in languages]
    turns = [rows[k] for k in range(max(map(len, by_language))) for rows in by_language if k < len(rows)]
    marks = found[turns[:landmarks]]
    grams = np.flatnonzero(marks.any(axis=0))
    scaled = marks[:, grams].astype(np.float32).T / np.sqrt(np.maximum(marks.sum(axis=1), 1))
    model = LanguageModel(languages, grams, scaled, np.zeros((len(marks), len(languages))))
    values, vectors = np.linalg.eigh(model.similarities(marks).astype(np.float64))
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = model.similarities(found) @ whiten
    target = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    normal = features.T @ features + ridge * len(found) * np.eye(features.shape[1])
    model.weights = whiten @ np.linalg.solve(normal, features.T @ target)
    return model


def _presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.packbits(presence(t)).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["lang", "found"])


def train(
    labelled: DataFrame, per_language: int = 400, landmarks: int = 128,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language, picked by a hash of their id.

    Rows without id, text or language are passed over, and of rows with one id all may be taken. Without any labelled
    text the model knows no language and finds every text to be ``und``. What comes to the driver is a bit per hashed
    n-gram (4 KB) for each picked text, however long the text.
    """
    known = labelled.dropna(subset=[id_col, text_col, lang_col])
    order = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col))
    picked = known.select(id_col, lang_col).withColumn("turn", order).filter(F.col("turn") <= per_language)
    texts = known.join(F.broadcast(picked.select(id_col).distinct()), id_col)
    rows = texts.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary")).mapInArrow(
        _presence_rows, "lang string, found binary"
    ).collect()
    if not rows:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros((0, 0)))
    rows.sort(key=lambda r: (r["lang"], r["found"]))
    found = np.stack([np.unpackbits(np.frombuffer(r["found"], np.uint8)).astype(bool) for r in rows])
    return fit(found, [r["lang"] for r in rows], landmarks)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, _BATCH):
                part = batch.slice(k, _BATCH)
                readable = part.column("readable").to_numpy(zero_copy_only=False)
                names, best = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if model.languages:
                    scores = model.scores(np.stack([presence(t) for t in part.column("data").to_pylist()]))
                    names = np.where(readable, np.array(model.languages, object)[scores.argmax(axis=1)], UNKNOWN)
                    best = np.where(readable, scores.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(names, pa.string()), pa.array(best, pa.float64())], names=["row", "lang_pred", "score"]
                )

    return run


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[Column | str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row, with ``lang_pred`` and ``score`` (0 to 1) from its whole text alone.

    Texts that are null or have no letter get ``und`` and score 0. Columns to keep that are called ``lang_pred`` or
    ``score`` give way to the new ones; keep them in a struct if they matter.
    """
    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("readable")
    row = F.struct(*keep).alias("row")
    given = docs.select(row, readable, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    found = given.mapInArrow(_predict(model), T.StructType([given.schema["row"]]).add("lang_pred", "string").add("score", "double"))
    kept = [c for c in given.schema["row"].dataType.names if c not in ("lang_pred", "score")]
    return found.select(*(F.col("row").getField(c).alias(c) for c in kept), "lang_pred", "score")
