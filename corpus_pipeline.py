"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before kept, and its result is
written before the next one starts, so a lost executor costs no more than the
stage at work. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablescope.functions.columns import col_ref
from tablescope.llm import exact, language, packing, queries, repeats, simhash
from tablescope.llm.workspace import saved
from tablescope.sources.tables import read_table

#: Some 40 words or more: the least length of a repeated passage, in bytes.
PASSAGE = 250


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids; null matches null."""
    ids = ids.select(F.col("doc_id").alias("wanted")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["wanted"]), "left_semi")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the language found into ``lang``, and drop documents without one: null texts and texts without letters."""
    model = language.train(docs)
    if not model.languages:  # no document says what language it is in
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, keep=[F.struct(*map(col_ref, docs.columns)).alias("doc")])
    known = found.filter(F.col("lang_pred") != language.UNKNOWN)
    return known.select(*(F.col("lang_pred" if c == "lang" else f"doc.`{c}`").alias(c) for c in docs.columns))


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id."""
    kept = saved(exact.exact_duplicates(docs).filter("kept").groupBy("doc_id").count(), "kept-ids")
    left = _only(docs, kept)
    return left if kept.filter("count > 1").isEmpty() else left.dropDuplicates(["doc_id", "text"])


def first_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = simhash.near_duplicates(docs, radius=3, shingle=3)
    return _only(docs, groups.filter("doc_id <=> component_id"))


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ``PASSAGE`` bytes or more that occur elsewhere too; documents with nothing left go."""
    others = F.struct(*(col_ref(c) for c in docs.columns if c not in ("doc_id", "text"))).alias("others")
    cut = repeats.without_repeats(docs.select("doc_id", "text", others), PASSAGE, carry=("others",))
    # A cut can fall within a character; what is left of one is dropped.
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.size("removed") == 0, F.col("kept").cast("string")).otherwise(text)
    left = cut.filter("n_bytes = 0 or octet_length(kept) > 0").select("doc_id", text.alias("text"), "others")
    renewed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return left.select(*(renewed.get(c, F.col("others").getField(c).alias(c)) for c in docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences."""
    return packing.pack(docs, queries.SEQUENCE, queries.PACKED_LENGTH, "source", queries.TEXT_CLUSTER)


STAGES = [
    ("language", known_languages),
    ("exact duplicates", first_copies),
    ("near duplicates", first_of_near_copies),
    ("repeated passages", unrepeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
