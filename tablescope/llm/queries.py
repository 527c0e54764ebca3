"""Ready-made corpus jobs ``(spark, folder) -> DataFrame`` over the tables ``documents``, ``embeddings``, ``labels`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablescope.llm import clusters, exact, language, licenses, packing, pieces, repeats, simhash, tokens, toxicity, urls, vectors
from tablescope.sources.tables import read_table

#: Bytes in a training sequence, each document followed by one end mark.
SEQUENCE = 8192
PACKED_LENGTH = "octet_length(coalesce(text, '')) + 1"
#: (verdict, host, start of the path): all of .com but the English pages of example.com, which only www may serve, and no
#: Spanish or French pages of .net.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
TEXT_CLUSTER = "xxhash64(regexp_replace(text, '[ \\\\x09-\\\\x0D]+', ' '))"


def share_of_ids(parts: int, part: int) -> Column:
    """True for the ids whose CRC-32 falls in one part of several; false for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages of 400 bytes or more that occur elsewhere too."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), share_of_ids(4, 2)
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model, keep=["doc_id", held_out.alias("held_out")])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences; no sequence has two documents of one source or copies of one text."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(docs, SEQUENCE, PACKED_LENGTH, "source", TEXT_CLUSTER)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat another one but for white space, and which of each group stays."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash of three-word shingles, three bits apart at most."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), radius=3, shingle=3)


def _tokenizer(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names, read on the driver and sent with the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids in seekable files, described from what the files hold."""
    tokenizer = _tokenizer("byte_bpe_50k.json").decode()
    return tokens.described_tokens(tokens.write_tokens(read_table(spark, folder, "documents"), tokenizer, end_id=2))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to the same text."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with how much of the notice matches and where it is."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), share_of_ids(5, 0)
    model = toxicity.train(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.score(docs, model, keep=["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to others, and their groups."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.95)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the figures of that cluster and a digest of its centroid."""
    members, groups = clusters.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=40, rounds=5, dimension=64)
    total = groups.agg(F.sum("inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    groups = groups.select("cluster", F.col("inertia").alias("cluster_inertia"), digest).crossJoin(total)
    # One row per cluster on the right.
    return members.join(F.broadcast(groups), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be fetched, by the rules for hosts and paths and by what these rules teach about other addresses."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)
