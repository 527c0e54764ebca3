"""Exact duplicates, found by a stream that remembers every text it has seen."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablescope.llm.workspace import saved
from tablescope.session import shared_dir

#: State on disk, and no space set aside in advance for each of its many small parts.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Bits of the largest Bloom filter: 8 MB, whatever the size of the table.
FILTER_BITS = 1 << 26


def _filter_settings(digests: int) -> dict[str, str]:
    """Have Spark drop rows before they are shuffled for a join, by a Bloom filter with ten bits per wanted digest.

    From 7 million digests on, the filter stays as large as it is and lets more other rows through, which the join drops.
    """
    items, bits = str(max(1, digests)), str(min(FILTER_BITS, max(64, 10 * digests)))
    settings = {
        "enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": str(1 << 60),
        "expectedNumItems": items, "maxNumItems": items, "numBits": bits, "maxNumBits": bits,
    }
    return {f"spark.sql.optimizer.runtime.bloomFilter.{key}": value for key, value in settings.items()}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one step."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def normal_text(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _first_seen(arrivals: DataFrame, folder: str) -> DataFrame:
    """Stream ``arrivals`` (id, digest) from their folder through keyed state.

    Returns (digest, keep_id, group_size) of the digests seen more than once. The state holds one entry per digest, on
    disk, and never expires.
    """
    spark, out = arrivals.sparkSession, shared_dir(arrivals.sparkSession, "first-seen")
    with _settings(spark, STATE_SETTINGS):
        seen = spark.readStream.schema(arrivals.schema).parquet(folder).groupBy("digest").agg(
            F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        changed = seen.writeStream.outputMode("update").trigger(availableNow=True)
        changed = changed.option("checkpointLocation", shared_dir(spark, "seen-state"))
        changed.foreachBatch(lambda rows, n: rows.write.mode("overwrite").parquet(f"{out}/batch={n}")).start().awaitTermination()
    written = spark.read.schema("digest string, keep_id long, group_size long, batch long").parquet(out)
    repeated = written.filter("group_size > 1").groupBy("digest")
    return repeated.agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """Which documents repeat another one, after white space is made uniform.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. Texts that share a digest are compared in full with the text that stays, and told
    apart if they differ. Null texts count as empty. Null ids come after all others; rows that also repeat the id of
    the row that stays are all marked as kept.

    Only built-in functions run on the rows. Copies are counted before they are shuffled, and joins match rows to one
    row per digest, so a text that makes up a large part of the table is spread over tasks. Texts without a copy stay
    where they are, but for the few that a Bloom filter of the repeated digests lets through.
    """
    spark, folder = docs.sparkSession, shared_dir(docs.sparkSession, "digests")
    text = normal_text(text_col)
    named = docs.select(F.col(id_col).cast("long").alias("id"), digest(text).alias("digest"))
    named.write.parquet(folder)
    arrivals = spark.read.schema(named.schema).parquet(folder)
    if arrivals.isEmpty():
        return arrivals.selectExpr(
            f"id as `{id_col}`", "id as keep_id", "id as group_size", "true as kept", "digest as text_sha256"
        )
    repeated = saved(_first_seen(arrivals, folder), "text-groups")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), digest(text).alias("digest"), text.alias("text"))
    # All groups pass this filter: Spark makes a Bloom filter only of a table that is filtered.
    with _settings(spark, _filter_settings(repeated.count())):
        hits = saved(texts.join(repeated.filter("group_size > 1").select("digest", "keep_id"), "digest"), "repeated-texts")
    stays = hits.filter("id <=> keep_id").groupBy("digest").agg(F.min("text").alias("first_text"))
    differing = saved(hits.join(stays, "digest").filter("text <> first_text").select("id", "digest", "text"), "differing")
    if differing.isEmpty():
        keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
        rows = arrivals.join(repeated, "digest", "left").select(
            "id", "digest", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")
        )
    else:  # one digest for different texts
        split = arrivals.join(differing.distinct(), ["id", "digest"], "left").withColumn("other", F.coalesce("text", F.lit("")))
        split = split.withColumn("differs", F.col("text").isNotNull()).drop("text")
        keys = ["digest", "differs", "other"]
        rows = split.join(split.groupBy(keys).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), keys)
    return rows.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
