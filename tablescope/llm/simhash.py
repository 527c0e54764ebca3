"""Near-duplicate texts by SimHash: fingerprints of word shingles, linked by an exact comparison in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tablescope.llm.components import connected_components
from tablescope.llm.workspace import saved, ship

ship(__name__)

#: Fingerprints in a tile; a task compares two tiles.
TILE = 1 << 16
_ROWS = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64 bits: bit i is set if it is set in over half of the XXH64 values (seed 42) of the text's word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. Shorter texts are one shingle;
    a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[: max(0, len(words) - shingle)]].tolist()
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    votes = np.zeros(64, np.int64)
    name = xxhash.xxh64_digest
    for k in range(0, len(starts), 4096):
        hashes = b"".join([name(joined[a:b], 42) for a, b in zip(starts[k : k + 4096], ends[k : k + 4096])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "bits"])

    return run


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of each whole text: (id, bits), bits as a signed long. A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("id"), text).mapInArrow(
        _fingerprints(shingle), "id long, bits long"
    )


def _by_counts(bits: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different bit counts of the four quarters, and the positions of the fingerprints that have each."""
    quarters = (bits[:, None] >> np.array([0, 16, 32, 48], np.uint64)) & np.uint64(0xFFFF)
    counts, which = np.unique(np.bitwise_count(quarters).astype(np.int64), axis=0, return_inverse=True)
    which = which.reshape(-1)
    return counts, np.split(np.argsort(which, kind="stable"), np.cumsum(np.bincount(which))[:-1])


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between two tiles (or within one, given twice) that join all that the tiles' close pairs join.

    Every pair is compared unless the bit counts of the quarters alone put it beyond ``radius``: fingerprints differ in
    at least as many bits as these counts do. Of the close pairs, only those that join two groups not joined before are
    returned: fewer than there are fingerprints.
    """
    nodes = np.concatenate([left, right])
    if not len(left) or not len(right):
        return []
    # Equal fingerprints are one group from the start, so a tile compared with itself joins no fingerprint to itself.
    group, links = np.unique(nodes, return_inverse=True)[1], []
    (counts_l, members_l), (counts_r, members_r) = _by_counts(left), _by_counts(right)
    blocks = ((c, m[k : k + _ROWS]) for c, m in zip(counts_l, members_l) for k in range(0, len(m), _ROWS))
    for counts, rows in blocks:
        within = np.flatnonzero(np.abs(counts_r - counts).sum(axis=1) <= radius)
        if not len(within):
            continue
        columns = np.concatenate([members_r[i] for i in within])
        close = np.bitwise_count(left[rows][:, None] ^ right[columns][None, :]) <= radius
        for i in np.flatnonzero(close.any(axis=1)):
            near = columns[close[i]] + len(left)
            groups, where = np.unique(group[near], return_index=True)
            new = groups != group[rows[i]]
            if new.any():
                links += [(int(nodes[rows[i]]), int(nodes[x])) for x in near[where[new]]]
                group[np.isin(group, groups[new])] = group[rows[i]]
    return links


def _compare(radius: int):
    def run(table: pa.Table) -> pa.Table:
        bits = table.column("bits").to_numpy().view(np.uint64)
        side = table.column("side").to_numpy()
        left, right = bits[side == 0], bits[side == 1]
        links = tile_links(left, right if len(right) else left, radius)
        a, b = (np.array([x[k] for x in links], np.uint64).view(np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return run


def close_fingerprints(distinct: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``bits`` within ``radius`` bits of each other, directly or not.

    Fingerprints are laid out in tiles by their number of set bits. Pairs of tiles whose numbers differ by more than
    ``radius`` are skipped, all others are compared completely.
    """
    spark = distinct.sparkSession
    ones = F.bit_count("bits").cast("int")
    sizes = distinct.groupBy(ones.alias("ones")).count().collect()  # 65 rows at most
    parts = {r["ones"]: -(-r["count"] // tile) for r in sizes}
    if not parts:
        return spark.createDataFrame([], "a long, b long")
    shape = spark.createDataFrame(list(parts.items()), "ones int, parts int")
    tiles = shape.select("ones", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    other = tiles.select(F.col("ones").alias("ones_b"), F.col("part").alias("part_b"))
    near = F.col("ones_b").between(F.col("ones"), F.col("ones") + radius)
    pairs = tiles.join(other, near).filter("ones_b > ones or part_b >= part")
    pairs = pairs.withColumn("pair", F.struct("ones", "part", "ones_b", "part_b"))
    within = F.coalesce(F.create_map(*(F.lit(x) for kv in parts.items() for x in kv))[ones], F.lit(1))
    placed = distinct.select("bits", ones.alias("ones"), F.pmod(F.xxhash64("bits"), within).cast("int").alias("part"))
    left = placed.join(pairs.select("ones", "part", "pair"), ["ones", "part"]).select("pair", "bits", F.lit(0).alias("side"))
    second = pairs.filter("ones_b > ones or part_b > part").select(
        F.col("ones_b").alias("ones"), F.col("part_b").alias("part"), "pair"
    )
    right = placed.join(second, ["ones", "part"]).select("pair", "bits", F.lit(1).alias("side"))
    return left.unionByName(right).groupBy("pair").applyInArrow(_compare(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, radius: int = 3, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by chains of at most ``radius`` differing bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest id in the group. Null and empty texts have fingerprint zero and are linked like any other. Null ids are
    passed over when the smallest is taken. Copies count as one fingerprint in all comparisons.
    """
    marked = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = saved(marked.groupBy("bits").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(distinct.select("bits"), radius))
    joined = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    joined = saved(joined, "grouped-fingerprints")
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    by_bits = joined.join(named, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
