"""Best-fit packing: constraints, whole documents, and the tightest compatible bin."""

from __future__ import annotations

import random
from collections import defaultdict

from tablescope.llm import packing


def plain_best_fit(lengths, sources, clusters, capacity):
    """The same rule by looking at every bin for every piece."""
    bins, placed = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [
            (free, b) for b, (free, s, c) in enumerate(bins)
            if free and free >= lengths[i] and not (sources[i] is not None and sources[i] in s) and not (clusters[i] is not None and clusters[i] in c)
        ]
        if fits:
            free, b = min(fits)
        else:
            b, free = len(bins), capacity
            bins.append((capacity, set(), set()))
        placed[i] = (b, capacity - free)
        bins[b] = (free - lengths[i], bins[b][1] | {sources[i]}, bins[b][2] | {clusters[i]})
    return [placed[i] for i in range(len(lengths))]


def test_same_bins_as_a_search_over_all():
    rng = random.Random(1)
    for n in (0, 1, 300):
        lengths = [rng.randint(1, 100) for _ in range(n)]
        sources = [rng.choice(["hot", "hot", None, *"abcdefgh"]) for _ in range(n)]
        clusters = [rng.choice([None, *range(60)]) for _ in range(n)]
        assert packing.best_fit(lengths, sources, clusters, 100) == plain_best_fit(lengths, sources, clusters, 100)


def test_every_byte_is_packed_once(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 1, 50, 99, 100, 101, 1000, rng.randint(1, 90)]), rng.choice("aaab") + str(i % 7), i // 3) for i in range(500)]
    rows += [(None, 10, None, None), (3, None, "a", 1), (3, None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, n int, source string, start long")
    got = packing.pack(docs, 100, "n", "source", "start", shard=100).collect()
    by_doc, by_bin = defaultdict(int), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]] += r["length"]
        by_bin[r["bin_id"]].append(r)
    assert {r[0] for r in rows} == set(by_doc) and sum(by_doc.values()) == sum(r[1] or 0 for r in rows)
    source = {r[0]: r[2] for r in rows}
    for pieces in by_bin.values():
        pieces.sort(key=lambda r: (r["bin_offset"], r["length"]))
        end = 0
        for r in pieces:
            assert r["bin_offset"] >= end
            end = r["bin_offset"] + r["length"]
        assert end <= 100
        known = [source[r["doc_id"]] for r in pieces if source[r["doc_id"]]]
        assert len(known) == len(set(known))
    assert packing.pack(docs.limit(0), 100, "n", "source", "start").count() == 0
