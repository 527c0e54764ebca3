"""SimHash fingerprints and their groups, against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tablescope.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits: list[int], radius: int) -> list[int]:
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdÉ") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "TWO words x y", "\x1cone two three"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        texts += [" ".join(words)] * rng.randint(1, 2)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs.repartition(3)).collect()}
    bits = [plain_fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == bits
    want = plain_groups(bits, 3)
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert len(set(want)) < len(set(bits))


def test_tiles_join_what_all_pairs_join():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 60, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(600)], np.uint64)
    bits = np.unique(rng.choice(base, 600) ^ flips)
    half = len(bits) // 2
    links = [
        *simhash.tile_links(bits[:half], bits[:half], 3),
        *simhash.tile_links(bits[half:], bits[half:], 3),
        *simhash.tile_links(bits[:half], bits[half:], 3),
    ]
    assert all((a ^ b).bit_count() <= 3 for a, b in links) and len(links) < 2 * len(bits)
    place, group = {int(b): i for i, b in enumerate(bits)}, list(range(len(bits)))
    for a, b in links:
        old, new = sorted((group[place[a]], group[place[b]]), reverse=True)
        group = [new if g == old else g for g in group]
    assert group == plain_groups([int(b) for b in bits], 3)


def test_pairs_too_far_apart_by_their_counts_are_not_compared(monkeypatch):
    bits = np.unique(np.random.default_rng(8).integers(0, 2**64, 20_000, dtype=np.uint64))
    bits = bits[np.bitwise_count(bits) == 32]
    compared, count = [], np.bitwise_count
    monkeypatch.setattr(simhash.np, "bitwise_count", lambda x: compared.append(x.size) or count(x))
    links = simhash.tile_links(bits, bits, 3)
    assert all(a != b for a, b in links)
    assert sum(compared) < len(bits) ** 2 / 5
    nothing = bits[:0]
    assert simhash.tile_links(nothing, nothing, 3) == simhash.tile_links(bits, nothing, 3) == []


def test_small_tiles_empty_table_and_null_ids(spark):
    bits = [(x,) for x in range(40)]
    links = simhash.close_fingerprints(spark.createDataFrame(bits, "bits long"), radius=1, tile=4).collect()
    assert {r["a"] for r in links} | {r["b"] for r in links} == set(range(40))
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "same text here"), (7, "same text here"), (7, "same text here")], "doc_id long, text string")
    assert sorted(map(str, (r["component_id"] for r in simhash.near_duplicates(rows).collect()))) == ["7", "7", "7"]
