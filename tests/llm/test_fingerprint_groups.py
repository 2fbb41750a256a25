"""Fingerprint groups against fingerprints and links recomputed pair by pair."""

import random

import numpy as np
import pytest
import xxhash

from spark_tabular.llm import fingerprint_groups as groups
from spark_tabular.llm.fingerprint_groups import fingerprint_groups as grouped
from spark_tabular.llm.fingerprint_groups import near_fingerprints

SCHEMA = "doc_id long, text string, fingerprint string, component int"  # the last two only clash with names used inside


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, ids, radius=2):
    """Component by flooding from fingerprint to fingerprint."""
    left, found = set(prints), {}
    while left:
        frontier = [left.pop()]
        reached = list(frontier)
        while frontier:
            a = frontier.pop()
            near = [b for b in left if (a ^ b).bit_count() <= radius]
            left.difference_update(near)
            frontier += near
            reached += near
        known = [i for p, i in zip(prints, ids, strict=True) if p in set(reached) and i is not None]
        found |= dict.fromkeys(reached, min(known, default=None))
    return [found[p] for p in prints]


def test_groups_match_brute_force(spark):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(80, 900))) for _ in range(30)]
    for i in range(20):  # one changed word moves a few bits
        words = texts[i].split()
        words[len(words) // 2] = "edited"
        texts += [" ".join(words), texts[i].upper(), texts[i]]
    # Odd texts, made up for the test.
    texts += [None, "", " \n\t", "one", "One", "two words", "Two\x0bwords", "same " * 30_000, "é ü x\u0085y İ", "é ü X\u0085Y İ", " ", "a\x1cb c d"]
    ids = [3 * i + 1 for i in range(len(texts))]
    ids[5], ids[7], ids[31] = None, ids[8], ids[2]
    found = grouped(spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)], SCHEMA).repartition(5)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = [(i, f"{p:016x}", c, i is not None and i == c) for i, p, c in zip(ids, prints, smallest_reachable(prints, ids), strict=True)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


@pytest.mark.parametrize("longest", [512, 4])
def test_every_near_pair_is_found(spark, monkeypatch, longest):
    """With short lists, crowded ones are split by more bytes and lose no pair."""
    monkeypatch.setattr(groups, "LONGEST_LIST", longest)
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = {int(c) for c in centres} | {(1 << 64) - 1, 0, 1 << 63}
    for c in centres:
        for flips in range(1, 5):
            for _ in range(25):
                prints.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    mask = (1 << 64) - 1
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 2}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 300


def test_no_documents(spark):
    assert grouped(spark.createDataFrame([], SCHEMA)).collect() == []
