"""Near-duplicate groups against brute force, and union-find on hand-built links."""

from __future__ import annotations

import random

import numpy as np
import pytest

from geoenrich.llm import minhash, near_duplicates


def brute_force(rows, words, size, percent):
    sets = {}
    for doc_id, text in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))}
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and both and root[a] != root[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {d: (len(s), root[d]) for d, s in sets.items()}


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_brute_force(spark, space_words, size):
    rng = random.Random(size)
    rows = []
    for _ in range(25):
        text = [f"w{rng.randrange(2000)}" for _ in range(rng.choice([2, 6, 60, 150]))]
        for _ in range(rng.choice([1, 2, 6])):  # chains of edits, so that ends are linked only through others
            rows.append((len(rows) * 3 + 1, " ".join(text)))
            if rng.random() < 0.8:
                text = text[:]
                text[rng.randrange(len(text))] = "Edit"
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "w " * 50_000), (906, "w  " * 50_001)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.near_duplicates(docs, shingle_words=size).collect()}
    assert got == brute_force(rows, space_words, size, 80)
    kept = near_duplicates.first_of_groups(docs, shingle_words=size)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, c) in got.items() if d == c}


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (5, "A b c d e f")],
                                 "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicates(docs).select("doc_id", "component_id").collect()), key=str)
    assert got == [(2, 2), (2, 2), (5, 2), (None, None)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_only_equal_sets_have_one_identity(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(8_000)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:2_000])), "doc_id long, text string").coalesce(1)
    rows = docs.select("doc_id", near_duplicates.sketch(docs.text).alias("s")).select("doc_id", "s.n", "s.low", "s.high").collect()
    identity = {r.doc_id: (r.n, r.low, r.high) for r in rows}
    assert len(set(identity.values())) == len(texts)
    assert all(identity[i] == identity[len(texts) + i] for i in range(2_000))


def test_union_find_on_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(50, 60)] + [(7, 7), (3, 100)]
    got = {r.node: r.root for r in near_duplicates.union_find(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {i: 3 for i in [*range(50, 60), 100]}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for n in (3, 40, 2000):
        errors = []
        for _ in range(60):
            a = rng.integers(0, 2**62, n).astype(np.uint64)
            b = np.concatenate([a[: n * 2 // 3], rng.integers(0, 2**62, n - n * 2 // 3).astype(np.uint64)])
            both = minhash.signatures(np.concatenate([a, b]), np.array([0, n, 2 * n]), 192)
            errors.append((both[0] == both[1]).mean() - (n * 2 // 3) / (2 * n - n * 2 // 3))
        assert abs(np.mean(errors)) < 0.015
        assert np.std(errors) < 0.045


@pytest.mark.parametrize("limit, size", [("BLOCK", 7), ("BLOCK_SHINGLES", 200)])
def test_blocks_of_a_large_band(spark, monkeypatch, limit, size):
    rng = random.Random(7)
    sets = [(i, sorted({rng.randrange(40) for _ in range(rng.choice([6, 30]))})) for i in range(40)]
    members = spark.createDataFrame([(1, i, len(x), i // 2) for i, x in sets] + [(2, 0, 6, 0), (2, 5, 6, 2)],
                                    "band long, doc_id long, n long, root long")
    want = {(a, b) for a, x in sets for b, y in sets
            if a // 2 > b // 2 and 100 * len({*x} & {*y}) >= 60 * len({*x} | {*y})}
    monkeypatch.setattr(near_duplicates, limit, size)
    frame = spark.createDataFrame(sets, "doc_id long, shingles array<long>")
    assert {tuple(r) for r in near_duplicates._links_across(members, frame, 60).collect()} == want
