"""Order MinHash fingerprints: edits, order, repeats, and the pairing with the next document."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from geoenrich.llm import order_minhash


def test_edited_texts_and_next_documents(spark):
    rng = random.Random(4)
    rows = [(i * 5 % 301, " ".join(f"w{rng.randrange(500)}é" for _ in range(rng.choice([0, 1, 3, 200])))) for i in range(60)]
    rows += [(400, None), (401, ""), (None, "no id"), (3000, "long " * 30_000), rows[0]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, marks string")
    order = sorted(((d, t or "") for d, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for i, (d, t) in enumerate(order):
        q = len(t) // 4
        want.append((d, len(t), hashlib.sha256((t[:len(t) - q] + order[(i + 1) % len(order)][1][:q]).encode()).hexdigest()))
    for blocks in (1, 7):
        got = order_minhash.compare_edits(docs.repartition(3), blocks=blocks).collect()
        assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=str) == sorted(want, key=str)
        assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
        long = [r for r in got if r.n_chars > 500 and r.doc_id < 302]
        assert sum(r.near_edited for r in long) / len(long) > 0.25
        assert sum(r.near_next for r in long) / len(long) < 0.1
    assert order_minhash.compare_edits(docs.limit(0)).count() == 0


def test_order_and_repeats_matter(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    moved = words[200:] + words[:200]
    texts = {"base": words, "same": words, "moved": moved, "shuffled": rng.sample(words, 400),
             "once": ["a", "b", "c"], "often": ["a", "b", "c"] * 50}
    rows = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "name string, text string")
    marks = rows.select("name", order_minhash.fingerprint(F.col("text")).alias("m")).collect()
    by = {r.name: r.m for r in marks}
    frame = spark.createDataFrame([(by[a], by[b]) for a, b in (("base", "same"), ("base", "moved"), ("base", "shuffled"),
                                                             ("once", "often"))], "a array<long>, b array<long>")
    near = [r.x for r in frame.select(order_minhash.likeness(F.col("a"), F.col("b")).alias("x")).collect()]
    assert near[0] == 1
    assert 0.2 < near[1] < 0.8  # nearly all k-mers are shared, but half of the pairs changed places
    assert near[2] < 0.1
    assert near[3] < 0.5
