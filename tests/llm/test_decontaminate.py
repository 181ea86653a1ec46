"""Benchmark passages found in documents, against a brute-force search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geoenrich.llm import decontaminate

SCHEMA = "doc_id long, text string, n_words string"


def brute_force(text, items, words, window=13):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        tokens = words(item)
        size = min(window, len(tokens))
        for k in range(max(len(tokens) - window + 1, min(len(tokens), 1))):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == tokens[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(own), len(hit), sorted(x for x in found if x is not None)


def cases():
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Ünder", "x1", "and", "zeta", "omega", "Rare%d" % rng.randrange(30)])
    items = [(str(i), " ".join(word() for _ in range(rng.choice([3, 13, 20, 40])))) for i in range(12)]
    items += [("short", "omega, zeta"), ("none", "..."), (None, items[0][1]), ("null", None), ("0", items[0][1])]
    docs = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(30)))]
        if i % 3 == 0:
            item = rng.choice(items)[1] or ""
            parts += [item.upper().replace(" ", ", ") if i % 2 else item[: len(item) // 2 + 40], "tail end"]
        docs.append((i, " ".join(parts), "a column whose name clashes"))
    return docs + [(90, None, None), (91, "", None), (None, "omega zeta", None), (0, docs[0][1], None)], items


@pytest.mark.parametrize("block_items", [100, 5])
def test_matches_brute_force(spark, plain_words, block_items):
    docs, items = cases()
    frame = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    marked = decontaminate.with_benchmark_marks(frame, benchmark, "marks", block_items=block_items)
    assert marked.columns == ["doc_id", "text", "n_words", "marks"]
    rows = marked.select(
        "doc_id", "text", "marks", decontaminate.hit_words(F.col("marks")).alias("n_hit")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        want = brute_force(r.text, items, plain_words)
        assert (r.marks.n_words, r.n_hit, list(r.marks.item_ids)) == want


def test_one_block_is_held_at_a_time(spark, monkeypatch):
    docs, items = cases()
    held, context = [], type(spark.sparkContext)
    share = context.broadcast

    def broadcast(self, value):
        shared = share(self, value)
        if isinstance(value, decontaminate.WindowIndex):
            assert all(earlier._jbroadcast is None or not earlier._jbroadcast.isValid() for earlier in held)
            held.append(shared)
        return shared

    monkeypatch.setattr(context, "broadcast", broadcast)
    decontaminate.with_benchmark_marks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(
        items, "item_id string, text string"), "marks", block_items=5).count()
    assert len(held) == -(-len(items) // 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    marks = decontaminate.with_benchmark_marks(docs, none, "m").first().m
    assert (marks.n_words, marks.spans, marks.item_ids) == (2, [], [])
    assert decontaminate.with_benchmark_marks(docs.limit(0), none, "m").count() == 0


def test_long_text(spark):
    docs = spark.createDataFrame([(1, "word " * 900_000 + "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    marks = decontaminate.with_benchmark_marks(docs, items, "m").first().m
    assert marks.n_words == 900_003
    assert [tuple(s) for s in marks.spans] == [(900_000, 900_003)]
